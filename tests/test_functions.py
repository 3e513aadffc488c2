"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urljoin, urlsplit, urlunsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from shelfwatch.functions import money, text
from shelfwatch.functions.urls import with_normalized_url


def _one_col(spark, values, dtype=StringType()):
    schema = StructType([StructField("i", LongType()), StructField("v", dtype)])
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema)


def _apply(spark, values, fn, dtype=StringType()):
    df = _one_col(spark, values, dtype)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


WHITE_SPACE = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", " ", "　", " "]


def _py_clean(value):
    if value is None:
        return None
    for bad, good in [("Â£", "£"), ("â‚¬", "€")]:
        value = value.replace(bad, good)
    return " ".join(value.split()) or None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(WHITE_SPACE + list("ab£€Â‚¬â,.-1"))), min_size=1, max_size=20))
def test_clean_text_matches_str_split(spark, values):
    assert _apply(spark, values, text.clean_text) == [_py_clean(v) for v in values]


def test_clean_text_examples(spark):
    values = ["  Valid   Product ", "　\xa0", None, "Â£10.00", "a\x1fb", ""]
    assert _apply(spark, values, text.clean_text) == ["Valid Product", None, None, "£10.00", "a b", None]


def test_parse_price_examples(spark):
    values = [" €1,299.99 ", "12,50", ".99", "-£5", "£-5", "free", "-0.004", "1.299,99", None, "  "]
    expected = ["1299.99", "1250", "99", "5", "-5", None, "-0.004", "1.29999", None, None]
    got = _apply(spark, values, text.parse_price)
    assert got == [None if e is None else Decimal(e) for e in expected]


def test_normalize_currency(spark):
    df = spark.createDataFrame(
        [(1, "JPY", "500"), (2, None, "$5 or £4"), (3, "eur", "$1"), (4, None, "€3"), (5, None, None), (6, " gbp ", None)],
        "i long, code string, price string",
    )
    got = [r[0] for r in df.orderBy("i").select(text.normalize_currency("code", "price")).collect()]
    assert got == ["USD", "GBP", "EUR", "EUR", "USD", "GBP"]


def test_normalize_availability(spark):
    values = ["Not available", "Unavailable", "Pre order", "In stock (20 available)", "OUT OF STOCK", None, "  "]
    expected = ["in_stock", "out_of_stock", "pre_order", "in_stock", "out_of_stock", "unknown", "unknown"]
    assert _apply(spark, values, text.normalize_availability) == expected


def _py_pct(current: Decimal, previous: Decimal):
    if previous == 0:
        return None
    return (abs(current - previous) / previous * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_percentage_difference_matches_decimal(spark, pairs):
    rows = [(i, Decimal(c) / 100, Decimal(p) / 100) for i, (c, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i long, cur decimal(12,2), prev decimal(12,2)")
    got = [r[0] for r in df.orderBy("i").select(money.percentage_difference("cur", "prev")).collect()]
    assert got == [_py_pct(c, p) for _, c, p in rows]


def test_percentage_edges(spark):
    rows = [(1, Decimal("8.01"), Decimal("8.00")), (2, Decimal("25.00"), Decimal("20.00")), (3, Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "i long, cur decimal(12,2), prev decimal(12,2)")
    got = df.orderBy("i").select(
        money.absolute_difference("cur", "prev").alias("d"), money.percentage_difference("cur", "prev").alias("p")
    ).collect()
    assert [(r.d, r.p) for r in got] == [(Decimal("0.01"), Decimal("0.13")), (Decimal("5.00"), Decimal("25.00")), (Decimal("5.00"), None)]


def test_bands_and_magnitude(spark):
    values = [Decimal(v) if v else None for v in ["4.99", "5.00", "14.99", "15.00", None]]
    df = _one_col(spark, values, DecimalType(18, 2))
    got = df.orderBy("i").select(money.change_bucket("v"), money.change_magnitude("v")).collect()
    assert [tuple(r) for r in got] == [
        ("0-5%", "minor"),
        ("5-15%", "moderate"),
        ("5-15%", "moderate"),
        ("15%+", "major"),
        ("unknown", "unknown"),
    ]


def test_safe_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 1, 32), (2, 0, 0), (3, 2, 3)], "i long, n long, d long")
    got = [r[0] for r in df.orderBy("i").select(money.safe_ratio("n", "d", 4)).collect()]
    assert got == [0.0313, None, 0.6667]


def test_effective_price_and_discount(spark):
    df = spark.createDataFrame(
        [(1, Decimal("25.00"), Decimal("24.00")), (2, Decimal("10.00"), None), (3, Decimal("10.00"), Decimal("12.00"))],
        "i long, listed decimal(12,2), sale decimal(12,2)",
    )
    got = df.orderBy("i").select(money.effective_price("sale", "listed"), money.is_discounted("sale", "listed")).collect()
    assert [tuple(r) for r in got] == [(Decimal("24.00"), True), (Decimal("10.00"), False), (Decimal("12.00"), False)]


def _py_normalize(value, base):
    """Resolve against the base, lower-case scheme and host, drop the fragment."""
    if value is None:
        return None
    value = " ".join(value.split())
    if not value:
        return None
    joined = urljoin(base, value) if base else value
    parts = urlsplit(joined)
    return urlunsplit((parts.scheme.lower(), parts.netloc.lower(), parts.path, parts.query, ""))


@pytest.mark.parametrize(
    "value,base",
    [
        (" /items/sku-1 ", "https://example.com/catalog/"),
        ("../../media/cover.jpg", "https://books.test/catalogue/a-book_1/index.html"),
        ("https://Example.COM/x#reviews", None),
        ("page-2.html", "https://books.test/catalogue/page-1.html"),
        ("?q=1", "https://shop.test/list/all"),
        ("//cdn.test/i.png", "https://shop.test/a/"),
    ],
)
def test_url_normalization_matches_urllib(spark, value, base):
    df = spark.createDataFrame([(value, base)], "v string, b string")
    got = with_normalized_url(df, "out", "v", "b").select("out").first()[0]
    assert got == _py_normalize(value, base)


def test_id_and_category_from_url(spark):
    df = spark.createDataFrame(
        [("https://shop.test/store/product/101",), ("https://books.test/catalogue/a-book_1/index.html",), ("",)], "u string"
    )
    ids = [r[0] for r in df.select(text.id_from_url("u")).collect()]
    assert ids == ["101", "a-book_1", None]
    cats = spark.createDataFrame([("https://shop.test/computers/laptops",), ("https://shop.test/tv/4k-screens/",)], "u string")
    assert [r[0] for r in cats.select(text.category_from_url("u")).collect()] == ["Laptops", "4K Screens"]


def test_archive_file_name(spark):
    df = spark.createDataFrame([(1, "listing", "https://books.test/catalogue/page-1.html"), (12, "detail", "https://books.test")], "i int, t string, u string")
    got = [r[0] for r in df.orderBy("i").select(text.archive_file_name("i", "t", "u")).collect()]
    assert got == ["001_listing_catalogue_page_1_html.html", "012_detail_books_test.html"]
