"""Validation of raw cards and ingestion of open runs from raw cards and captured HTML.

The pages below are small made-up shop pages written for these tests.
"""

from __future__ import annotations

from decimal import Decimal

from builders import cards_df, one_shop, pages_df, run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.operators import quality
from shelfwatch.plans import pages

LONG_NAME = "Oak shelf " * 30
LARGE_RUN_ID = 1 << 40

RAW_CARDS = [
    {"external_id": "RUG-9", "product_name": "Wool rug", "product_url": "https://home.test/rugs/9", "listed_price": "-84.10"},
    {
        "external_id": "\tKT-88 ",
        "product_name": "Copper \n kettle",
        "product_url": "../kitchen/kt-88#care",
        "product_url_base": "https://home.test/sale/",
        "listed_price": "£2,450.75 ",
        "availability": "available",
    },
    {"external_id": "VS-2", "product_name": "\u00a0", "product_url": "https://home.test/vases/2", "listed_price": "31"},
    {"external_id": "SH-5", "product_name": LONG_NAME, "product_url": "https://home.test/shelves/5", "listed_price": "118.00"},
]
RAW_CARDS = [{"product_url_base": "https://home.test/", "image_url_base": "https://home.test/", **card} for card in RAW_CARDS]


def test_valid_and_rejected_cards(spark):
    valid, rejects = quality.split_valid_rejected(cards_df(spark, RAW_CARDS))
    records = {r.external_id: r for r in valid.collect()}
    kettle = records["KT-88"]
    assert set(records) == {"KT-88", "SH-5"}
    assert (kettle.product_name, kettle.currency, kettle.listed_price) == ("Copper kettle", "GBP", Decimal("2450.75"))
    assert kettle.product_url == "https://home.test/kitchen/kt-88"
    got = sorted((r.row_number, list(r.errors)) for r in rejects.collect())
    assert got == [(1, ["negative listed_price"]), (3, ["empty product_name"])]
    summary = quality.validation_summary(cards_df(spark, RAW_CARDS)).collect()
    assert [(r.total_records, r.valid_count, r.invalid_count) for r in summary] == [(4, 2, 2)]


def test_limit_keeps_first_cards_in_page_order(spark):
    cards = cards_df(spark, [dict(c, page_index=1 - i // 2, card_index=i % 2) for i, c in enumerate(RAW_CARDS)])
    kept = quality.limit_raw_records(cards, 3).collect()
    assert sorted(r.card_id for r in kept) == [1, 3, 4]  # both cards of page 0, then the first of page 1


def _open_run_tables(spark, tables_dir, first_run=1):
    runs = [(first_run, "shop_a", "succeeded", "2026-05-02T06:00:00", 1, 1), (first_run + 1, "shop_a", None, "2026-05-02T18:00:00", 0, 0)]
    stored = [(7, first_run, "shop_a", "KT-88", "2300.00", None, "GBP", "2026-05-02T06:01:00")]
    write_tables(
        spark,
        tables_dir,
        shops=one_shop(spark),
        run_log=run_log_df(spark, runs),
        product_snapshots=snapshots_df(spark, stored),
        scraped_cards=cards_df(spark, [dict(c, scrape_run_id=first_run + 1) for c in RAW_CARDS]),
    )


def _listing(cards, next_href=None):
    body = "".join(
        f'<article class="product_pod"><div class="image_container"><img src="{img}"></div>'
        f'<h3><a href="{href}" title="{title}">x</a></h3><p class="price_color">{price}</p>'
        f'<p class="instock availability">In stock</p></article>'
        for href, title, price, img in cards
    )
    nxt = f'<ul class="pager"><li class="next"><a href="{next_href}">next</a></li></ul>' if next_href else ""
    return f"<html><body><section>{body}</section>{nxt}</body></html>"


def _detail(title, price, upc, stock="In stock (3 left)"):
    return (
        '<html><body><ul class="breadcrumb"><li><a href="/">Home</a></li><li><a href="/garden">Garden</a></li>'
        '<li><a href="/pots">Pots</a></li><li class="active">x</li></ul>'
        f'<div class="item active"><img src="../../media/large.jpg"></div>'
        f'<div class="product_main"><h1>{title}</h1><p class="price_color">{price}</p>'
        f'<p class="instock availability">{stock}</p></div>'
        '<table class="table table-striped">'
        f"<tr><th>UPC</th><td>{upc}</td></tr><tr><th>Price (incl. tax)</th><td>{price}</td></tr>"
        f"<tr><th>Availability</th><td>{stock}</td></tr></table></body></html>"
    )


def _thumbnails():
    cards = "".join(
        f'<div class="thumbnail"><img class="img-responsive" src="/img/{n}.png"><h4 class="price">{price}</h4>'
        f'<a class="title" href="/lighting/item/{n}" title="{name}">{name}</a>'
        f'<p class="description">Warm light</p><p class="pull-right">12 reviews</p></div>'
        for n, name, price in [(731, "Brass desk lamp", "$84.50"), (732, "Reading lamp", "$1,060.00")]
    )
    return f"<html><body>{cards}</body></html>"


def _page_tables(spark, tables_dir, before=0):
    base_a, base_b = "https://garden.test/", "https://lamps.test/lighting/desk-lamps?sort=price"
    shops = shops_df(spark, [("garden", True, base_a, "site_a", "http"), ("lamps", True, base_b, "site_b", "browser")])
    listing = _listing(
        [
            ("pots/cedar-planter_7/index.html", " Cedar planter", "Â£41.20", "media/cedar.jpg"),
            ("pots/unnamed_8/index.html", " ", "-6.75", "media/none.jpg"),
        ],
        next_href="page-2.html",
    )
    # Page 2 links back to page 1, which must not be visited twice.
    page2 = _listing([], next_href="https://garden.test/")
    rows = [
        (1, "garden", 10, "listing", base_a, base_a, 200, listing),
        (2, "garden", 10, "listing", "https://garden.test/page-2.html", "https://garden.test/page-2.html", 200, page2),
        (3, "garden", 10, "detail", "https://garden.test/pots/cedar-planter_7/index.html", "https://garden.test/pots/cedar-planter_7/index.html", 200, _detail("Cedar planter", "£43.80", "PL-7731")),
        (4, "garden", 10, "detail", "https://garden.test/pots/unnamed_8/index.html", "https://garden.test/pots/unnamed_8/index.html", 200, _detail(" ", "-6.75", "PL-7732", "Out of stock")),
        (5, "lamps", 20, "listing", base_b, base_b, 200, _thumbnails()),
    ]
    rows = [(page, shop, before + run, *rest) for page, shop, run, *rest in rows]
    runs = [(before + 10, "garden", None, "2026-05-02T10:00:00", 0, 0), (before + 20, "lamps", None, "2026-05-02T10:00:00", 0, 0)]
    return write_tables(
        spark,
        tables_dir,
        shops=shops,
        run_log=run_log_df(spark, runs),
        page_captures=pages_df(spark, rows),
        product_snapshots=snapshots_df(spark, []),
        scraped_cards=cards_df(spark, []),
    )


def test_extraction_of_both_layouts(spark, tables_dir):
    _page_tables(spark, tables_dir)
    walk = pages.follow_pagination(spark, tables_dir).orderBy("page_index").collect()
    assert [(r.page_index, r.page_id) for r in walk] == [(0, 1), (1, 2)]
    records = {r.external_id: r for r in pages.extract_by_layout(spark, tables_dir).collect() if r.external_id}
    planter = records["PL-7731"]
    assert planter.listed_price == "£43.80" and planter.category == "Pots"
    lamp = records["731"]
    assert lamp.category == "Desk Lamps" and lamp.listed_price == "$84.50"
    assert "732" in records
