"""Catching up on waiting runs, reruns, and pages that cannot be parsed.

Shops, products and damaged pages below are made up for these tests.
"""

from __future__ import annotations

import pytest

from builders import cards_df, pages_df, run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.operators.layout_rules import Field, Layout, compile_selector
from shelfwatch.plans import history, pages

BASE = {"product_url_base": "https://mill.test/", "image_url_base": "https://mill.test/"}


def card(run, ext, price, **more):
    return {"source_name": "mill", "scrape_run_id": run, "external_id": ext, "product_name": f"Flour {ext}", "product_url": f"/p/{ext}", "listed_price": price, **BASE, **more}


@pytest.fixture()
def mill(spark, tables_dir):
    """Run 1 and 4 are stored; 2, 3 and 5 wait, 2 with a partial row left behind; shop 'shut' is disabled."""
    runs = [
        (1, "mill", "succeeded", "2026-05-01T06:00:00", 1, 1),
        (2, "mill", None, "2026-05-02T06:00:00", 0, 0),
        (3, "mill", None, "2026-05-03T06:00:00", 0, 0),
        (4, "mill", "succeeded", "2026-05-04T06:00:00", 1, 1),
        (5, "mill", None, "2026-05-05T06:00:00", 0, 0),
        (6, "shut", None, "2026-05-05T06:00:00", 0, 0),
    ]
    stored = [
        (1, 1, "mill", "RYE", "2.00", None, "USD", "2026-05-01T06:01:00"),
        (2, 2, "mill", "RYE", "99.00", None, "USD", "2026-05-02T06:01:00"),
        (3, 4, "mill", "RYE", "2.00", None, "USD", "2026-05-04T06:01:00"),
    ]
    cards = [
        card(2, "RYE", "$2.50"),
        card(2, "OAT", "-1"),
        card(3, "RYE", "2.50"),
        card(3, "OAT", "12345678901.235"),
        card(5, "RYE", "3"),
        card(5, "RYE", "4"),
        card(6, "RYE", "1", source_name="shut"),
    ]
    shops = [("mill", True, "https://mill.test/", "site_a", "http"), ("shut", False, "https://shut.test/", "site_a", "http")]
    return write_tables(
        spark, tables_dir, shops=shops_df(spark, shops), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, stored), scraped_cards=cards_df(spark, cards)
    )


def test_a_second_backfill_takes_the_place_of_the_first(spark, tmp_path):
    out = str(tmp_path / "events")
    runs = [(1, "mill", "succeeded", "2026-05-01T06:00:00", 1, 1), (2, "mill", "succeeded", "2026-05-02T06:00:00", 1, 1)]
    for name, price, expected in [("wrong", "3.00", 1), ("corrected", "2.00", 0)]:
        rows = [(1, 1, "mill", "RYE", "2.00", None, "USD", "2026-05-01T06:01:00"), (2, 2, "mill", "RYE", price, None, "USD", "2026-05-02T06:01:00")]
        folder = write_tables(spark, tmp_path / name, run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, rows))
        assert history.detect_price_changes(spark, folder, out).count() == history.stored_price_changes(spark, out).count() == expected


POD = '<article class="product_pod"><h3><a href="/p/{0}" title="{1}">{0}</a></h3><p class="price_color">$5.00</p></article>'


@pytest.fixture()
def market(spark, tables_dir):
    """One good shop, one whose page the parser cannot read, one disabled; the good one also has a later run without cards."""
    detail = '<div class="product_main"><h1>Jar</h1></div><p class="price_color">$5.00</p>'
    rows = [
        (1, "good", 1, "listing", "https://good.test/", "https://good.test/", 200, POD.format("jar", "Jar")),
        (2, "good", 1, "detail", "https://good.test/p/jar", "https://good.test/p/jar", 200, detail),
        (3, "broken", 2, "listing", "https://broken.test/", "https://broken.test/", 200, "<![foo[x]]>" + POD.format("jar", "Jar")),
        (4, "shut", 3, "listing", "https://shut.test/", "https://shut.test/", 200, POD.format("jar", "Jar")),
    ]
    runs = [(i, name, None, "2026-05-01T06:00:00", 0, 0) for i, name in [(1, "good"), (2, "broken"), (3, "shut")]]
    shops = [(name, name != "shut", f"https://{name}.test/", "site_a", "http") for name in ("good", "broken", "shut")]
    return write_tables(
        spark,
        tables_dir,
        shops=shops_df(spark, shops),
        run_log=run_log_df(spark, runs),
        page_captures=pages_df(spark, rows),
        product_snapshots=snapshots_df(spark, []),
        scraped_cards=cards_df(spark, []),
    )


def test_a_new_layout_needs_no_code(spark, market):
    assert [tuple(r) for r in pages.extract_by_rules(spark, market).where("page_id = 1").collect()] == [(1, 0, "Jar", "$5.00", None)]
    links = Layout("article[class=product_pod]", {"link": Field("h3 a", ("href",)), "label": Field("h3 a", ("lang", "text")), "none": Field("#x")})
    found = pages.extract_by_rules(spark, market, {"site_a": links})
    assert found.columns == ["page_id", "card_index", "link", "label", "none"]
    assert sorted(map(tuple, found.collect())) == [(1, 0, "/p/jar", "jar", None), (4, 0, "/p/jar", "jar", None)]
    assert pages.extract_by_rules(spark, market, {"other": links}).count() == 0
    assert {r.name for r in pages.shops_without_layout(spark, market, {"other": links}).collect()} == {"good", "broken", "shut"}
    with pytest.raises(ValueError):
        compile_selector("a:hover")
