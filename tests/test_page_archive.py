"""Archived HTML files: what is stored, in which order, and what a replay gives.

The shops and pages below are made up for these tests.
"""

from __future__ import annotations

import gc
import shutil

import pytest

from builders import pages_df, shops_df, write_tables
from shelfwatch.operators import html
from shelfwatch.plans import pages

TEA, LAMPS = "https://tea.test/", "https://lamps.test/light/desk"


def listing(*links, following=None):
    cards = "".join(f'<article class="product_pod"><h3><a href="{link}" title="Tea">Tea</a></h3><p class="price_color">Â£3.10</p></article>\r\n' for link in links)
    return cards + (f'<ul class="pager"><li class="next"><a href="{following}">next</a></li></ul>' if following else "") + "\n"


def detail(name, price):
    return f'<div class="product_main"><h1>{name}</h1><p class="price_color">{price}</p></div>\n\n'


def thumbnail(name):
    return f'<div class="thumbnail"><h4 class="price">$5</h4><a class="title" href="/item/9" title="{name}">{name}</a></div>'


@pytest.fixture()
def shop_pages(spark, tables_dir):
    """Run 1 has two listings, the first captured twice; run 2 lacks a detail page; run 3 has thumbnails."""
    captured = [
        (1, "tea", 1, "listing", TEA, TEA, 200, listing("p/green", "p/black", following="two.html")),
        (2, "tea", 1, "listing", TEA, TEA, 200, listing("p/late")),
        (3, "tea", 1, "listing", TEA + "two.html", TEA + "two.html", 200, listing("p/green")),
        (4, "tea", 1, "detail", TEA + "p/black", TEA + "p/black", 200, detail("Schwarzer Tee ☕", "£4.50")),
        (5, "tea", 1, "detail", TEA + "p/green", TEA + "p/green", 200, detail("Green tea", "£-2")),
        (6, "tea", 2, "listing", TEA, TEA, 200, listing("p/gone")),
        (7, "lamps", 3, "listing", LAMPS, LAMPS, 200, thumbnail("Desk lamp")),
    ]
    shops = [("tea", True, TEA, "site_a", "http"), ("lamps", True, LAMPS, "site_b", "browser")]
    return write_tables(spark, tables_dir, shops=shops_df(spark, shops), page_captures=pages_df(spark, captured))


def prices(df):
    return sorted((r.scrape_run_id, r.page_index, r.card_index, r.product_name, r.listed_price) for r in df.collect())


def test_pages_are_archived_in_the_order_of_the_visit(spark, shop_pages):
    found = sorted((r.scrape_run_id, r["index"], r.file_name) for r in pages.archive_pages(spark, shop_pages).collect())
    assert found == [
        (1, 1, "001_listing_tea_test.html"),
        (1, 2, "002_detail_p_green.html"),
        (1, 3, "003_detail_p_black.html"),
        (1, 4, "004_listing_two_html.html"),
        (3, 1, "001_listing_light_desk.html"),
    ]


def test_a_run_with_a_missing_detail_page_is_broken(spark, shop_pages):
    (run,) = pages.check_page_structure(spark, shop_pages).collect()
    assert (run.source_name, run.scrape_run_id, run.error) == ("tea", 2, "page not captured")


def test_nothing_captured_gives_an_empty_replay(spark, tables_dir):
    write_tables(spark, tables_dir, shops=shops_df(spark, [("tea", True, TEA, "site_a", "http")]), page_captures=pages_df(spark, []))
    assert pages.replay_archive(spark, tables_dir).count() == 0


def test_failed_runs_are_found_once_and_not_in_every_plan_that_leaves_them_out(spark, shop_pages):
    errors = pages.captured_pages(spark, shop_pages).run_errors
    assert "Join" not in errors._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in errors.collect()] == [("tea", 2, "page not captured")]


def test_a_parsed_page_leaves_no_tree_behind():
    gc.collect()
    gc.disable()
    try:
        assert html._parse_one(listing("p/green", "p/black"), "listing", "site_a")["listing_cards"][1]["href"] == "p/black"
        assert gc.collect() == 0
    finally:
        gc.enable()
