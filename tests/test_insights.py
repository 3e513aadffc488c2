"""Price ranges and periods, assortment, offers and run health over one small hand-made history."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import cards_df, run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.plans import insights

RUNS = [
    (1, "north", "succeeded", "2026-06-01T06:00:00", 3, 2),
    (2, "north", None, "2026-06-01T12:00:00", 0, 0),
    (3, "north", "succeeded", "2026-06-01T18:00:00", 1, 1),
    (4, "north", "succeeded", "2026-06-02T06:00:00", 1, 1),
    (5, "south", "succeeded", "2026-06-02T06:00:00", 1, 2),
]
SNAPSHOTS = [
    (1, 1, "north", "PEN", "4.00", None, "EUR", "2026-06-01T06:01:00"),
    (2, 1, "north", "INK", "9.00", "8.00", "EUR", "2026-06-01T06:01:00"),
    (3, 2, "north", "PEN", "1.00", None, "EUR", "2026-06-01T12:01:00"),
    (4, 3, "north", "PEN", "4.00", None, "EUR", "2026-06-01T18:01:00"),
    (5, 4, "north", "INK", "7.00", None, "EUR", "2026-06-02T06:01:00"),
    (6, 5, "south", "INK", "6.50", None, "EUR", "2026-06-02T06:01:00"),
]


@pytest.fixture()
def history(spark, tables_dir):
    shops = shops_df(spark, [(name, True, f"https://{name}.test/", "site_a", "http") for name in ("north", "south")])
    write_tables(spark, tables_dir, shops=shops, run_log=run_log_df(spark, RUNS), product_snapshots=snapshots_df(spark, SNAPSHOTS))
    return tables_dir


def test_stale_runs_have_a_newer_run(spark, history):
    assert [(r.source_name, r.run_id) for r in insights.stale_runs(spark, history).collect()] == [("north", 2)]


def test_quality_trend_counts_each_run_once(spark, history):
    first = insights.run_quality_trend(spark, history).orderBy("source_name", "run_date").first()
    assert (first.runs_started, first.runs_succeeded, first.runs_failed) == (3, 2, 0)
    assert (first.records_fetched, first.records_inserted, first.records_rejected) == (4, 3, 1)


def test_daily_range_ignores_unfinished_runs(spark, history):
    rows = {(r.source_name, r.external_id, r.price_date.day): r for r in insights.price_range_daily(spark, history).collect()}
    assert len(rows) == 4
    assert rows["north", "PEN", 1].lowest_price == Decimal("4.00")
    assert rows["north", "INK", 1].last_price == Decimal("8.00")


def test_intervals_join_equal_prices_across_gaps(spark, history):
    rows = [r for r in insights.price_intervals(spark, history).orderBy("source_name", "external_id", "first_run_id").collect() if r.source_name == "north"]
    got = [(r.external_id, r.first_run_id, r.last_run_id, r.effective_price, r.observations, r.valid_to is None) for r in rows]
    assert got == [("INK", 1, 1, Decimal("8.00"), 1, False), ("INK", 4, 4, Decimal("7.00"), 1, True), ("PEN", 1, 3, Decimal("4.00"), 2, True)]


def test_assortment_tells_new_returned_and_removed(spark, history):
    got = sorted((r.scrape_run_id, r.external_id, r.change) for r in insights.assortment_changes(spark, history).collect())
    assert got == [(3, "INK", "removed"), (4, "INK", "returned"), (4, "PEN", "removed")]


def test_cheapest_offer_needs_two_shops(spark, history):
    rows = insights.cheapest_offers(spark, history).collect()
    assert all(r.shop_count == 2 and r.cheapest_shop == "south" and r.lowest_price == Decimal("6.50") for r in rows)


def test_reconciliation_accounts_for_every_row(spark, history, tmp_path):
    rows = {r.scrape_run_id: r for r in insights.reconcile_runs(spark, history, out_dir=str(tmp_path / "out")).collect()}
    assert {run: r.finding for run, r in rows.items()} == {1: "ok", 2: "surplus rows", 3: "ok", 4: "ok", 5: "missing rows"}
    assert sum(r.stored_rows for r in rows.values()) == len(SNAPSHOTS)
    assert [r.id for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [3]


def test_price_index_moves_with_products_that_both_runs_have(spark, tables_dir):
    runs = [(i, "north", "succeeded", f"2026-06-0{i}T06:00:00", 1, 1) for i in (1, 2, 3)]
    rows = [
        (1, 1, "north", "PEN", "4.00", None, "EUR", "2026-06-01T06:01:00"),
        (2, 1, "north", "INK", "9.00", None, "EUR", "2026-06-01T06:01:00"),
        (3, 1, "north", "CAP", "0.00", None, "EUR", "2026-06-01T06:01:00"),
        (4, 2, "north", "PEN", "8.00", None, "EUR", "2026-06-02T06:01:00"),
        (5, 2, "north", "INK", "9.00", "4.50", "EUR", "2026-06-02T06:01:00"),
        (6, 2, "north", "CAP", "5.00", None, "EUR", "2026-06-02T06:01:00"),
        (7, 3, "north", "PEN", "2.00", None, "EUR", "2026-06-03T06:01:00"),
        (8, 3, "north", "INK", "1.00", None, "USD", "2026-06-03T06:01:00"),
    ]
    write_tables(spark, tables_dir, run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, rows))
    found = insights.price_index(spark, tables_dir).orderBy("scrape_run_id").collect()
    assert [(r.previous_run_id, r.matched_products) for r in found] == [(None, 0), (1, 2), (2, 1)]
    assert [x for r in found for x in (r.change_factor, r.price_index)] == pytest.approx([1, 100, 1, 100, 0.25, 25])


def test_discounts_are_held_against_the_lowest_price_before(spark, tables_dir):
    runs = [(i, "north", "succeeded", f"2026-06-{day:02d}T06:00:00", 1, 1) for i, day in [(1, 1), (2, 10), (3, 11), (4, 12), (5, 27)]]
    prices = [(1, "3.00", None), (2, "8.00", None), (3, "9.00", "5.00"), (4, "9.00", "4.00"), (5, "9.00", None)]
    rows = [(i, i, "north", "PEN", listed, sale, "EUR", f"2026-06-{i:02d}T06:01:00") for i, listed, sale in prices]
    rows += [(10, 1, "north", "INK", "9.00", "5.00", "EUR", "2026-06-01T06:01:00"), (11, 5, "north", "INK", "9.00", "5.00", "USD", "2026-06-01T06:01:00")]
    write_tables(spark, tables_dir, run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, rows))
    found = sorted((r.external_id, r.scrape_run_id, r.lowest_before, r.is_genuine) for r in insights.discount_audit(spark, tables_dir).collect())
    assert found == [("INK", 1, None, None), ("INK", 5, None, None), ("PEN", 3, Decimal("3.00"), False)]
    (short,) = insights.discount_audit(spark, tables_dir, days=5).where("external_id = 'PEN'").collect()
    assert (short.lowest_before, short.is_genuine) == (Decimal("8.00"), True)


def test_misread_prices_are_far_from_the_stored_ones(spark, tables_dir):
    runs = [(1, "north", "succeeded", "2026-06-01T06:00:00", 1, 1)]
    rows = [(i, 1, "north", ext, price, None, "USD", "2026-06-01T06:01:00") for i, (ext, price) in enumerate([("PEN", "12.50"), ("INK", "10.00"), ("CAP", "0.00")])]
    texts = [("PEN", "12,50"), ("PEN", "125.00"), ("PEN", "124.99"), ("PEN", "1.25"), ("INK", "1.01"), ("CAP", "9"), ("PEN", "€1250"), ("NIB", "5")]
    cards = [{"source_name": "north", "external_id": ext, "product_name": ext, "product_url": "https://n.test/p", "listed_price": price} for ext, price in texts]
    write_tables(spark, tables_dir, run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, rows), scraped_cards=cards_df(spark, cards))
    assert sorted(r.card_id for r in insights.suspect_prices(spark, tables_dir).collect()) == [1, 2, 4]
