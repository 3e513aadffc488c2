"""Ledger folding, change detection and catalog reads over small hand-made histories."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import one_shop, run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.operators import changes, ledger, snapshots
from shelfwatch.plans import history
from shelfwatch.schemas import RUN_LOG


def _events(spark, runs, snaps):
    return changes.detect_price_changes(snapshots_df(spark, snaps), ledger.run_ledger(run_log_df(spark, runs)))


def _two_runs(status_between=None):
    runs = [(10, "shop_a", "succeeded", "2026-03-21T10:00:00", 1, 1)]
    if status_between:
        runs.append((11, "shop_a", status_between, "2026-03-21T10:30:00", 1, 1))
    runs.append((12, "shop_a", "succeeded", "2026-03-21T11:00:00", 1, 1))
    return runs


def test_price_increase_gives_one_event(spark):
    events = _events(
        spark,
        _two_runs(),
        [(1, 10, "shop_a", "TEA-3", "40.00", None, "USD", "2026-03-21T10:01:00"), (2, 12, "shop_a", "TEA-3", "52.00", None, "USD", "2026-03-21T11:01:00")],
    ).collect()
    assert len(events) == 1
    e = events[0]
    assert (e.previous_snapshot_id, e.current_snapshot_id, e.scrape_run_id) == (1, 2, 12)
    assert (e.previous_price, e.current_price, e.absolute_difference, e.percentage_difference) == (
        Decimal("40.00"),
        Decimal("52.00"),
        Decimal("12.00"),
        Decimal("30.00"),
    )


def test_unchanged_and_new_products_give_nothing(spark):
    events = _events(
        spark,
        _two_runs(),
        [
            (1, 10, "shop_a", "TEA-3", "7.45", None, "USD", "2026-03-21T10:01:00"),
            (2, 12, "shop_a", "TEA-3", "7.45", None, "USD", "2026-03-21T11:01:00"),
            (3, 12, "shop_a", "CUP-8", "3.10", None, "USD", "2026-03-21T11:01:00"),
        ],
    )
    assert events.count() == 0


def test_failed_run_between_is_skipped(spark):
    snaps = [
        (1, 10, "shop_a", "TEA-3", "50.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 11, "shop_a", "TEA-3", "7.00", None, "USD", "2026-03-21T10:31:00"),
        (3, 12, "shop_a", "TEA-3", "57.50", None, "USD", "2026-03-21T11:01:00"),
    ]
    events = _events(spark, _two_runs("failed"), snaps).collect()
    assert [(e.previous_snapshot_id, e.current_snapshot_id, e.percentage_difference) for e in events] == [(1, 3, Decimal("15.00"))]


def test_product_absent_from_previous_run_has_no_event(spark):
    runs = _two_runs("succeeded")
    snaps = [
        (1, 10, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00"),
        (3, 12, "shop_a", "SKU-1", "12.00", None, "USD", "2026-03-21T11:01:00"),
    ]
    assert _events(spark, runs, snaps).count() == 0


def test_currency_switch_has_no_event(spark):
    snaps = [
        (1, 10, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 12, "shop_a", "SKU-1", "12.00", None, "EUR", "2026-03-21T11:01:00"),
    ]
    assert _events(spark, _two_runs(), snaps).count() == 0


def test_duplicates_compare_every_current_row_with_last_previous_row(spark):
    snaps = [
        (1, 10, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 10, "shop_a", "SKU-1", "11.00", None, "USD", "2026-03-21T10:01:00"),
        (3, 12, "shop_a", "SKU-1", "12.00", None, "USD", "2026-03-21T11:01:00"),
        (4, 12, "shop_a", "SKU-1", "13.00", None, "USD", "2026-03-21T11:01:00"),
    ]
    got = sorted((e.current_snapshot_id, e.previous_snapshot_id, e.previous_price) for e in _events(spark, _two_runs(), snaps).collect())
    assert got == [(3, 2, Decimal("11.00")), (4, 2, Decimal("11.00"))]


def test_zero_previous_price_has_null_percentage(spark):
    snaps = [
        (1, 10, "shop_a", "SKU-1", "0.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 12, "shop_a", "SKU-1", "5.00", None, "USD", "2026-03-21T11:01:00"),
    ]
    (e,) = _events(spark, _two_runs(), snaps).collect()
    assert e.percentage_difference is None and e.absolute_difference == Decimal("5.00")


def test_sale_price_is_the_effective_price(spark):
    snaps = [
        (1, 10, "shop_a", "SKU-1", "20.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 12, "shop_a", "SKU-1", "25.00", "24.00", "USD", "2026-03-21T11:01:00"),
    ]
    (e,) = _events(spark, _two_runs(), snaps).collect()
    assert (e.current_price, e.absolute_difference, e.percentage_difference) == (Decimal("24.00"), Decimal("4.00"), Decimal("20.00"))


def test_ledger_folds_copies_and_keeps_stale_runs_running(spark):
    log = run_log_df(
        spark,
        [(1, "shop_a", "succeeded", "2026-03-21T10:00:00", 3, 2), (2, "shop_b", "failed", "2026-03-21T10:05:00", 3, 0), (3, "shop_a", None, "2026-03-21T11:00:00", 0, 0)],
    )
    copies = log.where(F.col("status") == "running").limit(1)
    state = {r.run_id: r for r in ledger.run_ledger(log.unionByName(copies)).collect()}
    assert (state[1].status, state[1].records_fetched, state[1].records_inserted) == ("succeeded", 3, 2)
    assert (state[2].status, state[2].records_fetched, state[2].error_message) == ("failed", 0, "boom")
    assert state[3].status == "running" and state[3].finished_at is None
    prev = {r.run_id: r.previous_run_id for r in ledger.previous_successful_run(ledger.run_ledger(log)).collect()}
    assert prev == {1: None, 2: None, 3: 1}


def test_ledger_does_not_depend_on_row_order(spark):
    log = run_log_df(spark, [(1, "shop_a", "succeeded", "2026-03-21T10:00:00", 3, 2), (2, "shop_a", "failed", "2026-03-21T11:00:00", 1, 0)])
    reversed_log = spark.createDataFrame(list(reversed(log.collect())), RUN_LOG).repartition(3)
    assert sorted(ledger.run_ledger(log).collect()) == sorted(ledger.run_ledger(reversed_log).collect())


def test_current_catalog_keeps_products_missing_later(spark, tables_dir):
    runs = _two_runs()
    snaps = [
        (1, 10, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00", "Old"),
        (2, 10, "shop_a", "SKU-2", "5.00", None, "USD", "2026-03-21T10:01:00", "Bee"),
        (3, 12, "shop_a", "SKU-2", "6.00", None, "USD", "2026-03-21T11:01:00", "Bee"),
    ]
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snaps))
    got = [(r.rank, r.external_id, r.id) for r in history.current_catalog(spark, tables_dir).orderBy("rank").collect()]
    assert got == [(1, "SKU-2", 3), (2, "SKU-1", 1)]


def test_new_product_ids_and_baseline(spark, tables_dir):
    runs = _two_runs()
    snaps = [
        (1, 10, "shop_a", "SKU-1", "20.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 12, "shop_a", "SKU-1", "18.00", None, "USD", "2026-03-21T11:01:00"),
        (3, 12, "shop_a", "SKU-2", "30.00", None, "USD", "2026-03-21T11:01:00"),
    ]
    shops = shops_df(spark, [("shop_a", True, "https://a.test/", "site_a", "http"), ("shop_b", True, "https://b.test/", "site_b", "http")])
    write_tables(spark, tables_dir, shops=shops, run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snaps))
    assert [(r.source_name, r.external_id) for r in history.new_product_ids(spark, tables_dir).collect()] == [("shop_a", "SKU-2")]
    latest = {r.source_name: r for r in history.latest_successful_run(spark, tables_dir).collect()}
    assert (latest["shop_a"].latest_run_id, latest["shop_a"].previous_run_id, latest["shop_a"].baseline_mode) == (12, 10, False)
    assert latest["shop_b"].latest_run_id is None and latest["shop_b"].baseline_mode


def test_product_history_keeps_ten_newest(spark):
    snaps = [(i, i, "shop_a", "SKU-1", f"{i}.00", None, "USD", f"2026-03-{i:02d}T10:00:00") for i in range(1, 13)]
    got = snapshots.product_history(snapshots_df(spark, snaps)).orderBy("rank").collect()
    assert [r.id for r in got] == list(range(12, 2, -1))
    assert [r.rank for r in got] == list(range(1, 11))


def test_run_by_id_unknown_is_an_error(spark, tables_dir):
    write_tables(spark, tables_dir, run_log=run_log_df(spark, _two_runs()))
    assert history.run_by_id(spark, tables_dir, 12).first().status == "succeeded"
    with pytest.raises(LookupError):
        history.run_by_id(spark, tables_dir, 999)


def test_diffing_some_runs_equals_the_backfill_rows_of_those_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    snaps = spark.read.parquet(f"{folder}/product_snapshots.parquet")
    state = ledger.run_ledger(spark.read.parquet(f"{folder}/run_log.parquet"))
    some = state.where(F.col("status") == "succeeded").select(F.col("run_id").alias("scrape_run_id")).orderBy(F.col("scrape_run_id").desc()).limit(5)
    chosen = {r.scrape_run_id for r in some.collect()}
    backfill = sorted(tuple(r) for r in changes.detect_price_changes(snaps, state).collect() if r.scrape_run_id in chosen)
    pruned = sorted(tuple(r) for r in changes.detect_price_changes(snaps, state, some).collect())
    assert backfill and pruned == backfill


def test_currency_switch_is_listed_not_an_event(spark):
    runs = ledger.run_ledger(run_log_df(spark, _two_runs()))
    snaps = snapshots_df(
        spark,
        [
            (1, 10, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00"),
            (2, 10, "shop_a", "SKU-2", "5.00", None, "USD", "2026-03-21T10:01:00"),
            (3, 12, "shop_a", "SKU-1", "12.00", None, "EUR", "2026-03-21T11:01:00"),
            (4, 12, "shop_a", "SKU-2", "5.00", None, "USD", "2026-03-21T11:01:00"),
        ],
    )
    (row,) = changes.currency_switches(snaps, runs).collect()
    assert (row.external_id, row.previous_currency, row.currency, row.previous_price, row.current_price) == (
        "SKU-1",
        "USD",
        "EUR",
        Decimal("10.00"),
        Decimal("12.00"),
    )
    assert changes.detect_price_changes(snaps, runs).count() == 0


def _three_runs_of_tea(spark):
    """Made-up snapshots of one product in three runs, and of another in the first run only."""
    day = "2026-03-21T10:00:00"
    tea = [(i, 10 + i, "shop_a", "TEA-3", f"{i}.00", None, "USD", day) for i in (1, 2, 3)]
    return snapshots_df(spark, [*tea, (4, 11, "shop_a", "CUP-8", "3.10", None, "USD", day)])


def test_snapshots_that_a_newer_one_replaces_are_dropped_before_whole_rows_are_sorted(spark, monkeypatch):
    stored = _three_runs_of_tea(spark)
    for ids_to_broadcast in (10, 1):
        monkeypatch.setattr(snapshots, "IDS_TO_BROADCAST", ids_to_broadcast)
        kept = snapshots._with_newest_ids(stored, ["source_name", "external_id"])
        assert sorted(r.id for r in kept.collect()) == [3, 4]


def test_dedupe_sorts_whole_rows_once(spark):
    deduped = snapshots.dedupe_run_snapshots(_three_runs_of_tea(spark))
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert deduped.count() == 4
