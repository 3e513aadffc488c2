"""Reads of stored shops, runs and snapshots, with a few rows made up for these tests."""

from __future__ import annotations

import pytest

from builders import run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.operators.snapshots import select_shops
from shelfwatch.plans import history


@pytest.fixture()
def stored(spark, tables_dir):
    shops = [(name, enabled, f"https://{name}.test/", "site_a", "http") for name, enabled in [("tea", True), ("mill", False), ("Zinc", True)]]
    runs = [
        (1, "tea", "succeeded", "2026-05-01T06:00:00", 1, 1),
        (2, "tea", "failed", "2026-05-03T06:00:00", 0, 0),
        (3, "tea", None, "2026-05-02T06:00:00", 0, 0),
        (4, "mill", "succeeded", "2026-05-01T06:00:00", 1, 1),
    ]
    snapshots = [
        (12, 1, "tea", "A", "1.00", None, "EUR", "2026-05-01T06:01:00"),
        (11, 1, "tea", "A", "2.00", None, "EUR", "2026-05-01T06:01:00"),
        (13, 2, "tea", "B", "1.00", None, "EUR", "2026-04-30T06:01:00"),
        (14, 4, "mill", "A", "1.00", None, "EUR", "2026-05-01T06:01:00"),
    ]
    return write_tables(spark, tables_dir, shops=shops_df(spark, shops), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snapshots))


def test_reads_of_shops_runs_and_snapshots(spark, stored):
    assert [r.name for r in history.list_sources(spark, stored).collect()] == ["Zinc", "mill", "tea"]
    assert sorted(r.id for r in history.select_sources(spark, stored).collect()) == [11, 12, 13]
    assert sorted((r["rank"], r.id) for r in history.run_snapshots(spark, stored, 1).collect()) == [(1, 11), (2, 12)]
    assert history.run_snapshots(spark, stored, 99).count() == 0
    ranked = sorted((r.source_name, r["rank"], r.id) for r in history.source_history(spark, stored).collect())
    assert ranked == [("mill", 1, 14), ("tea", 1, 12), ("tea", 2, 11), ("tea", 3, 13)]
    newest = {(r.source_name, r.run_id) for r in history.recent_runs(spark, stored, limit=2).collect()}
    assert newest == {("tea", 2), ("tea", 3), ("mill", 4)}


def test_only_known_and_enabled_shops_can_be_selected(spark, stored):
    with pytest.raises(LookupError, match="unknown shop: coffee"):
        history.select_sources(spark, stored, "coffee")
    with pytest.raises(ValueError, match="shop is disabled: mill"):
        history.select_sources(spark, stored, "mill")
    with pytest.raises(ValueError, match="no enabled shop"):
        select_shops(shops_df(spark, [("mill", False, "https://mill.test/", "site_a", "http")]))
