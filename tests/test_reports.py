"""Processed datasets, alerts, summary and exports over small stored histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import one_shop, run_log_df, shops_df, snapshots_df, write_tables
from shelfwatch.plans import reporting
from shelfwatch.schemas import ALERT_SUMMARY

ALERT_RUNS = [(1, "shop_a", "succeeded", "2026-03-21T10:00:00", 2, 2), (2, "shop_a", "succeeded", "2026-03-21T11:00:00", 3, 3)]
ALERT_SNAPSHOTS = [
    (1, 1, "shop_a", "LAMP-4", "80.00", None, "USD", "2026-03-21T10:01:00"),
    (2, 1, "shop_a", "VASE-2", "50.00", None, "USD", "2026-03-21T10:01:00"),
    (3, 2, "shop_a", "LAMP-4", "60.00", None, "USD", "2026-03-21T11:01:00"),
    (4, 2, "shop_a", "RUG-9", "145.00", None, "USD", "2026-03-21T11:01:00"),
    (5, 2, "shop_a", "VASE-2", "59.00", None, "USD", "2026-03-21T11:01:00"),
]


@pytest.fixture()
def alert_tables(spark, tables_dir):
    return write_tables(
        spark,
        tables_dir,
        shops=one_shop(spark),
        run_log=run_log_df(spark, ALERT_RUNS),
        product_snapshots=snapshots_df(spark, ALERT_SNAPSHOTS),
    )


def _ranked(df, *cols):
    return [tuple(getattr(r, c) for c in cols) for r in df.orderBy("source_name", "rank").collect()]


def test_alerts(spark, alert_tables):
    top = reporting.alert_top_changes(spark, alert_tables)
    assert _ranked(top, "external_id", "percentage_difference", "change_direction") == [
        ("LAMP-4", Decimal("25.00"), "decrease"),
        ("VASE-2", Decimal("18.00"), "increase"),
    ]
    assert _ranked(reporting.alert_price_drops(spark, alert_tables), "external_id") == [("LAMP-4",)]
    assert _ranked(reporting.alert_major_increases(spark, alert_tables), "external_id") == [("VASE-2",)]
    assert _ranked(reporting.alert_new_products(spark, alert_tables), "external_id", "effective_price") == [("RUG-9", Decimal("145.00"))]


def test_alert_summary(spark, alert_tables):
    (row,) = reporting.alert_summary(spark, alert_tables, generated_at=dt.datetime(2026, 3, 22)).collect()
    assert (row.latest_successful_run_id, row.previous_successful_run_id, row.baseline_mode) == (2, 1, False)
    assert (row.total_current_products, row.total_price_changes) == (3, 2)
    assert (row.top_price_changes_count, row.price_drops_count, row.major_increases_count, row.new_products_count) == (2, 1, 1, 1)
    (text,) = reporting.alert_summary_text(spark, alert_tables).collect()
    assert len(text.summary_text.split("\n")) == 11


def test_single_run_is_baseline_with_empty_reports(spark, tables_dir):
    write_tables(
        spark,
        tables_dir,
        shops=one_shop(spark),
        run_log=run_log_df(spark, ALERT_RUNS[:1]),
        product_snapshots=snapshots_df(spark, ALERT_SNAPSHOTS[:2]),
    )
    (row,) = reporting.alert_summary(spark, tables_dir).collect()
    assert row.baseline_mode and row.previous_successful_run_id is None
    counts = (row.top_price_changes_count, row.price_drops_count, row.major_increases_count, row.new_products_count)
    assert counts == (0, 0, 0, 0)


def test_processed_datasets(spark, tables_dir):
    runs = [(1, "shop_a", "succeeded", "2026-03-21T10:00:00", 1, 1), (2, "shop_a", "succeeded", "2026-03-21T11:00:00", 1, 1)]
    snaps = [
        (1, 1, "shop_a", "LAMP-4", "70.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 2, "shop_a", "LAMP-4", "90.00", "84.70", "USD", "2026-03-21T11:01:00"),
    ]
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snaps))
    (product,) = reporting.latest_products_processed(spark, tables_dir).collect()
    assert (product.effective_price, product.is_discounted, product.availability_group) == (Decimal("84.70"), True, "available")
    (change,) = reporting.price_changes_processed(spark, tables_dir).collect()
    assert (change.change_direction, change.change_bucket, change.change_magnitude) == ("increase", "15%+", "major")
    assert (change.absolute_difference, change.percentage_difference) == (Decimal("14.70"), Decimal("21.00"))
    summary = reporting.run_summary_processed(spark, tables_dir).orderBy("rank").collect()
    assert [r.scrape_run_id for r in summary] == [2, 1]
    assert (summary[0].insert_rate, summary[0].validity_rate, summary[0].duration_seconds) == (1.0, 1.0, 120.0)


def test_history_of_an_unconfigured_shop_is_reported(spark, tables_dir):
    write_tables(
        spark,
        tables_dir,
        shops=shops_df(spark, [("shop_b", True, "https://b.test/", "site_a", "http")]),
        run_log=run_log_df(spark, ALERT_RUNS),
        product_snapshots=snapshots_df(spark, ALERT_SNAPSHOTS),
    )
    assert reporting.latest_products_processed(spark, tables_dir).count() == 3
    assert reporting.price_changes_processed(spark, tables_dir).count() == 2


def test_export_files_hold_every_column(spark, alert_tables, tmp_path):
    reporting.export_price_changes(spark, alert_tables, out_dir=str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "csv").glob("shop=shop_a/*.csv"))
    header, *rows = "".join(file.read_text() for file in files).splitlines()
    assert header.startswith("source_name,") and rows and all(row.startswith("shop_a,") for row in rows if row != header)


def test_report_limit_truncates_oldest_events(spark, tables_dir):
    runs = [(r, "shop_a", "succeeded", f"2026-03-01T00:00:00", 1, 1) for r in range(1, 53)]
    runs = [(r, s, st, (dt.datetime(2026, 3, 1) + dt.timedelta(hours=r)).isoformat(), f, i) for r, s, st, _, f, i in runs]
    snaps = []
    for r in range(1, 53):
        price = "10.00" if r % 2 else "11.00"
        if r == 2:
            price = "90.00"  # the largest move, in the oldest event
        snaps.append((r, r, "shop_a", "SKU-1", price, None, "USD", (dt.datetime(2026, 3, 1) + dt.timedelta(hours=r, minutes=1)).isoformat()))
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snaps))
    (row,) = reporting.alert_summary(spark, tables_dir).collect()
    assert row.total_price_changes == 50
    top = reporting.alert_top_changes(spark, tables_dir).orderBy("rank").collect()
    assert len(top) == 20
    # The oldest event (10.00 to 90.00, +800%) falls outside the fifty most recent; its reversal is the top move.
    assert all(r.current_price != Decimal("90.00") for r in top)
    assert (top[0].previous_price, top[0].current_price) == (Decimal("90.00"), Decimal("10.00"))


def test_ties_break_on_higher_event_id(spark, tables_dir):
    runs = ALERT_RUNS
    snaps = [
        (1, 1, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T10:01:00"),
        (2, 1, "shop_a", "SKU-2", "20.00", None, "USD", "2026-03-21T10:01:00"),
        (3, 2, "shop_a", "SKU-1", "11.00", None, "USD", "2026-03-21T11:01:00"),
        (4, 2, "shop_a", "SKU-2", "22.00", None, "USD", "2026-03-21T11:01:00"),
    ]
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=run_log_df(spark, runs), product_snapshots=snapshots_df(spark, snaps))
    assert _ranked(reporting.alert_top_changes(spark, tables_dir), "external_id") == [("SKU-2",), ("SKU-1",)]
    assert [r.external_id for r in reporting.list_price_changes_page(spark, tables_dir, "shop_a").orderBy("position").collect()] == ["SKU-2", "SKU-1"]


def test_processed_datasets_round_trip(spark, alert_tables, tmp_path):
    result = reporting.read_processed_datasets(spark, alert_tables, out_dir=str(tmp_path / "out")).collect()
    assert result
    for row in result:
        values = row.asDict()
        counts = [v for k, v in values.items() if k != "dataset" and k != "format" and isinstance(v, int)]
        assert len(set(counts)) == 1, values


def test_refresh_reports_counts(spark, tables_dir, tmp_path):
    shops = shops_df(spark, [("shop_a", True, "https://a.test/", "site_a", "http"), ("shop_off", False, "https://o.test/", "site_b", "http")])
    write_tables(spark, tables_dir, shops=shops, run_log=run_log_df(spark, ALERT_RUNS), product_snapshots=snapshots_df(spark, ALERT_SNAPSHOTS))
    counts = reporting.refresh_reports(spark, tables_dir, out_dir=str(tmp_path / "reports")).collect()
    assert {r.source_name for r in counts} == {"shop_a"}


def test_alert_summary_read_back_equals_written(spark, alert_tables, tmp_path):
    out = str(tmp_path / "summary")
    written = reporting.alert_summary(spark, alert_tables, out_dir=out).collect()
    read = reporting.load_alert_summary(spark, out).select(*[f.name for f in ALERT_SUMMARY.fields]).collect()
    assert sorted(read) == sorted(written)
    (one,) = reporting.read_alert_summary(spark, alert_tables, "shop_a", out_dir=str(tmp_path / "again")).collect()
    assert one.latest_successful_run_id == 2
    with pytest.raises(LookupError):
        reporting.read_alert_summary(spark, alert_tables, "no_such_shop")
