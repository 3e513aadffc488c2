"""Streaming jobs equal their batch backfills, including after restarts and late runs."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import one_shop, run_log_df, snapshots_df, write_tables
from shelfwatch.operators import changes, ledger
from shelfwatch.streaming import incremental

RUNS = [
    (1, "shop_a", "succeeded", "2026-03-21T00:15:00", 2, 2),
    (2, "shop_a", "succeeded", "2026-03-21T12:15:00", 2, 2),
    (3, "shop_a", "failed", "2026-03-21T18:15:00", 2, 0),
    (4, "shop_a", "succeeded", "2026-03-22T00:15:00", 2, 2),
]
SNAPSHOTS = [
    (1, 1, "shop_a", "SKU-1", "10.00", None, "USD", "2026-03-21T00:16:00"),
    (2, 1, "shop_a", "SKU-2", "20.00", None, "USD", "2026-03-21T00:16:00"),
    (3, 2, "shop_a", "SKU-1", "11.00", None, "USD", "2026-03-21T12:16:00"),
    (4, 2, "shop_a", "SKU-2", "20.00", "18.00", "USD", "2026-03-21T12:16:00"),
    (5, 3, "shop_a", "SKU-1", "50.00", None, "USD", "2026-03-21T18:16:00"),
    (6, 4, "shop_a", "SKU-1", "12.00", None, "USD", "2026-03-22T00:16:00"),
    (7, 4, "shop_a", "SKU-2", "21.00", None, "USD", "2026-03-22T00:16:00"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_file(df, path):
    """Write rows as one Parquet file, as an upstream writer delivers a ledger file."""
    frame = df.toPandas()
    for name in ("started_at", "finished_at", "created_at"):
        frame[name] = pd.to_datetime(frame[name]).dt.tz_localize("UTC")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    stamp = pa.timestamp("us", tz="UTC")
    schema = pa.schema(
        [
            ("seq", pa.int64()),
            ("run_id", pa.int64()),
            ("source_name", pa.string()),
            ("status", pa.string()),
            ("started_at", stamp),
            ("finished_at", stamp),
            ("records_fetched", pa.int64()),
            ("records_inserted", pa.int64()),
            ("error_message", pa.string()),
            ("created_at", stamp),
        ]
    )
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)


def _deliver(log, folder, parts, start=0):
    """Write the ledger rows of each group of run ids as one new file in the arrival folder."""
    for i, run_ids in enumerate(parts, start):
        _write_file(log.where(F.col("run_id").isin(*run_ids)), f"{folder}/part{i}.parquet")


def test_incremental_ingest_equals_backfill_with_late_run_and_restart(spark, tables_dir, tmp_path):
    log = run_log_df(spark, RUNS)
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=log, product_snapshots=snapshots_df(spark, SNAPSHOTS))
    backfill = changes.detect_price_changes(snapshots_df(spark, SNAPSHOTS), ledger.run_ledger(log)).select(*changes.EVENT_COLUMNS)
    arrivals, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    # Run 2 completes late: after run 4 has already been processed.
    _deliver(log, arrivals, [[1], [3, 4]])
    first = incremental.incremental_ingest(spark, tables_dir, out_dir=out, source=arrivals, files_per_batch=1)
    assert _rows(first) == _rows(changes.detect_price_changes(snapshots_df(spark, SNAPSHOTS), ledger.run_ledger(log.where(F.col("run_id") != 2))))
    _deliver(log, arrivals, [[2]], start=9)
    resumed = incremental.incremental_ingest(spark, tables_dir, out_dir=out, source=arrivals, files_per_batch=1)
    assert _rows(resumed) == _rows(backfill)
    # A restart with nothing new changes nothing.
    again = incremental.incremental_ingest(spark, tables_dir, out_dir=out, source=arrivals, files_per_batch=1)
    assert _rows(again) == _rows(backfill)


def test_revoked_success_takes_its_events_back(spark, tables_dir, tmp_path):
    log = run_log_df(spark, RUNS)
    write_tables(spark, tables_dir, shops=one_shop(spark), run_log=log, product_snapshots=snapshots_df(spark, SNAPSHOTS))
    arrivals, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    _deliver(log, arrivals, [[1, 2, 3, 4]])
    before = incremental.incremental_ingest(spark, tables_dir, out_dir=out, source=arrivals)
    assert {r.scrape_run_id for r in before.collect()} == {2, 4}
    revoked = log.where("run_id = 2 AND status = 'succeeded'").withColumns({"seq": F.lit(1000).cast("long"), "status": F.lit("failed")})
    _write_file(revoked, f"{arrivals}/revoked.parquet")
    after = incremental.incremental_ingest(spark, tables_dir, out_dir=out, source=arrivals)
    backfill = changes.detect_price_changes(snapshots_df(spark, SNAPSHOTS), ledger.run_ledger(log.union(revoked)))
    assert _rows(after) == _rows(backfill.select(*changes.EVENT_COLUMNS))
    assert {r.scrape_run_id for r in after.collect()} == {4}


def test_stream_run_ledger_equals_batch_fold(spark, tables_dir, tmp_path):
    log = run_log_df(spark, RUNS)
    arrivals, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    _deliver(log.where(F.col("status") == "running"), arrivals, [[1, 2, 3, 4]])
    state = incremental.stream_run_ledger(spark, tables_dir, out_dir=out, source=arrivals)
    assert {r.status for r in state.collect()} == {"running"}
    finals = log.where(F.col("status") != "running")
    _write_file(finals, f"{arrivals}/finals.parquet")
    state = incremental.stream_run_ledger(spark, tables_dir, out_dir=out, source=arrivals)
    expected = ledger.run_ledger(log).select(*ledger.RUN_STATE_COLUMNS)
    assert _rows(state.select(*ledger.RUN_STATE_COLUMNS)) == _rows(expected)


def test_a_stored_run_log_of_several_files_is_read_as_a_stream(spark, tables_dir):
    log = run_log_df(spark, RUNS)
    write_tables(spark, tables_dir, product_snapshots=snapshots_df(spark, SNAPSHOTS), run_log=log.repartition(3))
    state = incremental.stream_run_ledger(spark, tables_dir).select(*ledger.RUN_STATE_COLUMNS)
    assert _rows(state) == _rows(ledger.run_ledger(log).select(*ledger.RUN_STATE_COLUMNS))
    assert {r.current_snapshot_id for r in incremental.incremental_ingest(spark, tables_dir).collect()} == {3, 4, 6, 7}
