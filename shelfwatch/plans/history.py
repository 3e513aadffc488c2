"""Jobs over the stored history: run ledger, snapshots, change events and the catalog.

Each job takes a SparkSession and the folder holding the stored tables and
returns a DataFrame; parameters that pick one run or shop default to a value
derived from the tables, so every job can run over whole tables unattended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import changes, ledger, snapshots
from shelfwatch.schemas import CHANGE_EVENTS
from shelfwatch.session import fresh_dir
from shelfwatch.sources import files, tables


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.run_ledger(tables.run_log(spark, tables_dir))


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run, folded from the append-only status rows."""
    return _ledger(spark, tables_dir).select(*ledger.RUN_STATE_COLUMNS)


def previous_successful_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run, the newest earlier successful run of the same shop."""
    return ledger.previous_successful_run(_ledger(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The newest runs of each shop, any status."""
    return ledger.recent_runs(_ledger(spark, tables_dir), limit)


def newest_run_id(spark: SparkSession, tables_dir: str) -> int:
    """The greatest run id in the ledger (the default run for single-run reads)."""
    value = tables.run_log(spark, tables_dir).agg(F.max("run_id")).first()[0]
    if value is None:
        raise LookupError("the run ledger is empty")
    return int(value)


def run_by_id(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The current state of one run; an unknown id is an error.  Defaults to the newest run."""
    run_id = newest_run_id(spark, tables_dir) if run_id is None else run_id
    return ledger.run_by_id(_ledger(spark, tables_dir), tables.run_log(spark, tables_dir), run_id)


def dedupe_run_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot per product within each run: the highest id."""
    return snapshots.dedupe_run_snapshots(tables.product_snapshots(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events of every successful run against its previous successful run (not written)."""
    return changes.detect_price_changes(tables.product_snapshots(spark, tables_dir), _ledger(spark, tables_dir))


def detect_price_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill all change events and store them partitioned by shop and run.

    Each backfill is a new version below ``out_dir`` that takes the place of the one before, also for
    runs that no longer have events.  Returns the stored events.
    """
    out_dir = out_dir or fresh_dir(spark, "price_change_events")
    files.write_version(price_change_events(spark, tables_dir), out_dir, ["source_name", "scrape_run_id"])
    return stored_price_changes(spark, out_dir)


def stored_price_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The change events of the latest complete backfill in ``out_dir``; an error if there is none."""
    newest = files.newest_version(spark, out_dir)
    if newest is None:
        raise FileNotFoundError(f"no change events are stored in {out_dir}")
    return files.read_partitioned_table(spark, newest, CHANGE_EVENTS).select(*changes.EVENT_COLUMNS)


def currency_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose currency changed since the shop's previous successful run (never change events)."""
    return changes.currency_switches(tables.product_snapshots(spark, tables_dir), _ledger(spark, tables_dir))


def recent_price_changes(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The most recent change events of each shop."""
    return changes.recent_price_changes(price_change_events(spark, tables_dir), limit)


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot of every product each shop ever listed in a successful run."""
    return snapshots.current_catalog(tables.product_snapshots(spark, tables_dir), _ledger(spark, tables_dir))


def latest_successful_run(spark: SparkSession, tables_dir: str, recent_limit: int = 50) -> DataFrame:
    """Per shop: newest successful run among its recent runs, the one before it, baseline mode."""
    return ledger.latest_successful_run(_ledger(spark, tables_dir), tables.shops(spark, tables_dir), recent_limit)


def new_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in a shop's latest successful run and absent from the one before it."""
    latest = latest_successful_run(spark, tables_dir)
    return snapshots.new_product_ids(tables.product_snapshots(spark, tables_dir), latest)


def source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshots of each shop, newest first, without de-duplication."""
    return snapshots.source_history(tables.product_snapshots(spark, tables_dir))


def product_history(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The last snapshots of every product by time."""
    return snapshots.product_history(tables.product_snapshots(spark, tables_dir), limit)


def run_snapshots(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """All snapshots of one run in id order.  Defaults to the newest run that has snapshots."""
    stored = tables.product_snapshots(spark, tables_dir)
    if run_id is None:
        run_id = stored.agg(F.max("scrape_run_id")).first()[0]
        if run_id is None:
            raise LookupError("no snapshots are stored")
    return snapshots.run_snapshots(stored, int(run_id))


def select_sources(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Snapshots of the enabled shops, or of one named enabled shop."""
    return snapshots.select_sources(tables.product_snapshots(spark, tables_dir), tables.shops(spark, tables_dir), name)


def list_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured shop, enabled or not, by name."""
    return snapshots.list_sources(tables.shops(spark, tables_dir))
