"""Stored product snapshots: history reads, de-duplication and the current catalog.

A product is (source_name, external_id); time is the run id.  Picking one row
per product uses an aggregate (``max_by`` on the snapshot id), not a window:
the aggregate combines map-side before the shuffle, so the sponsored card that
repeats on every listing page never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.ledger import SUCCEEDED
from shelfwatch.operators.ranking import rank_within, top_n
from shelfwatch.schemas import PRODUCT_SNAPSHOTS
from shelfwatch.session import checkpoint_dir

SNAPSHOT_COLUMNS = [f.name for f in PRODUCT_SNAPSHOTS.fields]

# Up to this many snapshot ids (some tens of MB) are sent to every executor.
IDS_TO_BROADCAST = 2_000_000


def successful_snapshots(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Snapshots of runs whose current status is succeeded (failed and stale runs left partial rows)."""
    ok = ledger.where(F.col("status") == SUCCEEDED).select(F.col("run_id").alias("scrape_run_id"))
    return snapshots.join(ok, "scrape_run_id", "left_semi")


def latest_row_per(df: DataFrame, keys: list[str], columns: list[str], order: str = "id") -> DataFrame:
    """The whole row with the greatest ``order`` value per ``keys``, as a map-side-combined aggregate."""
    rest = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    # Keys come from the grouping columns, so the output keeps the aggregate's hash partitioning
    # and a join on the same keys does not shuffle it again.
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def dedupe_run_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per (source, run, external_id): the one with the highest id.

    Few rows of a run repeat, so the wide rows are shuffled first and sorted once, in parts of moderate size.
    """
    keys = ["source_name", "scrape_run_id", "external_id"]
    return latest_row_per(snapshots.repartition(*keys), keys, SNAPSHOT_COLUMNS)


def _with_newest_ids(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """The snapshots whose id is the highest of some ``keys``, found from keys and ids alone.

    Whole snapshots are wide, so those that a newer one replaces are left out before any sort or shuffle.
    """
    checkpoint_dir(snapshots.sparkSession)
    newest = snapshots.groupBy(*keys).agg(F.max("id").alias("id")).select("id").checkpoint(eager=True)
    if newest.count() <= IDS_TO_BROADCAST:
        newest = F.broadcast(newest)
    return snapshots.join(newest, "id", "left_semi")


def current_catalog(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """The highest-id snapshot of every product ever seen in a successful run.

    A product missing from later runs stays in the catalog.  rank orders each
    shop's catalog by product_name, then external_id (code point order).
    """
    product = ["source_name", "external_id"]
    newest = _with_newest_ids(successful_snapshots(snapshots, ledger), product)
    latest = latest_row_per(newest, product, SNAPSHOT_COLUMNS)
    return rank_within(latest, ["source_name"], [F.col("product_name").asc(), F.col("external_id").asc()])


def source_history(snapshots: DataFrame) -> DataFrame:
    """Every snapshot, any run status, ranked within its shop newest first (scraped_at, then id)."""
    return rank_within(
        snapshots, ["source_name"], [F.col("scraped_at").desc(), F.col("id").desc()], rank_type="long"
    )


def product_history(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest snapshots of every product by scraped_at, then id."""
    ranked = top_n(snapshots, ["source_name", "external_id"], [F.col("scraped_at").desc(), F.col("id").desc()], limit)
    return ranked.select(
        "source_name",
        "external_id",
        "rank",
        "id",
        "scrape_run_id",
        "product_name",
        "currency",
        "listed_price",
        "sale_price",
        "availability",
        "scraped_at",
    )


def run_snapshots(snapshots: DataFrame, run_id: int) -> DataFrame:
    """All snapshots of one run in id order, duplicates kept; an unknown run gives no rows."""
    one_run = snapshots.where(F.col("scrape_run_id") == F.lit(run_id))
    return rank_within(one_run, ["scrape_run_id"], [F.col("id").asc()], rank_type="long").select(
        *SNAPSHOT_COLUMNS, "rank"
    )


def select_shops(shops: DataFrame, name: str | None = None) -> DataFrame:
    """(source_name) of the enabled shops, or of one named shop that must exist and be enabled."""
    enabled = shops.where(F.col("enabled"))
    if name is None:
        if enabled.limit(1).count() == 0:
            raise ValueError("no enabled shop is configured")
        return enabled.select(F.col("name").alias("source_name"))
    match = shops.where(F.col("name") == F.lit(name)).select("enabled").collect()
    if not match:
        raise LookupError(f"unknown shop: {name}")
    if not any(row.enabled for row in match):
        raise ValueError(f"shop is disabled: {name}")
    return enabled.where(F.col("name") == F.lit(name)).select(F.col("name").alias("source_name"))


def select_sources(snapshots: DataFrame, shops: DataFrame, name: str | None = None) -> DataFrame:
    """Restrict snapshots to enabled shops, or to one named shop that must exist and be enabled."""
    return snapshots.join(select_shops(shops, name), "source_name", "left_semi").select(*SNAPSHOT_COLUMNS)


def list_sources(shops: DataFrame) -> DataFrame:
    """Every configured shop, enabled or not, with its position by name."""
    return rank_within(shops, [], [F.col("name").asc()]).select(
        "name", "enabled", "base_url", "scraper", "fetcher", "rank"
    )


def new_product_ids(snapshots: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Products in a shop's latest successful run and absent from the successful run before it.

    ``latest_runs`` has source_name, latest_run_id, previous_run_id; shops missing
    either run give no rows.
    """
    pairs = latest_runs.where(F.col("latest_run_id").isNotNull() & F.col("previous_run_id").isNotNull())
    keys = snapshots.select("source_name", "scrape_run_id", "external_id")
    latest = keys.join(
        pairs.select("source_name", F.col("latest_run_id").alias("scrape_run_id")), ["source_name", "scrape_run_id"], "left_semi"
    )
    previous = keys.join(
        pairs.select("source_name", F.col("previous_run_id").alias("scrape_run_id")), ["source_name", "scrape_run_id"], "left_semi"
    ).select("source_name", "external_id")
    return latest.join(previous, ["source_name", "external_id"], "left_anti").distinct().select(
        "source_name", "external_id", "scrape_run_id"
    )
