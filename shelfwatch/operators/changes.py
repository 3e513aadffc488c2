"""Price change events between each successful run and the previous successful run of its shop.

The baseline is the shop's previous successful *run*, not the product's previous
observation: a product that skipped a run has no event when it returns, and a
currency switch has none either.  On the previous side duplicates collapse to
the highest id; on the current side every duplicate is compared.

One plan serves a single run or a full backfill.  The run pairs are tiny (one
row per run) and are joined by Spark's size-checked broadcast; the snapshot
sides meet in one equi-join on (source, run, external_id), so the sponsored
card is split across runs and a hot key is left to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwatch.functions.money import absolute_difference, effective_price, percentage_difference
from shelfwatch.operators.ledger import SUCCEEDED, previous_successful_run
from shelfwatch.operators.ranking import top_n
from shelfwatch.operators.snapshots import latest_row_per, successful_snapshots
from shelfwatch.schemas import MONEY, PERCENT

EVENT_COLUMNS = [
    "current_snapshot_id",
    "previous_snapshot_id",
    "scrape_run_id",
    "source_name",
    "external_id",
    "product_name",
    "currency",
    "previous_price",
    "current_price",
    "absolute_difference",
    "percentage_difference",
    "changed_at",
]


def run_pairs(ledger: DataFrame) -> DataFrame:
    """(scrape_run_id, previous_run_id) for every successful run that has a previous successful run."""
    return (
        previous_successful_run(ledger)
        .where((F.col("status") == SUCCEEDED) & F.col("previous_run_id").isNotNull())
        .select(F.col("run_id").alias("scrape_run_id"), "previous_run_id")
    )


def _only_runs_of(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Snapshots within the range of run ids that ``pairs`` and their previous runs span.

    The two bounds go into the scan, so Parquet statistics and partition pruning skip older
    history however many runs are diffed.  The joins then pick the exact runs.
    """
    first, last = pairs.agg(F.min("previous_run_id"), F.max("scrape_run_id")).first()
    return snapshots.where(F.col("scrape_run_id").between(F.lit(first), F.lit(last)))


def _paired_with_previous(snapshots: DataFrame, ledger: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Every snapshot of each successful run (or of ``runs``) beside the highest-id snapshot of the
    same product in the shop's previous successful run; products absent there are dropped."""
    pairs = run_pairs(ledger)
    if runs is not None:
        pairs = pairs.join(runs.select("scrape_run_id").distinct(), "scrape_run_id", "left_semi")
        snapshots = _only_runs_of(snapshots, pairs)
    ok = successful_snapshots(snapshots, ledger).select(
        "id", "scrape_run_id", "source_name", "external_id", "product_name", "currency", "sale_price", "listed_price", "scraped_at"
    )
    current = ok.join(pairs, "scrape_run_id", "inner")
    previous_runs = pairs.select(F.col("previous_run_id").alias("scrape_run_id")).distinct()
    previous = latest_row_per(
        ok.join(previous_runs, "scrape_run_id", "left_semi"),
        ["source_name", "scrape_run_id", "external_id"],
        ["id", "scrape_run_id", "source_name", "external_id", "currency", "sale_price", "listed_price"],
    ).select(
        F.col("id").alias("previous_snapshot_id"),
        F.col("scrape_run_id").alias("previous_run_id"),
        F.col("source_name").alias("p_source_name"),
        F.col("external_id").alias("p_external_id"),
        F.col("currency").alias("p_currency"),
        effective_price("sale_price", "listed_price").alias("previous_price"),
    )
    cur_price = effective_price("sale_price", "listed_price")
    joined = current.withColumn("current_price", cur_price).join(
        previous,
        (current["source_name"] == previous["p_source_name"])
        & (current["previous_run_id"] == previous["previous_run_id"])
        & (current["external_id"] == previous["p_external_id"]),
        "inner",
    )
    return joined.drop(previous["previous_run_id"]).drop("p_source_name", "p_external_id")


def detect_price_changes(snapshots: DataFrame, ledger: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Change events of every successful run (or of ``runs``, a frame of scrape_run_id) against
    its previous successful run.

    An event is emitted when the currencies are equal and the effective prices
    (sale price if present, else listed) differ.  The event id is the current
    snapshot id and changed_at is the current snapshot's scraped_at.
    """
    joined = _paired_with_previous(snapshots, ledger, runs)
    # Snapshots with room for larger prices give events with as much room.
    price = joined.schema["current_price"].dataType
    percent = PERCENT if price == MONEY else DecimalType(38, 2)
    # One condition, not two conjuncts, so the currency test stays out of the join keys: the
    # previous side is already hash-partitioned on (shop, run, product) by its de-duplication
    # and meets the current side without a second shuffle.
    same_currency_and_moved = F.when(
        F.col("currency") == F.col("p_currency"), F.col("current_price") != F.col("previous_price")
    ).otherwise(F.lit(False))
    changed = joined.where(same_currency_and_moved)
    return changed.select(
        F.col("id").alias("current_snapshot_id"),
        "previous_snapshot_id",
        "scrape_run_id",
        "source_name",
        "external_id",
        "product_name",
        "currency",
        "previous_price",
        "current_price",
        absolute_difference("current_price", "previous_price", price).alias("absolute_difference"),
        percentage_difference("current_price", "previous_price", percent).alias("percentage_difference"),
        F.col("scraped_at").alias("changed_at"),
    )


def currency_switches(snapshots: DataFrame, ledger: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Products whose currency differs from their previous successful run's snapshot.

    These pairs never become change events (prices in two currencies are not
    compared), so this lists them with both currencies and both effective prices.
    """
    joined = _paired_with_previous(snapshots, ledger, runs)
    switched = joined.where(F.coalesce(F.col("currency") != F.col("p_currency"), F.lit(False)))
    return switched.select(
        F.col("id").alias("current_snapshot_id"),
        "previous_snapshot_id",
        "scrape_run_id",
        "source_name",
        "external_id",
        "product_name",
        F.col("p_currency").alias("previous_currency"),
        "currency",
        "previous_price",
        "current_price",
        F.col("scraped_at").alias("switched_at"),
    )


def recent_price_changes(events: DataFrame, limit: int | None = 50) -> DataFrame:
    """The ``limit`` most recent events of each shop (changed_at, then event id, descending)."""
    return top_n(events, ["source_name"], [F.col("changed_at").desc(), F.col("current_snapshot_id").desc()], limit)
