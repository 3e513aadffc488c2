"""The run ledger: append-only status rows folded into the current state of each run.

A run starts with a ``running`` row and gains one ``succeeded`` or ``failed``
row when it finishes.  Folding keeps the row with the greatest ``seq`` as the
current one, so it does not depend on the order rows arrive in and exact
repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.money import duration_seconds, safe_ratio
from shelfwatch.operators.ranking import top_n

SUCCEEDED = "succeeded"
FAILED = "failed"
RUNNING = "running"

RUN_STATE_COLUMNS = [
    "run_id",
    "source_name",
    "status",
    "started_at",
    "finished_at",
    "records_fetched",
    "records_inserted",
    "error_message",
]


def run_ledger(run_log: DataFrame) -> DataFrame:
    """Current state of every run.

    status, finished_at and error_message come from the row with the greatest
    seq; the counters from the latest succeeded row (0 without one); started_at
    is the earliest start.  A run that never finished stays running.
    """
    succeeded = F.col("status") == SUCCEEDED
    folded = run_log.groupBy("run_id").agg(
        F.max_by(F.struct("status", "finished_at", "error_message", "source_name"), "seq").alias("current"),
        F.min("started_at").alias("started_at"),
        F.max_by(F.struct("records_fetched", "records_inserted"), F.when(succeeded, F.col("seq"))).alias("counters"),
    )
    status = F.col("current.status")
    return folded.select(
        "run_id",
        F.col("current.source_name").alias("source_name"),
        status.alias("status"),
        "started_at",
        F.when(status != RUNNING, F.col("current.finished_at")).alias("finished_at"),
        F.coalesce(F.col("counters.records_fetched"), F.lit(0)).cast("long").alias("records_fetched"),
        F.coalesce(F.col("counters.records_inserted"), F.lit(0)).cast("long").alias("records_inserted"),
        F.when(status == FAILED, F.col("current.error_message")).alias("error_message"),
    )


def previous_successful_run(ledger: DataFrame) -> DataFrame:
    """For every run, the greatest smaller run id of the same shop whose status is succeeded.

    A backward as-of join written as a running max over the shop's earlier runs;
    runs of one shop are few (a handful a day), so the window per shop is small.
    """
    earlier = Window.partitionBy("source_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return ledger.select(
        "source_name",
        "run_id",
        "status",
        F.max(F.when(F.col("status") == SUCCEEDED, F.col("run_id"))).over(earlier).alias("previous_run_id"),
    )


def runs_to_compare(ledger: DataFrame, changed: DataFrame) -> DataFrame:
    """(scrape_run_id) of the ``changed`` runs (run_id) and of the next successful run of each one's shop.

    These are the runs whose change events can differ after the changed runs have a new state.
    """
    later = Window.partitionBy("source_name").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    next_success = F.min(F.when(F.col("status") == SUCCEEDED, F.col("run_id"))).over(later)
    touched = ledger.select("run_id", next_success.alias("next_run_id")).join(changed, "run_id", "left_semi")
    both = touched.select(F.explode(F.array_compact(F.array("run_id", "next_run_id"))).alias("scrape_run_id"))
    return both.distinct()


def recent_runs(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest runs of each shop, any status, newest first."""
    ranked = top_n(ledger, ["source_name"], [F.col("run_id").desc()], limit)
    return ranked.select("source_name", "rank", *[c for c in RUN_STATE_COLUMNS if c != "source_name"])


def run_by_id(ledger: DataFrame, run_log: DataFrame, run_id: int) -> DataFrame:
    """The state of one run; an unknown run id is an error."""
    if run_log.where(F.col("run_id") == F.lit(run_id)).limit(1).count() == 0:
        raise LookupError(f"scrape run {run_id} does not exist")
    return ledger.where(F.col("run_id") == F.lit(run_id)).select(*RUN_STATE_COLUMNS)


def run_summary(ledger: DataFrame) -> DataFrame:
    """Runs with success flag, duration and insert rate (validity rate is the same number)."""
    rate = safe_ratio("records_inserted", "records_fetched", 4)
    return ledger.select(
        F.col("run_id").alias("scrape_run_id"),
        "source_name",
        "status",
        (F.col("status") == SUCCEEDED).alias("success_flag"),
        "started_at",
        "finished_at",
        duration_seconds("started_at", "finished_at").alias("duration_seconds"),
        "records_fetched",
        "records_inserted",
        rate.alias("insert_rate"),
        rate.alias("validity_rate"),
        "error_message",
    )


def run_summary_processed(ledger: DataFrame, limit: int | None = 50) -> DataFrame:
    """The ``limit`` newest runs of each shop with their summary columns and rank."""
    return top_n(run_summary(ledger), ["source_name"], [F.col("scrape_run_id").desc()], limit)


def latest_successful_run(ledger: DataFrame, shops: DataFrame, recent_limit: int | None = 50) -> DataFrame:
    """Per shop: the newest successful run among its ``recent_limit`` newest runs, the
    successful run before it, and baseline mode (no previous run)."""
    recent = run_summary_processed(ledger, recent_limit)
    latest = recent.groupBy("source_name").agg(
        F.max(F.when(F.col("success_flag"), F.col("scrape_run_id"))).alias("latest_run_id")
    )
    previous = previous_successful_run(ledger).select(
        F.col("run_id").alias("latest_run_id"), F.col("previous_run_id")
    )
    per_shop = latest.join(previous, "latest_run_id", "left")
    return (
        shops.select(F.col("name").alias("source_name"))
        .join(per_shop, "source_name", "left")
        .select(
            "source_name",
            "latest_run_id",
            "previous_run_id",
            F.col("previous_run_id").isNull().alias("baseline_mode"),
        )
    )
