"""Structured Streaming jobs over the run ledger.

``stream_run_ledger`` keeps the current state of every run as a streaming
aggregation: the fold of status rows is associative (latest row by seq, earliest
start, latest success counters), so Spark's state store holds one partial
aggregate per run and each micro-batch emits only the runs it changed.

``incremental_ingest`` is driven by runs changing state: when a status row arrives,
that run's change events are computed against its previous successful run, and those
of the next successful run of the same shop against what now precedes it.  Results are written per micro-batch and resolved by
"latest batch wins" per run, so a restart that replays a batch rewrites exactly
its own folder and the final table always equals a full backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfwatch.operators import changes, ledger
from shelfwatch.schemas import CHANGE_EVENTS, RUN_LOG
from shelfwatch.session import checkpoint_dir, fresh_dir
from shelfwatch.sources import files, tables


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", IntegerType(), True)])


def _ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None, name_filter: str | None) -> DataFrame:
    reader = spark.readStream.schema(RUN_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(source)


def _ledger_source(spark: SparkSession, tables_dir: str, source: str | None) -> tuple[str, str | None]:
    """The folder ledger rows arrive in; by default that of the stored run log.

    A run log of one file is not a folder, so the tables folder is read, filtered to that file.
    """
    run_log = tables.table_path(tables_dir, "run_log")
    if source is not None or files.is_folder(spark, run_log):
        return source or run_log, None
    return tables_dir.rstrip("/"), "run_log.parquet"


def _run_state_partials(rows: DataFrame) -> DataFrame:
    succeeded = F.col("status") == ledger.SUCCEEDED
    return rows.groupBy("run_id").agg(
        F.max_by(F.struct("status", "finished_at", "error_message", "source_name"), "seq").alias("current"),
        F.max("seq").alias("last_seq"),
        F.min("started_at").alias("started_at"),
        F.max_by(F.struct("records_fetched", "records_inserted"), F.when(succeeded, F.col("seq"))).alias("counters"),
        F.max(F.when(succeeded, F.col("seq"))).alias("success_seq"),
    )


def _state_columns(state: DataFrame) -> DataFrame:
    status = F.col("current.status")
    return state.select(
        "run_id",
        F.col("current.source_name").alias("source_name"),
        status.alias("status"),
        "started_at",
        F.when(status != ledger.RUNNING, F.col("current.finished_at")).alias("finished_at"),
        F.coalesce(F.col("counters.records_fetched"), F.lit(0)).cast("long").alias("records_fetched"),
        F.coalesce(F.col("counters.records_inserted"), F.lit(0)).cast("long").alias("records_inserted"),
        F.when(status == ledger.FAILED, F.col("current.error_message")).alias("error_message"),
    )


def stream_run_ledger(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current state of every run from the ledger read as a stream.

    ``source`` is the folder (or file) the ledger rows arrive in; it defaults to
    the stored run_log.  Runs to completion (available-now trigger) with a
    checkpoint, so calling it again after more rows arrive resumes where it
    stopped.  Returns the current state of every run, as ``run_ledger``.
    """
    checkpoint_dir(spark)
    out_dir = out_dir or fresh_dir(spark, "stream_run_ledger")
    folder, name_filter = _ledger_source(spark, tables_dir, source)
    partials = _run_state_partials(_ledger_stream(spark, folder, files_per_batch, name_filter))

    def publish(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    query = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_run_state(spark, out_dir)


def current_run_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Resolve the published updates: the latest update of each run wins."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in updates.columns if c != "batch_id"]), "batch_id").alias("row"))
    return _state_columns(latest.select("row.*"))


def incremental_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the change event table equal to a full backfill while runs complete as a stream.

    Each micro-batch appends its ledger rows to the job's ledger copy, folds it,
    and recomputes the events of every run with a new status row and of the next
    successful run of its shop, if there is one.  This also covers runs that complete
    late and successes that a later row revokes.  Snapshots of a
    run are complete before its succeeded row is written, so they are read from
    the stored table when the run is processed.
    """
    checkpoint_dir(spark)
    out_dir = out_dir or fresh_dir(spark, "incremental_ingest")
    folder, name_filter = _ledger_source(spark, tables_dir, source)
    snapshots = tables.product_snapshots(spark, tables_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")
        rows = (
            spark.read.schema(_with_batch(RUN_LOG))
            .parquet(f"{out_dir}/ledger")
            .where(F.col("batch_id") <= batch_id)
            .drop("batch_id")
        )
        state = ledger.run_ledger(rows).checkpoint(eager=True)
        changed = batch.select("run_id").distinct()
        affected = ledger.runs_to_compare(state, changed).checkpoint(eager=True)
        events = changes.detect_price_changes(snapshots, state, affected)
        events.write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}")
        affected.write.mode("overwrite").parquet(f"{out_dir}/recomputed/batch_id={batch_id}")

    query = (
        _ledger_stream(spark, folder, files_per_batch, name_filter)
        .writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_events(spark, out_dir)


def current_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Resolve the per-batch results: each run's events come from the last batch that recomputed it."""
    recomputed = spark.read.schema("scrape_run_id bigint, batch_id int").parquet(f"{out_dir}/recomputed")
    latest = recomputed.groupBy("scrape_run_id").agg(F.max("batch_id").alias("batch_id"))
    events = spark.read.schema(_with_batch(CHANGE_EVENTS)).parquet(f"{out_dir}/events")
    return events.join(latest, ["scrape_run_id", "batch_id"], "left_semi").select(*changes.EVENT_COLUMNS)
