"""History that ingests add to the stored tables, and that the next ingest reads.

Nothing stored is changed or deleted.  Each ingest writes a batch of its own: snapshots,
change events, rejects and the list of runs whose events it computed, and at last the ledger rows
that close its runs.  A batch counts only once these ledger rows are there, so a job that
dies leaves nothing that is read.  Of several batches with the same run the latest counts, also
where it has no rows for that run.  One ingest at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from shelfwatch.schemas import CHANGE_EVENTS, PRODUCT_SNAPSHOTS, REJECTS, RUN_LOG
from shelfwatch.sources import files, tables

# Room for every price that a card can name, in cents.
WIDE_MONEY = DecimalType(30, 2)
WIDE_PERCENT = DecimalType(38, 2)

_PRICES = {"listed_price", "sale_price", "previous_price", "current_price", "absolute_difference"}


def widened(schema: StructType) -> StructType:
    """The schema with room for prices of any size."""
    wide = {name: WIDE_MONEY for name in _PRICES} | {"percentage_difference": WIDE_PERCENT}
    return StructType([StructField(f.name, wide.get(f.name, f.dataType), f.nullable) for f in schema.fields])


WIDE_SNAPSHOTS, WIDE_EVENTS = widened(PRODUCT_SNAPSHOTS), widened(CHANGE_EVENTS)
COMPARED_RUNS = StructType([f for f in CHANGE_EVENTS.fields if f.name == "scrape_run_id"])


class HistoryStore:
    """The stored tables in ``tables_dir`` with all that ingests have added in ``store_dir``, if one is given."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None):
        self.spark, self.tables_dir, self.store_dir = spark, tables_dir, store_dir

    def _added(self, name: str, schema: StructType) -> DataFrame:
        """Rows of all batches of a table, with their ``batch``."""
        schema = StructType([*schema.fields, StructField("batch", StringType())])
        if self.store_dir is None or not files.exists(self.spark, f"{self.store_dir}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.store_dir}/{name}")

    def _latest(self, name: str, schema: StructType, runs: DataFrame) -> DataFrame:
        """Rows of a table whose batch is the latest complete one that ``runs`` (scrape_run_id, batch) has for their run."""
        complete = self._added("run_log", RUN_LOG).select("batch").distinct()
        latest = runs.join(complete, "batch", "left_semi").groupBy("scrape_run_id").agg(F.max("batch").alias("batch"))
        return self._added(name, schema).join(latest, ["scrape_run_id", "batch"], "left_semi").select(*schema.fieldNames())

    def _closed(self) -> DataFrame:
        return self._added("run_log", RUN_LOG).select(F.col("run_id").alias("scrape_run_id"), "batch")

    def run_log(self) -> DataFrame:
        """All ledger rows, those of ingests included."""
        return tables.run_log(self.spark, self.tables_dir).unionByName(self._added("run_log", RUN_LOG).drop("batch"))

    def snapshots(self) -> DataFrame:
        """All snapshots; what an ingest stored for a run replaces everything stored for it before."""
        before = tables.product_snapshots(self.spark, self.tables_dir)
        kept = before.join(self._closed().select("scrape_run_id").distinct(), "scrape_run_id", "left_anti")
        return kept.unionByName(self._latest("product_snapshots", WIDE_SNAPSHOTS, self._closed()))

    def last_snapshot_id(self) -> int:
        """The greatest id of all snapshots ever stored, replaced ones included; 0 without any."""
        stored = tables.product_snapshots(self.spark, self.tables_dir).select("id")
        ids = stored.unionByName(self._added("product_snapshots", WIDE_SNAPSHOTS).select("id"))
        return ids.agg(F.max("id")).first()[0] or 0

    def events(self) -> DataFrame:
        """Change events of all runs that an ingest compared."""
        return self._latest("price_change_events", WIDE_EVENTS, self._added("compared_runs", COMPARED_RUNS))

    def rejects(self) -> DataFrame:
        """Cards that ingests did not store, with the reasons."""
        return self._latest("rejects", REJECTS, self._closed())

    def new_batch(self) -> str:
        """A name that sorts after those of all complete batches."""
        last = self._added("run_log", RUN_LOG).agg(F.max("batch")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame, batch: str) -> DataFrame:
        """Add a table's rows of one batch, and read them back; ``run_log`` must be the last."""
        path = f"{self.store_dir}/{name}/batch={batch}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
