"""Report jobs: processed datasets, exports, alerts, the alert summary and paged reads.

``build_reports`` derives every report of every shop from the stored history in
one lineage: the three processed datasets are computed once (the small ones are
checkpointed where several reports fan out of them), then exports and alerts are
projections and bounded top-k selections of those.  Writers put one folder per
shop under the dataset folder and overwrite the whole dataset, so an emptied
report leaves no stale rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfwatch.functions.formats import alert_summary_text as summary_text_column
from shelfwatch.functions.formats import json_ready
from shelfwatch.operators import changes, ledger, reports, snapshots
from shelfwatch.schemas import (
    ALERT_CHANGE_COLUMNS,
    ALERT_NEW_PRODUCTS_COLUMNS,
    ALERT_SUMMARY,
    EXPORT_LATEST_PRODUCTS_COLUMNS,
    EXPORT_PRICE_CHANGES_COLUMNS,
    EXPORT_RUN_SUMMARY_COLUMNS,
    LATEST_PRODUCTS_PROCESSED,
    PRICE_CHANGES_PROCESSED,
    RUN_SUMMARY_PROCESSED,
    schema_of,
)
from shelfwatch.session import checkpoint_dir, fresh_dir
from shelfwatch.sources import files, tables

# Largest page a paged read may ask for.
LARGEST_PAGE = {"runs": 200, "products": 500, "changes": 200, "alerts": 200}

_RANK = StructField("rank", IntegerType(), True)

LATEST_PRODUCTS_RANKED = StructType(LATEST_PRODUCTS_PROCESSED.fields + [_RANK])
PRICE_CHANGES_RANKED = StructType(
    PRICE_CHANGES_PROCESSED.fields + [StructField("current_snapshot_id", LongType(), True), _RANK]
)
RUN_SUMMARY_RANKED = StructType(RUN_SUMMARY_PROCESSED.fields + [_RANK])
EXPORT_LATEST_PRODUCTS = schema_of(LATEST_PRODUCTS_PROCESSED, EXPORT_LATEST_PRODUCTS_COLUMNS)
EXPORT_PRICE_CHANGES = StructType(schema_of(PRICE_CHANGES_PROCESSED, EXPORT_PRICE_CHANGES_COLUMNS).fields + [_RANK])
EXPORT_RUN_SUMMARY = StructType(schema_of(RUN_SUMMARY_PROCESSED, EXPORT_RUN_SUMMARY_COLUMNS).fields + [_RANK])
ALERT_CHANGES = StructType(schema_of(PRICE_CHANGES_PROCESSED, ALERT_CHANGE_COLUMNS).fields + [_RANK])
ALERT_NEW_PRODUCTS = StructType(schema_of(LATEST_PRODUCTS_PROCESSED, ALERT_NEW_PRODUCTS_COLUMNS).fields + [_RANK])

ALERT_ATTRIBUTES = {
    "alert_top_changes": "top_changes",
    "alert_price_drops": "price_drops",
    "alert_major_increases": "major_increases",
    "alert_new_products": "new_products",
}

PROCESSED_SCHEMAS = {
    "latest_products_processed": LATEST_PRODUCTS_RANKED,
    "price_changes_processed": PRICE_CHANGES_RANKED,
    "run_summary_processed": RUN_SUMMARY_RANKED,
}


class Reports:
    """Every published dataset of every shop, each built on first use.

    The recent events, run summary and latest runs are small (bounded per shop)
    and are checkpointed when first used, because several reports fan out of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        *,
        limit: int | None,
        alert_limit: int | None,
        threshold: Decimal | float,
        generated_at: dt.datetime | None,
        enabled_only: bool,
        events: DataFrame | None,
        snapshots_df: DataFrame | None = None,
        run_log_df: DataFrame | None = None,
        source: str | None = None,
    ) -> None:
        checkpoint_dir(spark)
        self.spark, self.tables_dir = spark, tables_dir
        self.limit, self.alert_limit, self.threshold = limit, alert_limit, threshold
        self._generated_at = generated_at
        shops = tables.shops(spark, tables_dir)
        self.shops = shops.where(F.col("enabled")) if enabled_only else shops
        stored = snapshots_df if snapshots_df is not None else tables.product_snapshots(spark, tables_dir)
        log = run_log_df if run_log_df is not None else tables.run_log(spark, tables_dir)
        if source is not None:
            self.shops = self.shops.where(F.col("name") == F.lit(source))
            stored, log = (rows.where(F.col("source_name") == F.lit(source)) for rows in (stored, log))
        self.stored, self.runs = stored, ledger.run_ledger(log)
        if enabled_only:
            names = self.shops.select(F.col("name").alias("source_name"))
            self.stored = self.stored.join(names, "source_name", "left_semi")
            self.runs = self.runs.join(names, "source_name", "left_semi")
        self._events = events

    @cached_property
    def events(self) -> DataFrame:
        if self._events is not None:
            return self._events
        return changes.detect_price_changes(self.stored, self.runs)

    @cached_property
    def latest_products(self) -> DataFrame:
        return reports.latest_products_processed(snapshots.current_catalog(self.stored, self.runs))

    @cached_property
    def price_changes(self) -> DataFrame:
        recent = changes.recent_price_changes(self.events, self.limit)
        return reports.price_changes_processed(recent).checkpoint(eager=True)

    @cached_property
    def run_summary(self) -> DataFrame:
        return ledger.run_summary_processed(self.runs, self.limit).checkpoint(eager=True)

    @cached_property
    def latest_runs(self) -> DataFrame:
        return ledger.latest_successful_run(self.runs, self.shops, self.limit).checkpoint(eager=True)

    @cached_property
    def top_changes(self) -> DataFrame:
        return reports.alert_top_changes(self.price_changes, self.alert_limit)

    @cached_property
    def price_drops(self) -> DataFrame:
        return reports.alert_price_drops(self.price_changes, self.alert_limit)

    @cached_property
    def major_increases(self) -> DataFrame:
        return reports.alert_major_increases(self.price_changes, self.threshold, self.alert_limit)

    @cached_property
    def new_products(self) -> DataFrame:
        new_ids = snapshots.new_product_ids(self.stored, self.latest_runs)
        return reports.alert_new_products(self.latest_products, new_ids, self.alert_limit)

    @cached_property
    def summary(self) -> DataFrame:
        generated_at = self._generated_at or default_generated_at(self.spark, self.tables_dir)
        return reports.alert_summary(
            self.shops,
            self.latest_runs,
            self.latest_products,
            self.price_changes,
            self.top_changes,
            self.price_drops,
            self.major_increases,
            self.new_products,
            generated_at,
            self.threshold,
        )

    def datasets(self) -> dict[str, DataFrame]:
        return {
            "latest_products_processed": self.latest_products,
            "price_changes_processed": self.price_changes,
            "run_summary_processed": self.run_summary,
            "alert_top_changes": self.top_changes,
            "alert_price_drops": self.price_drops,
            "alert_major_increases": self.major_increases,
            "alert_new_products": self.new_products,
        }


def default_generated_at(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The report time when none is given: the latest moment the run ledger records."""
    value = tables.run_log(spark, tables_dir).agg(F.max(F.greatest("created_at", "finished_at"))).first()[0]
    return value or dt.datetime(1970, 1, 1)


def build_reports(
    spark: SparkSession,
    tables_dir: str,
    *,
    limit: int | None = reports.DEFAULT_REPORT_LIMIT,
    alert_limit: int | None = reports.DEFAULT_ALERT_LIMIT,
    threshold: Decimal | float = reports.DEFAULT_MAJOR_THRESHOLD,
    generated_at: dt.datetime | None = None,
    enabled_only: bool = False,
    events: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    run_log: DataFrame | None = None,
    source: str | None = None,
) -> Reports:
    """All reports of every shop, or of the shop ``source``, from the stored tables or the given history frames."""
    return Reports(
        spark,
        tables_dir,
        limit=limit,
        alert_limit=alert_limit,
        threshold=threshold,
        generated_at=generated_at,
        enabled_only=enabled_only,
        events=events,
        snapshots_df=snapshots,
        run_log_df=run_log,
        source=source,
    )


def shop_names(shops: DataFrame) -> list[str]:
    """Names of the configured shops (a small table), for per-shop output folders."""
    return [row.name for row in shops.select("name").collect()]


def _write_both(df: DataFrame, path: str, schema: StructType, shops: list[str]) -> None:
    cols = [f.name for f in schema.fields]
    files.write_csv_dataset(df, f"{path}/csv", schema, cols, order=["rank"], shops=shops)
    files.write_json_dataset(df, f"{path}/json", schema, cols, order=["rank"], shops=shops)


def _write_csv(df: DataFrame, path: str, schema: StructType, shops: list[str]) -> None:
    cols = [f.name for f in schema.fields]
    files.write_csv_dataset(df, path, schema, cols, order=["rank"] if "rank" in cols else None, shops=shops)


def latest_products_processed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current catalog enriched for reporting; written as CSV and JSON lines per shop."""
    out_dir = out_dir or fresh_dir(spark, "latest_products_processed")
    built = build_reports(spark, tables_dir)
    _write_both(built.latest_products, out_dir, LATEST_PRODUCTS_RANKED, shop_names(built.shops))
    return built.latest_products


def price_changes_processed(spark: SparkSession, tables_dir: str, limit: int = 50, out_dir: str | None = None) -> DataFrame:
    """The most recent change events per shop, labelled; written as CSV and JSON lines per shop."""
    out_dir = out_dir or fresh_dir(spark, "price_changes_processed")
    built = build_reports(spark, tables_dir, limit=limit)
    _write_both(built.price_changes, out_dir, PRICE_CHANGES_RANKED, shop_names(built.shops))
    return built.price_changes


def run_summary_processed(spark: SparkSession, tables_dir: str, limit: int = 50, out_dir: str | None = None) -> DataFrame:
    """The newest runs per shop with success flag, duration and rates; written as CSV and JSON lines."""
    out_dir = out_dir or fresh_dir(spark, "run_summary_processed")
    shops = tables.shops(spark, tables_dir)
    rows = ledger.run_summary_processed(ledger.run_ledger(tables.run_log(spark, tables_dir)), limit)
    _write_both(rows, out_dir, RUN_SUMMARY_RANKED, shop_names(shops))
    return rows


def export_latest_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full catalog of each shop in the fixed 15-column order, as CSV and JSON lines."""
    out_dir = out_dir or fresh_dir(spark, "export_latest_products")
    built = build_reports(spark, tables_dir)
    rows = reports.export_latest_products(built.latest_products)
    names = shop_names(built.shops)
    cols = EXPORT_LATEST_PRODUCTS_COLUMNS
    ordered = built.latest_products.select(*cols, "rank")
    files.write_csv_dataset(ordered, f"{out_dir}/csv", EXPORT_LATEST_PRODUCTS, cols, order=["rank"], shops=names)
    files.write_json_dataset(ordered, f"{out_dir}/json", EXPORT_LATEST_PRODUCTS, cols, order=["rank"], shops=names)
    return rows


def export_price_changes(spark: SparkSession, tables_dir: str, limit: int = 50, out_dir: str | None = None) -> DataFrame:
    """The most recent change events per shop in the fixed 12-column order, as CSV and JSON lines."""
    out_dir = out_dir or fresh_dir(spark, "export_price_changes")
    built = build_reports(spark, tables_dir, limit=limit)
    rows = reports.export_price_changes(built.price_changes, limit)
    _write_both(rows, out_dir, EXPORT_PRICE_CHANGES, shop_names(built.shops))
    return rows


def export_run_summary(spark: SparkSession, tables_dir: str, limit: int = 50, out_dir: str | None = None) -> DataFrame:
    """The newest runs per shop with rates in the fixed 12-column order, as CSV and JSON lines."""
    out_dir = out_dir or fresh_dir(spark, "export_run_summary")
    shops = tables.shops(spark, tables_dir)
    processed = ledger.run_summary_processed(ledger.run_ledger(tables.run_log(spark, tables_dir)), limit)
    rows = reports.export_run_summary(processed, limit)
    _write_both(rows, out_dir, EXPORT_RUN_SUMMARY, shop_names(shops))
    return rows


def _alert_job(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None, **options) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, name)
    built = build_reports(spark, tables_dir, **options)
    rows = getattr(built, ALERT_ATTRIBUTES[name])
    schema = ALERT_NEW_PRODUCTS if name == "alert_new_products" else ALERT_CHANGES
    _write_csv(rows, out_dir, schema, shop_names(built.shops))
    return rows


def alert_top_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per shop, the largest percentage moves among its recent events; written as CSV per shop."""
    return _alert_job(spark, tables_dir, "alert_top_changes", out_dir)


def alert_price_drops(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per shop, the largest decreases among its recent events; written as CSV per shop."""
    return _alert_job(spark, tables_dir, "alert_price_drops", out_dir)


def alert_major_increases(
    spark: SparkSession, tables_dir: str, threshold: Decimal | float = reports.DEFAULT_MAJOR_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Per shop, the largest increases of at least ``threshold`` percent; written as CSV per shop."""
    return _alert_job(spark, tables_dir, "alert_major_increases", out_dir, threshold=threshold)


def alert_new_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per shop, products new in the latest successful run; written as CSV per shop."""
    return _alert_job(spark, tables_dir, "alert_new_products", out_dir)


def write_alert_summary(summary: DataFrame, out_dir: str) -> None:
    """The summary as JSON lines and as an eleven-line text digest, one folder per shop."""
    cols = [f.name for f in ALERT_SUMMARY.fields if f.name != "source_name"]
    (
        summary.select(*json_ready(ALERT_SUMMARY, cols), "source_name")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy("source_name")
        .json(f"{out_dir}/json")
    )
    (
        summary.select(summary_text_column().alias("value"), "source_name")
        .write.mode("overwrite")
        .partitionBy("source_name")
        .text(f"{out_dir}/text")
    )


def alert_summary(
    spark: SparkSession,
    tables_dir: str,
    generated_at: dt.datetime | None = None,
    threshold: Decimal | float = reports.DEFAULT_MAJOR_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """One summary row per shop; written as JSON and as a text digest per shop."""
    out_dir = out_dir or fresh_dir(spark, "alert_summary")
    built = build_reports(spark, tables_dir, generated_at=generated_at, threshold=threshold)
    summary = built.summary.checkpoint(eager=True)
    write_alert_summary(summary, out_dir)
    return summary


def load_alert_summary(spark: SparkSession, summary_dir: str, source: str | None = None) -> DataFrame:
    """Read a summary written by ``write_alert_summary`` with its declared schema, for one shop or all.

    A missing summary folder is an error, as is a named shop without a summary.
    """
    rows = files.read_json_dataset(spark, f"{summary_dir.rstrip('/')}/json", ALERT_SUMMARY)
    if source is None:
        return rows
    chosen = rows.where(F.col("source_name") == F.lit(source))
    if chosen.limit(1).count() == 0:
        raise LookupError(f"no alert summary for shop: {source}")
    return chosen


def read_alert_summary(
    spark: SparkSession, tables_dir: str, source: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Publish every shop's alert summary, then serve it from the files as the summary read does.

    Returns the summary rows read back (one per shop, or the named shop's row).
    """
    shops = tables.shops(spark, tables_dir)
    if source is not None and shops.where(F.col("name") == F.lit(source)).limit(1).count() == 0:
        raise LookupError(f"unknown shop: {source}")
    out_dir = out_dir or fresh_dir(spark, "alert_summary")
    alert_summary(spark, tables_dir, out_dir=out_dir)
    return load_alert_summary(spark, out_dir, source)


def alert_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's alert summary rendered as an eleven-line plain text digest."""
    built = build_reports(spark, tables_dir)
    return built.summary.select("source_name", summary_text_column().alias("summary_text"))


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every published dataset per shop, with default limits."""
    built = build_reports(spark, tables_dir)
    return reports.dataset_counts(built.shops, built.datasets())


def refresh_reports(
    spark: SparkSession,
    tables_dir: str,
    limit: int = reports.DEFAULT_REPORT_LIMIT,
    threshold: Decimal | float = reports.DEFAULT_MAJOR_THRESHOLD,
    generated_at: dt.datetime | None = None,
    out_dir: str | None = None,
    snapshots: DataFrame | None = None,
    run_log: DataFrame | None = None,
) -> DataFrame:
    """Rebuild every report of every enabled shop with one shared limit and write them all.

    Writes the three processed datasets (CSV and JSON lines), the three exports,
    the four alert CSVs and the summary (JSON and text).  Each dataset folder is
    overwritten in full, and every enabled shop gets a file even when its report
    is empty.  Returns the row counts of the datasets per enabled shop.
    """
    out_dir = out_dir or fresh_dir(spark, "reports")
    built = build_reports(
        spark,
        tables_dir,
        limit=limit,
        alert_limit=limit,
        threshold=threshold,
        generated_at=generated_at,
        enabled_only=True,
        snapshots=snapshots,
        run_log=run_log,
    )
    names = shop_names(built.shops)
    _write_both(built.latest_products, f"{out_dir}/processed/latest_products", LATEST_PRODUCTS_RANKED, names)
    _write_both(built.price_changes, f"{out_dir}/processed/price_changes", PRICE_CHANGES_RANKED, names)
    _write_both(built.run_summary, f"{out_dir}/processed/run_summary", RUN_SUMMARY_RANKED, names)
    cols = EXPORT_LATEST_PRODUCTS_COLUMNS
    latest_export = built.latest_products.select(*cols, "rank")
    files.write_csv_dataset(latest_export, f"{out_dir}/exports/latest_products/csv", EXPORT_LATEST_PRODUCTS, cols, order=["rank"], shops=names)
    files.write_json_dataset(latest_export, f"{out_dir}/exports/latest_products/json", EXPORT_LATEST_PRODUCTS, cols, order=["rank"], shops=names)
    _write_both(reports.export_price_changes(built.price_changes, limit), f"{out_dir}/exports/price_changes", EXPORT_PRICE_CHANGES, names)
    _write_both(reports.export_run_summary(built.run_summary, limit), f"{out_dir}/exports/run_summary", EXPORT_RUN_SUMMARY, names)
    _write_csv(built.top_changes, f"{out_dir}/alerts/top_price_changes", ALERT_CHANGES, names)
    _write_csv(built.price_drops, f"{out_dir}/alerts/price_drops", ALERT_CHANGES, names)
    _write_csv(built.major_increases, f"{out_dir}/alerts/major_increases", ALERT_CHANGES, names)
    _write_csv(built.new_products, f"{out_dir}/alerts/new_products", ALERT_NEW_PRODUCTS, names)
    write_alert_summary(built.summary, f"{out_dir}/alerts/summary")
    return reports.dataset_counts(built.shops, built.datasets())


def read_processed_datasets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three processed datasets as CSV and JSON lines, read each back with its
    declared schema, and count the rows read and the rows identical to those written."""
    out_dir = out_dir or fresh_dir(spark, "processed_round_trip")
    built = build_reports(spark, tables_dir)
    names = shop_names(built.shops)
    written = {
        "latest_products_processed": built.latest_products.checkpoint(eager=True),
        "price_changes_processed": built.price_changes,
        "run_summary_processed": built.run_summary,
    }
    results = []
    for dataset, rows in written.items():
        schema = PROCESSED_SCHEMAS[dataset]
        cols = [f.name for f in schema.fields]
        path = f"{out_dir}/{dataset}"
        _write_both(rows, path, schema, names)
        expected = rows.select(*cols)
        for fmt, reader in (("csv", files.read_csv_dataset), ("json", files.read_json_dataset)):
            back = reader(spark, f"{path}/{fmt}", schema).select(*cols)
            rows_read = back.count()
            rows_equal = back.intersectAll(expected).count()
            results.append((dataset, fmt, rows_read, rows_equal))
    schema = StructType(
        [
            StructField("dataset", StringType()),
            StructField("format", StringType()),
            StructField("rows_read", LongType()),
            StructField("rows_equal", LongType()),
        ]
    )
    return spark.createDataFrame(results, schema)


def _require_shop(shops: DataFrame, source: str | None) -> str:
    if source is None:
        first = shops.agg(F.min("name")).first()[0]
        if first is None:
            raise LookupError("no shop is configured")
        return first
    return source


def list_runs_page(
    spark: SparkSession, tables_dir: str, source: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """One page of runs with their summary columns, newest first, optionally for one shop."""
    shops = tables.shops(spark, tables_dir)
    reports.check_page_request(shops, source, limit, LARGEST_PAGE["runs"], required=False)
    log = tables.run_log(spark, tables_dir)
    if source is not None:
        log = log.where(F.col("source_name") == F.lit(source))
    runs = ledger.run_summary(ledger.run_ledger(log))
    return reports.page(runs, [F.col("scrape_run_id").desc()], offset, limit)


def list_latest_products_page(
    spark: SparkSession, tables_dir: str, source: str | None = None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """One page of a shop's catalog export by name, then product id (default: first shop by name)."""
    shops = tables.shops(spark, tables_dir)
    source = _require_shop(shops, source)
    reports.check_page_request(shops, source, limit, LARGEST_PAGE["products"])
    rows = reports.export_latest_products(build_reports(spark, tables_dir, source=source).latest_products)
    return reports.page(rows, [F.col("product_name").asc(), F.col("external_id").asc()], offset, limit)


def list_price_changes_page(
    spark: SparkSession, tables_dir: str, source: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """One page of a shop's exported recent price changes, most recent first."""
    shops = tables.shops(spark, tables_dir)
    source = _require_shop(shops, source)
    reports.check_page_request(shops, source, limit, LARGEST_PAGE["changes"])
    rows = reports.export_price_changes(build_reports(spark, tables_dir, source=source).price_changes)
    return reports.page_by_rank(rows, offset, limit)


def _alert_page(
    spark: SparkSession, tables_dir: str, name: str, source: str | None, limit: int, offset: int
) -> DataFrame:
    shops = tables.shops(spark, tables_dir)
    source = _require_shop(shops, source)
    reports.check_page_request(shops, source, limit, LARGEST_PAGE["alerts"])
    out_dir = fresh_dir(spark, name)
    _alert_job(spark, tables_dir, name, out_dir, source=source)
    schema = ALERT_NEW_PRODUCTS if name == "alert_new_products" else ALERT_CHANGES
    return reports.page_by_rank(files.read_csv_dataset(spark, out_dir, schema), offset, limit)


def list_alert_top_changes_page(
    spark: SparkSession, tables_dir: str, source: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """One page of a shop's top price change alert, read back from its CSV."""
    return _alert_page(spark, tables_dir, "alert_top_changes", source, limit, offset)


def list_alert_new_products_page(
    spark: SparkSession, tables_dir: str, source: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """One page of a shop's new product alert, read back from its CSV."""
    return _alert_page(spark, tables_dir, "alert_new_products", source, limit, offset)
