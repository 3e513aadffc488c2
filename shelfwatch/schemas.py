"""Typed schemas of the stored tables and of every published dataset.

Every read declares its schema; nothing is inferred.  ``conform`` adds typed
nulls for missing columns and puts columns in the declared order, which is how
projections of loosely shaped input (raw cards, re-read files) are made exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(18, 2)
PARSED_PRICE = DecimalType(38, 6)
THRESHOLD = DecimalType(5, 2)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _struct(
    ("name", StringType()),
    ("enabled", BooleanType()),
    ("base_url", StringType()),
    ("scraper", StringType()),
    ("fetcher", StringType()),
)

RUN_LOG = _struct(
    ("seq", LongType()),
    ("run_id", LongType()),
    ("source_name", StringType()),
    ("status", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("records_fetched", LongType()),
    ("records_inserted", LongType()),
    ("error_message", StringType()),
    ("created_at", TimestampType()),
)

PRODUCT_SNAPSHOTS = _struct(
    ("id", LongType()),
    ("scrape_run_id", LongType()),
    ("source_name", StringType()),
    ("external_id", StringType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("category", StringType()),
    ("product_url", StringType()),
    ("currency", StringType()),
    ("listed_price", MONEY),
    ("sale_price", MONEY),
    ("availability", StringType()),
    ("payload", StringType()),
    ("scraped_at", TimestampType()),
)

PAGE_CAPTURES = _struct(
    ("page_id", LongType()),
    ("source_name", StringType()),
    ("scrape_run_id", LongType()),
    ("page_type", StringType()),
    ("requested_url", StringType()),
    ("page_url", StringType()),
    ("status_code", IntegerType()),
    ("content_type", StringType()),
    ("content", StringType()),
    ("captured_at", TimestampType()),
)

# The text fields of a raw product card, as delivered by any layout.
RAW_TEXT_FIELDS = [
    "external_id",
    "product_name",
    "brand",
    "category",
    "product_url",
    "product_url_base",
    "image_url",
    "image_url_base",
    "currency",
    "listed_price",
    "sale_price",
    "availability",
    "review_summary",
    "description",
]

SCRAPED_CARDS = _struct(
    ("card_id", LongType()),
    ("source_name", StringType()),
    ("scrape_run_id", LongType()),
    ("page_index", IntegerType()),
    ("card_index", IntegerType()),
    *[(name, StringType()) for name in RAW_TEXT_FIELDS],
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "shops": SHOPS,
    "run_log": RUN_LOG,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "page_captures": PAGE_CAPTURES,
    "scraped_cards": SCRAPED_CARDS,
}

# Run state after folding the ledger.
RUN_STATE = _struct(
    ("run_id", LongType()),
    ("source_name", StringType()),
    ("status", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("records_fetched", LongType()),
    ("records_inserted", LongType()),
    ("error_message", StringType()),
)

# The ten typed fields of a validated product record.
PRODUCT_RECORD = _struct(
    ("external_id", StringType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("category", StringType()),
    ("product_url", StringType()),
    ("image_url", StringType()),
    ("currency", StringType()),
    ("listed_price", MONEY),
    ("sale_price", MONEY),
    ("availability", StringType()),
)

CHANGE_EVENTS = _struct(
    ("current_snapshot_id", LongType()),
    ("previous_snapshot_id", LongType()),
    ("scrape_run_id", LongType()),
    ("source_name", StringType()),
    ("external_id", StringType()),
    ("product_name", StringType()),
    ("currency", StringType()),
    ("previous_price", MONEY),
    ("current_price", MONEY),
    ("absolute_difference", MONEY),
    ("percentage_difference", PERCENT),
    ("changed_at", TimestampType()),
)

LATEST_PRODUCTS_PROCESSED = _struct(
    ("source_name", StringType()),
    ("external_id", StringType()),
    ("product_name", StringType()),
    ("brand", StringType()),
    ("category", StringType()),
    ("product_url", StringType()),
    ("image_url", StringType()),
    ("currency", StringType()),
    ("listed_price", MONEY),
    ("sale_price", MONEY),
    ("effective_price", MONEY),
    ("is_discounted", BooleanType()),
    ("availability", StringType()),
    ("availability_group", StringType()),
    ("scraped_at", TimestampType()),
    ("scrape_date", DateType()),
    ("scrape_run_id", LongType()),
)

PRICE_CHANGES_PROCESSED = _struct(
    ("source_name", StringType()),
    ("external_id", StringType()),
    ("product_name", StringType()),
    ("currency", StringType()),
    ("previous_price", MONEY),
    ("current_price", MONEY),
    ("absolute_difference", MONEY),
    ("percentage_difference", PERCENT),
    ("change_direction", StringType()),
    ("change_bucket", StringType()),
    ("change_magnitude", StringType()),
    ("is_price_increase", BooleanType()),
    ("is_price_decrease", BooleanType()),
    ("changed_at", TimestampType()),
    ("changed_date", DateType()),
    ("scrape_run_id", LongType()),
)

RUN_SUMMARY_PROCESSED = _struct(
    ("scrape_run_id", LongType()),
    ("source_name", StringType()),
    ("status", StringType()),
    ("success_flag", BooleanType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("duration_seconds", DoubleType()),
    ("records_fetched", LongType()),
    ("records_inserted", LongType()),
    ("insert_rate", DoubleType()),
    ("validity_rate", DoubleType()),
    ("error_message", StringType()),
)

# Fixed column orders of the exports and alert reports.
EXPORT_LATEST_PRODUCTS_COLUMNS = [
    "source_name",
    "external_id",
    "product_name",
    "brand",
    "category",
    "product_url",
    "image_url",
    "currency",
    "is_discounted",
    "listed_price",
    "sale_price",
    "effective_price",
    "availability",
    "availability_group",
    "scraped_at",
]

CHANGE_REPORT_COLUMNS = [
    "source_name",
    "external_id",
    "product_name",
    "currency",
    "previous_price",
    "current_price",
    "absolute_difference",
    "percentage_difference",
    "change_direction",
    "change_bucket",
    "change_magnitude",
]

EXPORT_PRICE_CHANGES_COLUMNS = CHANGE_REPORT_COLUMNS + ["changed_at"]
ALERT_CHANGE_COLUMNS = CHANGE_REPORT_COLUMNS + ["changed_date"]

EXPORT_RUN_SUMMARY_COLUMNS = [f.name for f in RUN_SUMMARY_PROCESSED.fields]

ALERT_NEW_PRODUCTS_COLUMNS = [
    "source_name",
    "external_id",
    "product_name",
    "category",
    "product_url",
    "currency",
    "effective_price",
    "is_discounted",
    "availability_group",
    "scrape_date",
    "scrape_run_id",
]

ALERT_SUMMARY = _struct(
    ("source_name", StringType()),
    ("generated_at", TimestampType()),
    ("latest_successful_run_id", LongType()),
    ("previous_successful_run_id", LongType()),
    ("baseline_mode", BooleanType()),
    ("major_increase_threshold_pct", THRESHOLD),
    ("total_current_products", LongType()),
    ("total_price_changes", LongType()),
    ("top_price_changes_count", LongType()),
    ("price_drops_count", LongType()),
    ("major_increases_count", LongType()),
    ("new_products_count", LongType()),
)

REJECTS = _struct(
    ("source_name", StringType()),
    ("scrape_run_id", LongType()),
    ("row_number", LongType()),
    ("errors", ArrayType(StringType())),
    ("raw", StringType()),
)

ATTRIBUTES = MapType(StringType(), StringType())


def schema_of(fields: StructType, columns: list[str]) -> StructType:
    """The sub-schema of ``fields`` holding ``columns`` in that order."""
    by_name = {f.name: f for f in fields.fields}
    return StructType([by_name[c] for c in columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add typed nulls, drop extras."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
