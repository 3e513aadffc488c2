"""Text renderings of values: JSON payloads, ISO-8601 timestamps, CSV cells, digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampType

from shelfwatch.session import session_time_zone


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone()))


def iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with a '+00:00' offset; six fraction digits only when non-zero."""
    wall = F.to_utc_timestamp(_col(ts), session_time_zone())
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(wall, "SSSSSS")
    return F.when(
        _col(ts).isNotNull(),
        F.concat(base, F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")), F.lit("+00:00")),
    )


def json_scalar(c: Column | str) -> Column:
    """JSON text of one scalar value (escaped string, number, boolean or null)."""
    wrapped = F.to_json(F.array(_col(c)))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """A JSON object laid out as '{"k": v, "k2": v2}', explicit nulls kept, members in order."""
    members = [F.concat(F.lit(f'"{name}": '), json_scalar(value)) for name, value in fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


PAYLOAD_FIELDS = [
    "external_id",
    "product_name",
    "brand",
    "category",
    "product_url",
    "image_url",
    "currency",
    "listed_price",
    "sale_price",
    "availability",
]

_MONEY_FIELDS = {"listed_price", "sale_price"}


def encode_payload() -> Column:
    """The ten-field product record as a JSON object; decimals as strings, nulls kept."""
    return json_object(
        [(name, F.col(name).cast("string") if name in _MONEY_FIELDS else F.col(name)) for name in PAYLOAD_FIELDS]
    )


def payload_image_url(payload: Column | str) -> Column:
    """image_url of a payload; null when absent or when the payload is not a JSON object."""
    return F.get_json_object(_col(payload), "$.image_url")


def csv_ready(schema: StructType, columns: list[str]) -> list[Column]:
    """Cells for CSV: decimals as plain strings, timestamps ISO-8601, booleans True/False."""
    by_name = {f.name: f.dataType for f in schema.fields}
    cells = []
    for name in columns:
        dtype = by_name[name]
        c = F.col(name)
        if isinstance(dtype, TimestampType):
            cells.append(iso_timestamp(c).alias(name))
        elif isinstance(dtype, DecimalType):
            cells.append(c.cast("string").alias(name))
        elif dtype.typeName() == "boolean":
            cells.append(F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(name))
        else:
            cells.append(c.cast("string").alias(name))
    return cells


def json_ready(schema: StructType, columns: list[str]) -> list[Column]:
    """Values for JSON lines: decimals as strings, timestamps ISO-8601, others unchanged."""
    by_name = {f.name: f.dataType for f in schema.fields}
    cells = []
    for name in columns:
        dtype = by_name[name]
        c = F.col(name)
        if isinstance(dtype, TimestampType):
            cells.append(iso_timestamp(c).alias(name))
        elif isinstance(dtype, DecimalType):
            cells.append(c.cast("string").alias(name))
        else:
            cells.append(c.alias(name))
    return cells


def alert_summary_text() -> Column:
    """Eleven-line digest of an alert summary row; a missing run id prints None."""

    def show(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("None"))

    threshold = F.col("major_increase_threshold_pct").cast("string")
    lines = [
        F.concat(F.lit("Shop "), F.col("source_name")),
        F.concat(F.lit("Report time: "), F.coalesce(iso_timestamp("generated_at"), F.lit("None"))),
        F.concat(F.lit("Newest complete run: "), show("latest_successful_run_id")),
        F.concat(F.lit("Compared with run: "), show("previous_successful_run_id")),
        F.concat(F.lit("First run, nothing to compare: "), F.when(F.col("baseline_mode"), F.lit("yes")).otherwise(F.lit("no"))),
        F.concat(F.lit("Products in the catalog: "), show("total_current_products")),
        F.concat(F.lit("Recent price changes: "), show("total_price_changes")),
        F.concat(F.lit("Largest moves listed: "), show("top_price_changes_count")),
        F.concat(F.lit("Drops listed: "), show("price_drops_count")),
        F.concat(F.lit("Increases of "), threshold, F.lit("% or more listed: "), show("major_increases_count")),
        F.concat(F.lit("Newly listed products: "), show("new_products_count")),
    ]
    return F.concat_ws("\n", *lines)
