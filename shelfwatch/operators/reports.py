"""Processed datasets, exports, alerts and paged reads, all per shop.

Everything here is derived from three processed datasets (current catalog,
recent change events and recent runs), so one refresh builds them once and
derives the rest.  Limits apply per shop; ranked results carry their rank,
because a DataFrame has no inherent order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.formats import payload_image_url, utc_date
from shelfwatch.functions.money import (
    availability_group,
    change_bucket,
    change_direction,
    change_magnitude,
    effective_price,
    is_discounted,
)
from shelfwatch.operators.ranking import top_n
from shelfwatch.schemas import (
    ALERT_CHANGE_COLUMNS,
    ALERT_NEW_PRODUCTS_COLUMNS,
    EXPORT_LATEST_PRODUCTS_COLUMNS,
    EXPORT_PRICE_CHANGES_COLUMNS,
    EXPORT_RUN_SUMMARY_COLUMNS,
    THRESHOLD,
)

DEFAULT_REPORT_LIMIT = 50
DEFAULT_ALERT_LIMIT = 20
DEFAULT_MAJOR_THRESHOLD = Decimal("15.00")

DATASETS = [
    "latest_products_processed",
    "price_changes_processed",
    "run_summary_processed",
    "alert_top_changes",
    "alert_price_drops",
    "alert_major_increases",
    "alert_new_products",
]


def latest_products_processed(catalog: DataFrame) -> DataFrame:
    """The current catalog with image, effective price, discount flag, availability group and date."""
    return catalog.select(
        "source_name",
        "external_id",
        "product_name",
        "brand",
        "category",
        "product_url",
        payload_image_url("payload").alias("image_url"),
        "currency",
        "listed_price",
        "sale_price",
        effective_price("sale_price", "listed_price").alias("effective_price"),
        is_discounted("sale_price", "listed_price").alias("is_discounted"),
        "availability",
        availability_group("availability").alias("availability_group"),
        "scraped_at",
        utc_date("scraped_at").alias("scrape_date"),
        "scrape_run_id",
        "rank",
    )


def price_changes_processed(recent_events: DataFrame) -> DataFrame:
    """Recent change events labelled by direction, size band and magnitude."""
    direction = change_direction("current_price", "previous_price")
    return recent_events.select(
        "source_name",
        "external_id",
        "product_name",
        "currency",
        "previous_price",
        "current_price",
        "absolute_difference",
        "percentage_difference",
        direction.alias("change_direction"),
        change_bucket("percentage_difference").alias("change_bucket"),
        change_magnitude("percentage_difference").alias("change_magnitude"),
        (direction == "increase").alias("is_price_increase"),
        (direction == "decrease").alias("is_price_decrease"),
        "changed_at",
        utc_date("changed_at").alias("changed_date"),
        "scrape_run_id",
        "current_snapshot_id",
        "rank",
    )


def export_latest_products(processed: DataFrame) -> DataFrame:
    """All catalog rows in the fixed 15-column export order."""
    return processed.select(*EXPORT_LATEST_PRODUCTS_COLUMNS)


def export_price_changes(processed: DataFrame, limit: int | None = DEFAULT_REPORT_LIMIT) -> DataFrame:
    rows = processed if limit is None else processed.where(F.col("rank") <= limit)
    return rows.select(*EXPORT_PRICE_CHANGES_COLUMNS, "rank")


def export_run_summary(processed: DataFrame, limit: int | None = DEFAULT_REPORT_LIMIT) -> DataFrame:
    rows = processed if limit is None else processed.where(F.col("rank") <= limit)
    return rows.select(*EXPORT_RUN_SUMMARY_COLUMNS, "rank")


def _alert_order() -> list[Column]:
    pct = F.coalesce(F.col("percentage_difference"), F.lit(0).cast("decimal(18,2)"))
    return [pct.desc(), F.col("changed_at").desc(), F.col("current_snapshot_id").desc()]


def _ranked_alert(candidates: DataFrame, limit: int | None) -> DataFrame:
    return top_n(candidates, ["source_name"], _alert_order(), limit).select(*ALERT_CHANGE_COLUMNS, "rank")


def alert_top_changes(processed: DataFrame, limit: int | None = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Largest percentage moves either way (a null percentage ranks as 0)."""
    return _ranked_alert(processed, limit)


def alert_price_drops(processed: DataFrame, limit: int | None = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Decreases of any size, filtered before the limit, in top-change order."""
    return _ranked_alert(processed.where(F.col("change_direction") == "decrease"), limit)


def alert_major_increases(
    processed: DataFrame, threshold: Decimal | float = DEFAULT_MAJOR_THRESHOLD, limit: int | None = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Increases of at least ``threshold`` percent; a rise from zero never qualifies."""
    pct = F.coalesce(F.col("percentage_difference"), F.lit(0).cast("decimal(18,2)"))
    cut = F.lit(Decimal(str(threshold))).cast("decimal(18,2)")
    return _ranked_alert(processed.where(F.col("is_price_increase") & (pct >= cut)), limit)


def alert_new_products(
    products: DataFrame, new_ids: DataFrame, limit: int | None = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Catalog rows of new products, by name then product id, first ``limit`` per shop."""
    chosen = products.drop("rank").join(new_ids.select("source_name", "external_id"), ["source_name", "external_id"], "left_semi")
    ranked = top_n(chosen, ["source_name"], [F.col("product_name").asc(), F.col("external_id").asc()], limit)
    return ranked.select(*ALERT_NEW_PRODUCTS_COLUMNS, "rank")


def _count_per_shop(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("source_name").agg(F.count(F.lit(1)).alias(name))


def alert_summary(
    shops: DataFrame,
    latest_runs: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    top: DataFrame,
    drops: DataFrame,
    majors: DataFrame,
    new: DataFrame,
    generated_at: dt.datetime,
    threshold: Decimal | float = DEFAULT_MAJOR_THRESHOLD,
) -> DataFrame:
    """One row per shop: run ids, baseline mode, threshold and the sizes of every report."""
    counts = [
        _count_per_shop(products, "total_current_products"),
        _count_per_shop(changes, "total_price_changes"),
        _count_per_shop(top, "top_price_changes_count"),
        _count_per_shop(drops, "price_drops_count"),
        _count_per_shop(majors, "major_increases_count"),
        _count_per_shop(new, "new_products_count"),
    ]
    out = shops.select(F.col("name").alias("source_name")).join(
        latest_runs.select("source_name", "latest_run_id", "previous_run_id"), "source_name", "left"
    )
    for c in counts:
        out = out.join(c, "source_name", "left")
    names = [
        "total_current_products",
        "total_price_changes",
        "top_price_changes_count",
        "price_drops_count",
        "major_increases_count",
        "new_products_count",
    ]
    return out.select(
        "source_name",
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.col("latest_run_id").alias("latest_successful_run_id"),
        F.col("previous_run_id").alias("previous_successful_run_id"),
        F.col("previous_run_id").isNull().alias("baseline_mode"),
        F.lit(Decimal(str(threshold))).cast(THRESHOLD).alias("major_increase_threshold_pct"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
    )


def dataset_counts(shops: DataFrame, datasets: dict[str, DataFrame]) -> DataFrame:
    """Row count of each dataset per shop, zero where a shop has none."""
    per_shop = None
    for name, df in datasets.items():
        counted = df.groupBy("source_name").agg(F.count(F.lit(1)).alias("row_count")).withColumn("dataset", F.lit(name))
        per_shop = counted if per_shop is None else per_shop.unionByName(counted)
    grid = shops.select(
        F.col("name").alias("source_name"), F.explode(F.array(*[F.lit(n) for n in datasets])).alias("dataset")
    )
    return grid.join(per_shop, ["source_name", "dataset"], "left").select(
        "source_name", "dataset", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def check_page_request(shops: DataFrame, source: str | None, limit: int, largest: int, *, required: bool = True) -> None:
    """Validate a paged read: limit within 1..largest and a known shop (disabled allowed)."""
    if not isinstance(limit, int) or limit < 1 or limit > largest:
        raise ValueError(f"limit must be between 1 and {largest}")
    if source is None:
        if required:
            raise ValueError("a shop must be named")
        return
    if shops.where(F.col("name") == F.lit(source)).limit(1).count() == 0:
        raise LookupError(f"unknown shop: {source}")


def page(df: DataFrame, order: list[Column], offset: int, limit: int, position_type: str = "long") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order`` with their position.

    Planned as a bounded top-k (TakeOrderedAndProject with an offset), so only
    ``offset + limit`` rows per task ever move.
    """
    if offset < 0:
        raise ValueError("offset must not be negative")
    taken = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    numbered = taken.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast(position_type))
    return numbered


def page_by_rank(df: DataFrame, offset: int, limit: int, rank_col: str = "rank") -> DataFrame:
    """Rows of an already ranked report with rank in ``offset+1 .. offset+limit``; rank becomes position."""
    if offset < 0:
        raise ValueError("offset must not be negative")
    chosen = df.where((F.col(rank_col) > offset) & (F.col(rank_col) <= offset + limit))
    return chosen.withColumnRenamed(rank_col, "position")
