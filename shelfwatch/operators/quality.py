"""Normalization and validation of raw product cards, and contract checks of stored rows.

A raw card is all text, exactly as extracted.  Normalization turns it into the
ten typed product fields with column expressions only; validation lists every
broken rule in a fixed order.  Rejected cards are quarantined with their raw
text and never fail their run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.formats import json_object
from shelfwatch.functions.text import (
    clean_text,
    id_from_url,
    normalize_availability,
    normalize_currency,
    parse_price,
)
from shelfwatch.functions.urls import with_normalized_url
from shelfwatch.operators.ranking import rank_within, top_n
from shelfwatch.schemas import RAW_TEXT_FIELDS

TEXT_FIELDS = ["external_id", "product_name", "brand", "category"]

RECORD_FIELDS = [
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

# Validation rules of a normalized card, in the order they are reported.
RULE_MISSING_ID = "missing external_id"
RULE_EMPTY_NAME = "empty product_name"
RULE_MISSING_URL = "missing product_url"
RULE_MISSING_PRICE = "missing listed_price"
RULE_NEGATIVE_PRICE = "negative listed_price"
RULE_NEGATIVE_SALE = "negative sale_price"

CARD_ORDER = ["page_index", "card_index", "card_id"]


def _rule_list(rules: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(message)) for cond, message in rules]))


def clean_card_text(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", *[clean_text(c).alias(c) for c in TEXT_FIELDS])


def normalize_card_urls(cards: DataFrame) -> DataFrame:
    urls = cards.select("card_id", "product_url", "product_url_base", "image_url", "image_url_base")
    urls = with_normalized_url(urls, "product_url", "product_url", "product_url_base")
    urls = with_normalized_url(urls, "image_url", "image_url", "image_url_base")
    return urls.select("card_id", "product_url", "image_url")


def normalize_card_prices(cards: DataFrame) -> DataFrame:
    return cards.select(
        "card_id", parse_price("listed_price").alias("listed_price"), parse_price("sale_price").alias("sale_price")
    )


def normalize_card_currency(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", normalize_currency("currency", "listed_price").alias("currency"))


def normalize_card_availability(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", normalize_availability("availability").alias("availability"))


def normalize_records(cards: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw cards to the ten typed product fields.

    A blank external_id falls back to the last meaningful path segment of the
    normalized product URL.  Currency is inferred from the listed price text only.
    Prices keep every parsed digit (decimal(38,6)) so signs are tested before rounding.
    """
    keep = keep if keep is not None else ["card_id", "source_name", "scrape_run_id"]
    urls = with_normalized_url(cards, "_product_url", "product_url", "product_url_base")
    urls = with_normalized_url(urls, "_image_url", "image_url", "image_url_base")
    staged = urls.select(
        *keep,
        clean_text("external_id").alias("_clean_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("brand").alias("brand"),
        clean_text("category").alias("category"),
        F.col("_product_url").alias("product_url"),
        F.col("_image_url").alias("image_url"),
        normalize_currency("currency", "listed_price").alias("currency"),
        parse_price("listed_price").alias("listed_price"),
        parse_price("sale_price").alias("sale_price"),
        normalize_availability("availability").alias("availability"),
    )
    return staged.select(
        *keep,
        F.coalesce(F.col("_clean_id"), id_from_url("product_url")).alias("external_id"),
        *RECORD_FIELDS[1:],
    )


def validation_rules() -> Column:
    """The broken rules of a normalized record, in rule order (an empty array when valid)."""
    listed, sale = F.col("listed_price"), F.col("sale_price")
    return _rule_list(
        [
            (F.col("external_id").isNull(), RULE_MISSING_ID),
            (F.col("product_name").isNull(), RULE_EMPTY_NAME),
            (F.col("product_url").isNull(), RULE_MISSING_URL),
            (listed.isNull(), RULE_MISSING_PRICE),
            (listed.isNotNull() & (listed < 0), RULE_NEGATIVE_PRICE),
            (sale.isNotNull() & (sale < 0), RULE_NEGATIVE_SALE),
        ]
    )


def validation_errors(cards: DataFrame) -> DataFrame:
    """Per card: the list of broken rules and whether it is valid."""
    errors = normalize_records(cards).withColumn("errors", validation_rules())
    return errors.select("card_id", "source_name", "scrape_run_id", "errors", (F.size("errors") == 0).alias("is_valid"))


def raw_record_json() -> Column:
    """The card's original text fields as a JSON object with explicit nulls."""
    return json_object([(name, F.col(name)) for name in RAW_TEXT_FIELDS])


def split_valid_rejected(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejects).  A reject keeps its 1-based position in its run, errors and raw text.

    Positions order the run's cards by page_index, card_index, card_id; the run is
    numbered without gathering it into one task.  Cards delivered twice are judged
    separately.
    """
    numbered = rank_within(
        cards, ["scrape_run_id"], [F.col(c).asc() for c in CARD_ORDER], rank_col="row_number", rank_type="long"
    )
    judged = normalize_records(
        numbered.withColumn("raw", raw_record_json()),
        keep=["card_id", "source_name", "scrape_run_id", "page_index", "card_index", "row_number", "raw"],
    ).withColumn("errors", validation_rules())
    # Judge every card once: both outputs read the checkpoint, so the normalization
    # expressions are neither recomputed nor pushed into the two filters.
    judged = judged.checkpoint(eager=True)
    valid = judged.where(F.size("errors") == 0).drop("errors", "raw")
    rejects = judged.where(F.size("errors") > 0).select("source_name", "scrape_run_id", "row_number", "errors", "raw")
    return valid, rejects


def validation_summary(cards: DataFrame) -> DataFrame:
    """Total, valid and invalid card counts per run; repeated cards count each time."""
    judged = validation_errors(cards)
    return judged.groupBy("source_name", "scrape_run_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def limit_raw_records(cards: DataFrame, n: int) -> DataFrame:
    """The first ``n`` cards of each run in page and card order, before validation."""
    if not isinstance(n, int) or n < 1:
        raise ValueError("the card limit must be an integer of at least 1")
    return top_n(cards, ["scrape_run_id"], [F.col(c).asc() for c in CARD_ORDER], n, rank_col="position")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def product_contract(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots that break the typed product contract, with the broken rules in order."""
    strings = ["external_id", "product_name", "brand", "category", "product_url", "currency", "availability", "source_name"]
    too_long = F.lit(False)
    for name in strings:
        too_long = too_long | F.coalesce(F.length(name) > 255, F.lit(False))
    too_long = too_long | F.coalesce(F.length("availability") > 50, F.lit(False))
    violations = _rule_list(
        [
            (_blank("external_id"), "missing external_id"),
            (_blank("product_name"), "empty product_name"),
            (_blank("product_url"), "missing product_url"),
            (F.coalesce(F.length(F.trim(F.col("currency"))) != 3, F.lit(True)), "bad currency"),
            (F.coalesce(F.col("listed_price") < 0, F.lit(False)), "negative listed_price"),
            (F.coalesce(F.col("sale_price") < 0, F.lit(False)), "negative sale_price"),
            (too_long, "long text"),
        ]
    )
    return (
        snapshots.select("id", "source_name", "scrape_run_id", violations.alias("violations"))
        .where(F.size("violations") > 0)
    )


def change_event_contract(events: DataFrame) -> DataFrame:
    """Change events that break the event contract, with the broken rules in order."""
    required = [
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
        "changed_at",
    ]
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    violations = _rule_list(
        [
            (~F.coalesce(F.col("currency").rlike("^[A-Z]{3}$"), F.lit(False)), "bad currency"),
            (F.coalesce((F.col("previous_price") < 0) | (F.col("current_price") < 0), F.lit(False)), "negative price"),
            (
                F.coalesce(F.col("absolute_difference") < 0, F.lit(False))
                | F.coalesce(F.col("percentage_difference") < 0, F.lit(False)),
                "negative difference",
            ),
            (missing, "missing field"),
        ]
    )
    return (
        events.select("current_snapshot_id", "source_name", violations.alias("violations"))
        .where(F.size("violations") > 0)
    )
