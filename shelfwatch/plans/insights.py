"""Jobs that look across the stored history: price ranges and periods, assortment, offers and run health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.formats import utc_date
from shelfwatch.functions.money import duration_seconds, effective_price, is_discounted
from shelfwatch.functions.text import clean_text
from shelfwatch.operators import ledger, quality
from shelfwatch.operators.changes import run_pairs
from shelfwatch.operators.snapshots import latest_row_per, successful_snapshots
from shelfwatch.session import checkpoint_dir, fresh_dir
from shelfwatch.sources import tables

PRODUCT = ["source_name", "external_id"]


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.run_ledger(tables.run_log(spark, tables_dir))


def stale_runs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Runs still running although their shop has a newer run, with their age in seconds at ``as_of``.

    ``as_of`` defaults to the time of the newest ledger row, so the result does not depend
    on when the job runs.
    """
    log = tables.run_log(spark, tables_dir)
    now = F.lit(as_of).cast("timestamp") if as_of else log.select(F.max("created_at")).scalar()
    state = ledger.run_ledger(log)
    newest = state.groupBy("source_name").agg(F.max("run_id").alias("newest"))
    stale = state.join(newest, "source_name").where((F.col("status") == ledger.RUNNING) & (F.col("run_id") < F.col("newest")))
    return stale.withColumn("now", now).select("source_name", "run_id", "started_at", duration_seconds("started_at", "now").alias("age_seconds"))


def run_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs started, succeeded and failed, and cards fetched, inserted and rejected, per shop and UTC start day."""
    daily = _state(spark, tables_dir).groupBy("source_name", utc_date("started_at").alias("run_date"))
    return daily.agg(
        F.count("*").alias("runs_started"),
        F.count_if(F.col("status") == ledger.SUCCEEDED).alias("runs_succeeded"),
        F.count_if(F.col("status") == ledger.FAILED).alias("runs_failed"),
        F.sum("records_fetched").alias("records_fetched"),
        F.sum("records_inserted").alias("records_inserted"),
        (F.sum("records_fetched") - F.sum("records_inserted")).alias("records_rejected"),
    )


def price_range_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, lowest and highest effective price of every product per UTC day and currency."""
    seen = successful_snapshots(tables.product_snapshots(spark, tables_dir), _state(spark, tables_dir))
    priced = seen.withColumn("price", effective_price("sale_price", "listed_price"))
    moment = F.struct("scraped_at", "id")
    return priced.groupBy(*PRODUCT, utc_date("scraped_at").alias("price_date"), "currency").agg(
        F.min_by("price", moment).alias("first_price"),
        F.max_by("price", moment).alias("last_price"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )


def price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each product kept one price, from run to run.

    A product's observations are one row per successful run, so the window over them is
    bounded by the runs of its shop.
    """
    state = _state(spark, tables_dir)
    priced = successful_snapshots(tables.product_snapshots(spark, tables_dir), state).select(
        "id", *PRODUCT, "scrape_run_id", "currency", effective_price("sale_price", "listed_price").alias("effective_price")
    )
    keys = [*PRODUCT, "scrape_run_id"]
    observed = latest_row_per(priced, keys, [*keys, "currency", "effective_price"])
    by_run = Window.partitionBy(*PRODUCT).orderBy("scrape_run_id")
    price = F.struct("currency", "effective_price")
    changed = F.coalesce((price != F.lag(price).over(by_run)).cast("int"), F.lit(0))
    numbered = observed.withColumn("changed", changed).withColumn("interval", F.sum("changed").over(by_run))
    intervals = numbered.groupBy(*PRODUCT, "interval", "currency", "effective_price").agg(
        F.min("scrape_run_id").alias("first_run_id"),
        F.max("scrape_run_id").alias("last_run_id"),
        F.count("*").alias("observations"),
    )
    dated = intervals.join(state.select(F.col("run_id").alias("first_run_id"), F.col("started_at").alias("valid_from")), "first_run_id")
    following = F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("first_run_id"))
    return dated.withColumn("valid_to", following).select(
        *PRODUCT, "first_run_id", "last_run_id", "currency", "effective_price", "observations", "valid_from", "valid_to"
    )


def assortment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each successful run added ('new'), brought back ('returned') or no longer showed ('removed')."""
    state = _state(spark, tables_dir)
    seen = successful_snapshots(tables.product_snapshots(spark, tables_dir), state).select("id", *PRODUCT, "scrape_run_id", "product_name")
    keys = [*PRODUCT, "scrape_run_id"]
    shown = latest_row_per(seen, keys, [*keys, "product_name"])
    pairs = run_pairs(state)
    current = shown.join(pairs, "scrape_run_id")
    before = shown.withColumnRenamed("scrape_run_id", "previous_run_id").join(pairs, "previous_run_id")
    match = [*PRODUCT, "scrape_run_id", "previous_run_id"]
    first = seen.groupBy(*PRODUCT).agg(F.min("scrape_run_id").alias("first_run_id"))
    returned = F.when(F.col("first_run_id") < F.col("previous_run_id"), "returned").otherwise("new")
    added = current.join(before, match, "left_anti").join(first, PRODUCT).withColumn("change", returned)
    removed = before.join(current, match, "left_anti").withColumn("change", F.lit("removed"))
    columns = ["source_name", "scrape_run_id", "previous_run_id", "external_id", "change", "product_name"]
    return added.select(*columns).union(removed.select(*columns))


def cheapest_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product name and currency offered by several shops: the range of current prices and the cheapest shop.

    Names match without regard to letter case and white space.
    """
    state = _state(spark, tables_dir)
    newest = state.where(F.col("status") == ledger.SUCCEEDED).groupBy("source_name").agg(F.max("run_id").alias("scrape_run_id"))
    stored = tables.product_snapshots(spark, tables_dir).join(newest.select("scrape_run_id"), "scrape_run_id", "left_semi")
    offers = latest_row_per(stored, PRODUCT, [*PRODUCT, "product_name", "currency", "sale_price", "listed_price"])
    named = offers.withColumn("product_name", F.lower(clean_text("product_name"))).where("product_name <> ''")
    priced = named.withColumn("price", effective_price("sale_price", "listed_price"))
    return (
        priced.groupBy("product_name", "currency")
        .agg(
            F.count_distinct("source_name").alias("shop_count"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.min(F.struct("price", "source_name"))["source_name"].alias("cheapest_shop"),
        )
        .where("shop_count > 1")
    )


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price index per shop over its successful runs, 100 at the first.

    Each run moves it by the geometric mean of the price ratios of the products that this run and the one before both
    have, in one currency and not for free.  New, vanished and free products never move it.
    """
    state = _state(spark, tables_dir)
    keys = ["source_name", "scrape_run_id", "external_id"]
    seen = successful_snapshots(tables.product_snapshots(spark, tables_dir), state).withColumn("price", effective_price("sale_price", "listed_price"))
    observed = latest_row_per(seen, keys, [*keys, "currency", "price"]).where("price > 0")
    before = observed.withColumnRenamed("scrape_run_id", "previous_run_id").withColumnRenamed("price", "previous_price")
    both = observed.join(run_pairs(state), "scrape_run_id").join(before, ["source_name", "previous_run_id", "external_id", "currency"])
    moved = both.groupBy("scrape_run_id").agg(
        F.count("*").alias("matched_products"), F.avg(F.ln(F.col("price").cast("double") / F.col("previous_price").cast("double"))).alias("step")
    )
    runs = ledger.previous_successful_run(state).where(F.col("status") == ledger.SUCCEEDED).withColumnRenamed("run_id", "scrape_run_id")
    indexed = runs.join(moved, "scrape_run_id", "left").fillna(0, ["matched_products", "step"])
    so_far = Window.partitionBy("source_name").orderBy("scrape_run_id")
    return indexed.select(
        "source_name",
        "scrape_run_id",
        "previous_run_id",
        "matched_products",
        F.exp("step").alias("change_factor"),
        (100 * F.exp(F.sum("step").over(so_far))).alias("price_index"),
    )


def discount_audit(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Every start of a discount with the lowest price asked for the product in the ``days`` before.

    A discount is genuine if its sale price is below that; without such a price this is null.  A product's observations are one row
    per successful run, so the windows over them are bounded by the runs of its shop.
    """
    state = _state(spark, tables_dir)
    keys = [*PRODUCT, "scrape_run_id"]
    seen = successful_snapshots(tables.product_snapshots(spark, tables_dir), state)
    observed = latest_row_per(seen, keys, [*keys, "currency", "listed_price", "sale_price"])
    timed = observed.join(state.select(F.col("run_id").alias("scrape_run_id"), F.unix_micros("started_at").alias("at")), "scrape_run_id")
    reduced = timed.withColumn("reduced", is_discounted("sale_price", "listed_price"))
    by_run = Window.partitionBy(*PRODUCT).orderBy("scrape_run_id")
    shortly_before = Window.partitionBy(*PRODUCT, "currency").orderBy("at").rangeBetween(-days * 86_400_000_000, -1)
    goes_on = F.lag("reduced").over(by_run) & (F.lag("currency").over(by_run) == F.col("currency"))
    judged = reduced.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).withColumn(
        "lowest_before", F.min(effective_price("sale_price", "listed_price")).over(shortly_before)
    )
    return judged.where("reduced AND NOT goes_on").select(
        *keys, "currency", "listed_price", "sale_price", "lowest_before", (F.col("sale_price") < F.col("lowest_before")).alias("is_genuine")
    )


def suspect_prices(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """Valid incoming cards whose listed price is at least ``factor`` times the stored one, or at most that part of it.

    Such jumps mostly come from a misread price, such as '12,50' taken as 1250.  Currencies must be equal and both prices above 0.
    """
    checkpoint_dir(spark)
    cards = quality.normalize_records(tables.scraped_cards(spark, tables_dir)).withColumn("valid", F.size(quality.validation_rules()) == 0)
    cards = cards.select("card_id", *PRODUCT, "scrape_run_id", "currency", F.col("listed_price").alias("card_price"), "valid")
    # The checkpoint keeps the long normalization expressions out of the filters below.
    cards = cards.checkpoint(eager=True).where("valid")
    seen = successful_snapshots(tables.product_snapshots(spark, tables_dir), _state(spark, tables_dir))
    stored = latest_row_per(seen, PRODUCT, [*PRODUCT, "currency", "listed_price"])
    stored = stored.select(*PRODUCT, F.col("currency").alias("stored_currency"), F.col("listed_price").alias("stored_price"))
    card, before = F.col("card_price"), F.col("stored_price")
    far = F.when(card < before, card * factor <= before).otherwise(card >= before * factor)
    known = cards.join(stored, PRODUCT).where("currency = stored_currency AND card_price > 0 AND stored_price > 0")
    return known.where(far).select("card_id", "source_name", "scrape_run_id", "external_id", "currency", "card_price", "stored_price")


def reconcile_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the stored rows of every run with its ledger entry and copy unaccounted rows to a quarantine folder."""
    stored, state = tables.product_snapshots(spark, tables_dir), _state(spark, tables_dir)
    good = state.where(F.col("status") == ledger.SUCCEEDED).select(F.col("run_id").alias("scrape_run_id"))
    quarantine = f"{out_dir or fresh_dir(spark, 'reconcile_runs')}/quarantine"
    stored.join(good, "scrape_run_id", "left_anti").write.parquet(quarantine)
    counted = stored.groupBy(F.col("scrape_run_id").alias("run_id")).agg(F.count("*").alias("stored_rows"), F.min("source_name").alias("found_in"))
    expected = F.when(F.col("status") == ledger.SUCCEEDED, F.col("records_inserted")).otherwise(0).cast("long")
    rows = state.join(counted, "run_id", "full").select(
        F.col("run_id").alias("scrape_run_id"),
        F.coalesce("source_name", "found_in").alias("source_name"),
        "status",
        expected.alias("expected_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )
    finding = (
        F.when(F.col("status").isNull(), "unknown run")
        .when(F.col("stored_rows") < F.col("expected_rows"), "missing rows")
        .when(F.col("stored_rows") > F.col("expected_rows"), "surplus rows")
        .otherwise("ok")
    )
    return rows.withColumn("finding", finding)
