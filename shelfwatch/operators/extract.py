"""Raw product records from captured pages, for all shops and runs in one plan.

Pages are joined to their shop's layout (``scraper``), parsed once by the
``mapInArrow`` pass in ``html``, and from there everything is DataFrame work:
``posexplode`` for cards, map lookups for detail attributes, an iterative
pointer-doubling walk for pagination, equi-joins from cards to detail pages.

Layouts: ``site_a`` has listing pages of ``article.product_pod`` cards with
``li.next`` links and one detail page per product; ``site_b`` has one listing
page of ``div.thumbnail`` cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import archive_file_name, category_from_url, id_from_href
from shelfwatch.functions.urls import with_resolved_url
from shelfwatch.operators.html import parse_pages
from shelfwatch.session import checkpoint_dir

LAYOUT_A = "site_a"
LAYOUT_B = "site_b"
KNOWN_LAYOUTS = [LAYOUT_A, LAYOUT_B]

UNREADABLE = "unreadable page"

RAW_COLUMNS = [
    "external_id",
    "product_name",
    "product_url",
    "product_url_base",
    "image_url",
    "image_url_base",
    "listed_price",
    "availability",
    "brand",
    "category",
    "currency",
    "sale_price",
    "review_summary",
    "description",
]

CARD_KEYS = ["source_name", "scrape_run_id", "page_index", "card_index"]


def pages_with_layout(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Pages with their shop's layout and base URL (null for shops not configured)."""
    layouts = shops.select(
        F.col("name").alias("source_name"), F.col("scraper").alias("layout"), F.col("base_url").alias("base_url")
    )
    return pages.join(layouts, "source_name", "left")


def parsed_pages(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Every page parsed once; content is dropped after parsing."""
    return parse_pages(pages_with_layout(pages, shops))


def _listings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("page_type") == "listing")


def _details(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("page_type") == "detail")


def first_capture_per_url(pages: DataFrame) -> DataFrame:
    """One page per (run, requested_url): the earliest captured, then the lowest page id."""
    order = Window.partitionBy("scrape_run_id", "requested_url").orderBy("captured_at", "page_id")
    return pages.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def extract_next_links(parsed: DataFrame) -> DataFrame:
    """The next-page link of each listing page, resolved against its page URL (RFC 3986 only)."""
    linked = _listings(parsed).where(F.col("next_href").isNotNull()).select(
        "page_id", "source_name", "scrape_run_id", "next_href", "page_url"
    )
    return with_resolved_url(linked, "next_url", "next_href", "page_url").select(
        "page_id", "source_name", "scrape_run_id", "next_url"
    )


def follow_pagination(parsed: DataFrame) -> DataFrame:
    """Walk next links from each layout A run's first listing, numbering the listings visited.

    The walk starts at the listing whose requested_url is the shop's base URL and
    follows next links to captured listings of the same run, stopping at a
    missing link, an uncaptured target or a URL already visited.  It is computed
    by pointer doubling: after k rounds the first 2^k steps of every run are
    known, so a chain of n pages takes about log2(n) rounds, not n stages.
    """
    spark = parsed.sparkSession
    checkpoint_dir(spark)
    nodes = first_capture_per_url(
        _listings(parsed).where(F.col("layout") == LAYOUT_A)
    ).select("source_name", "scrape_run_id", "page_id", "requested_url", "page_url", "next_href", "base_url")
    nodes = nodes.checkpoint(eager=True)
    by_url = nodes.select("scrape_run_id", F.col("requested_url").alias("_target_url"), F.col("page_id").alias("_next_id"))
    targets = with_resolved_url(
        nodes.select("scrape_run_id", "page_id", "next_href", "page_url"), "_target_url", "next_href", "page_url"
    )
    hop = (
        targets.select("scrape_run_id", "page_id", "_target_url")
        .join(by_url, ["scrape_run_id", "_target_url"], "left")
        .select("scrape_run_id", "page_id", F.col("_next_id").alias("jump"))
    )
    path = nodes.where(F.col("requested_url") == F.col("base_url")).select(
        "scrape_run_id", F.lit(0).cast("long").alias("step"), "page_id"
    )
    hop = hop.checkpoint(eager=True)
    path = path.checkpoint(eager=True)
    span = 1
    while True:
        closed = _closed_runs(path, span)
        open_path = path.join(closed, "scrape_run_id", "left_anti")
        if open_path.limit(1).count() == 0:
            break
        grown = (
            open_path.join(hop, ["scrape_run_id", "page_id"], "inner")
            .where(F.col("jump").isNotNull())
            .select("scrape_run_id", (F.col("step") + span).alias("step"), F.col("jump").alias("page_id"))
        )
        if grown.limit(1).count() == 0:
            break
        path = path.unionByName(grown).checkpoint(eager=True)
        doubled = (
            hop.alias("a")
            .join(hop.alias("b"), (F.col("a.scrape_run_id") == F.col("b.scrape_run_id")) & (F.col("a.jump") == F.col("b.page_id")), "left")
            .select(F.col("a.scrape_run_id").alias("scrape_run_id"), F.col("a.page_id").alias("page_id"), F.col("b.jump").alias("jump"))
        )
        hop = doubled.checkpoint(eager=True)
        span *= 2
    first_seen = Window.partitionBy("scrape_run_id", "page_id")
    seen = path.withColumn("_first", F.min("step").over(first_seen))
    cut = seen.where(F.col("_first") < F.col("step")).groupBy("scrape_run_id").agg(F.min("step").alias("_cut"))
    visited = seen.join(cut, "scrape_run_id", "left").where(F.col("_cut").isNull() | (F.col("step") < F.col("_cut")))
    return visited.join(nodes.select("scrape_run_id", "page_id", "source_name", "requested_url"), ["scrape_run_id", "page_id"]).select(
        "source_name", "scrape_run_id", F.col("step").cast("int").alias("page_index"), "page_id", "requested_url"
    )


def _closed_runs(path: DataFrame, span: int) -> DataFrame:
    """Runs whose walk is complete: it revisits a page, or it stopped before filling ``span`` steps."""
    repeats = path.groupBy("scrape_run_id", "page_id").count().where(F.col("count") > 1).select("scrape_run_id")
    short = path.groupBy("scrape_run_id").count().where(F.col("count") < span).select("scrape_run_id")
    return repeats.unionByName(short).distinct()


def extract_listing_cards(parsed: DataFrame, pagination: DataFrame) -> DataFrame:
    """Layout A listing pages (status 200): one raw record per product card, in document order."""
    pages = _listings(parsed).where((F.col("layout") == LAYOUT_A) & (F.col("status_code") == 200))
    indexed = pages.join(pagination.select("page_id", "page_index"), "page_id", "left")
    cards = indexed.select(
        "source_name", "scrape_run_id", "page_index", "page_url", F.posexplode("listing_cards").alias("card_index", "card")
    )
    return cards.select(
        "source_name",
        "scrape_run_id",
        "page_index",
        F.col("card_index").cast("int").alias("card_index"),
        F.lit(None).cast("string").alias("external_id"),
        F.col("card.product_name").alias("product_name"),
        F.col("card.href").alias("product_url"),
        F.col("page_url").alias("product_url_base"),
        F.col("card.image_url").alias("image_url"),
        F.col("page_url").alias("image_url_base"),
        F.col("card.listed_price").alias("listed_price"),
        F.col("card.availability").alias("availability"),
    )


def extract_attribute_table(parsed: DataFrame) -> DataFrame:
    """Detail pages: the attribute table as a header -> value map (empty without a table)."""
    return _details(parsed).select(
        "page_id",
        F.coalesce(
            F.map_from_entries(F.col("detail.attributes")), F.create_map().cast("map<string,string>")
        ).alias("attrs"),
    )


def extract_breadcrumb_category(parsed: DataFrame) -> DataFrame:
    """Detail pages: the text of the third breadcrumb link, null with fewer than three."""
    return _details(parsed).select("page_id", F.try_element_at(F.col("detail.breadcrumbs"), F.lit(3)).alias("category"))


def _nonempty(c):
    return F.nullif(c, F.lit(""))


def extract_product_details(parsed: DataFrame) -> DataFrame:
    """Layout A detail pages (status 200): one raw product record per page."""
    pages = _details(parsed).where((F.col("layout") == LAYOUT_A) & (F.col("status_code") == 200))
    attrs = F.coalesce(F.map_from_entries(F.col("detail.attributes")), F.create_map().cast("map<string,string>"))
    with_attrs = pages.withColumn("_attrs", attrs)

    def attr(name: str):
        return F.try_element_at(F.col("_attrs"), F.lit(name))

    return with_attrs.select(
        "page_id",
        "source_name",
        "scrape_run_id",
        "requested_url",
        attr("UPC").alias("external_id"),
        F.col("detail.title").alias("product_name"),
        F.try_element_at(F.col("detail.breadcrumbs"), F.lit(3)).alias("category"),
        F.col("page_url").alias("product_url"),
        F.col("page_url").alias("product_url_base"),
        F.col("detail.image_url").alias("image_url"),
        F.col("page_url").alias("image_url_base"),
        F.coalesce(
            _nonempty(attr("Price (incl. tax)")), _nonempty(attr("Price (excl. tax)")), F.col("detail.price_text")
        ).alias("listed_price"),
        F.coalesce(_nonempty(attr("Availability")), F.col("detail.stock_text")).alias("availability"),
    )


def layout_b_listings(parsed: DataFrame) -> DataFrame:
    """The one listing of each layout B run: the page requested at the shop's base URL.

    When a run has no capture at the base URL itself (the shop lists its catalog
    on a sub-page), the run's earliest captured listing is that page.
    """
    pages = _listings(parsed).where(F.col("layout") == LAYOUT_B)
    preferred = Window.partitionBy("scrape_run_id").orderBy(
        (F.col("requested_url") == F.col("base_url")).desc(), F.col("captured_at").asc(), F.col("page_id").asc()
    )
    return pages.withColumn("_n", F.row_number().over(preferred)).where(F.col("_n") == 1).drop("_n")


def extract_thumbnail_cards(parsed: DataFrame) -> DataFrame:
    """Layout B listing (status 200): one raw record per thumbnail card, id and category from URLs."""
    pages = layout_b_listings(parsed).where(F.col("status_code") == 200)
    cards = pages.select(
        "source_name", "scrape_run_id", "page_url", F.posexplode("thumbnail_cards").alias("card_index", "card")
    )
    return cards.select(
        "source_name",
        "scrape_run_id",
        F.lit(0).alias("page_index"),
        F.col("card_index").cast("int").alias("card_index"),
        id_from_href(F.col("card.href")).alias("external_id"),
        F.col("card.product_name").alias("product_name"),
        F.col("card.href").alias("product_url"),
        F.col("page_url").alias("product_url_base"),
        F.col("card.image_url").alias("image_url"),
        F.col("page_url").alias("image_url_base"),
        F.col("card.listed_price").alias("listed_price"),
        F.lit("unknown").alias("availability"),
        category_from_url("page_url").alias("category"),
        F.col("card.description").alias("description"),
        F.col("card.review_summary").alias("review_summary"),
    )


def linked_details(cards: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each layout A card: the detail page its link resolves to (first capture), if captured."""
    details = first_capture_per_url(_details(parsed)).select(
        "scrape_run_id",
        F.col("requested_url").alias("_link"),
        F.col("page_id").alias("detail_page_id"),
        F.col("status_code").alias("detail_status"),
        F.col("parse_error").alias("detail_parse_error"),
    )
    linked = with_resolved_url(cards, "_link", "product_url", "product_url_base")
    return linked.join(details, ["scrape_run_id", "_link"], "left")


def merge_listing_detail(cards: DataFrame, details: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each layout A card with its detail page; per field the detail value wins unless empty.

    The image and its base come from the same page.  Cards whose detail page was
    not captured keep their own values (check_page_structure fails their run).
    """
    linked = linked_details(cards, parsed)
    d = details.select(
        F.col("page_id").alias("detail_page_id"),
        *[F.col(c).alias(f"d_{c}") for c in RAW_COLUMNS if c in details.columns],
    )
    joined = linked.join(d, "detail_page_id", "left")

    def pick(name: str):
        detail_value = F.col(f"d_{name}")
        own = F.col(name) if name in cards.columns else F.lit(None).cast("string")
        return F.when(F.trim(detail_value) != "", detail_value).otherwise(own).alias(name)

    detail_image = F.trim(F.col("d_image_url")) != ""
    return joined.select(
        *CARD_KEYS,
        pick("external_id"),
        pick("product_name"),
        pick("product_url"),
        pick("product_url_base"),
        F.when(detail_image, F.col("d_image_url")).otherwise(F.col("image_url")).alias("image_url"),
        F.when(detail_image, F.col("d_image_url_base")).otherwise(F.col("image_url_base")).alias("image_url_base"),
        pick("listed_price"),
        pick("availability"),
        pick("category"),
    )


def check_page_structure(parsed: DataFrame, pagination: DataFrame, cards: DataFrame) -> DataFrame:
    """Runs whose counted pages are structurally broken; the first error by page, then card, wins.

    Counted pages are the listings of the pagination walk (layout B: its one
    listing) and, for layout A, the detail pages their cards link to.
    """
    a_listings = _listings(parsed).join(pagination.select("page_id", "page_index"), "page_id", "inner")
    b_listings = layout_b_listings(parsed).withColumn("page_index", F.lit(0))
    listing_cols = ["source_name", "scrape_run_id", "page_index", "status_code", "listing_cards", "thumbnail_cards", "layout", "parse_error"]
    listings = a_listings.select(*listing_cols).unionByName(b_listings.select(*listing_cols))
    n_cards = F.coalesce(
        F.when(F.col("layout") == LAYOUT_A, F.size("listing_cards")).otherwise(F.size("thumbnail_cards")), F.lit(0)
    )
    page_errors = listings.select(
        "source_name",
        "scrape_run_id",
        "page_index",
        F.lit(-1).alias("card_index"),
        F.when(F.col("status_code") >= 400, F.concat(F.lit("http "), F.col("status_code").cast("string")))
        .when(F.col("parse_error").isNotNull(), F.lit(UNREADABLE))
        .when((F.col("page_index") == 0) & (n_cards <= 0), F.lit("no product cards"))
        .alias("error"),
    )
    all_cards = listings.select(
        "source_name",
        "scrape_run_id",
        "page_index",
        F.posexplode(
            F.when(F.col("layout") == LAYOUT_A, F.transform("listing_cards", lambda c: c["has_link"])).otherwise(
                F.transform("thumbnail_cards", lambda c: c["has_link"])
            )
        ).alias("card_index", "has_link"),
    )
    link_errors = all_cards.where(~F.col("has_link")).select(
        "source_name", "scrape_run_id", "page_index", F.col("card_index").cast("int"), F.lit("card without link").alias("error")
    )
    counted_cards = cards.join(pagination.select("scrape_run_id", "page_index"), ["scrape_run_id", "page_index"], "left_semi")
    detail_errors = (
        linked_details(counted_cards.where(F.col("product_url").isNotNull() & (F.col("product_url") != "")), parsed)
        .select(
            "source_name",
            "scrape_run_id",
            "page_index",
            "card_index",
            F.when(F.col("detail_page_id").isNull(), F.lit("page not captured"))
            .when(F.col("detail_status") >= 400, F.concat(F.lit("http "), F.col("detail_status").cast("string")))
            .when(F.col("detail_parse_error").isNotNull(), F.lit(UNREADABLE))
            .alias("error"),
        )
    )
    errors = page_errors.unionByName(link_errors).unionByName(detail_errors).where(F.col("error").isNotNull())
    return errors.groupBy("source_name", "scrape_run_id").agg(
        F.min_by("error", F.struct("page_index", "card_index")).alias("error")
    )


def unknown_layout_runs(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Runs with pages of a shop that is not configured or has no known layout."""
    layouts = shops.where(F.col("scraper").isin(*KNOWN_LAYOUTS)).select(F.col("name").alias("source_name"))
    return (
        pages.join(layouts, "source_name", "left_anti")
        .select("source_name", "scrape_run_id")
        .distinct()
        .withColumn("error", F.lit("unknown layout"))
    )


def extract_by_layout(merged_a: DataFrame, cards_b: DataFrame) -> DataFrame:
    """One stream of raw records from both layouts, in the 15 raw columns plus card keys."""
    cols = CARD_KEYS + RAW_COLUMNS

    def conform(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols])

    return conform(merged_a).unionByName(conform(cards_b))


def archive_manifest(parsed: DataFrame, pagination: DataFrame, cards: DataFrame, failed_runs: DataFrame) -> DataFrame:
    """Pages of each run without structural errors, numbered from 1 in visit order.

    A listing is followed by the detail pages of its cards in card order, then
    the next listing; layout B has its one listing.  A page visited twice counts once.
    """
    listings_a = pagination.select("source_name", "scrape_run_id", "page_index", "page_id").withColumn(
        "card_index", F.lit(-1)
    )
    listings_b = layout_b_listings(parsed).select(
        "source_name", "scrape_run_id", F.lit(0).alias("page_index"), "page_id", F.lit(-1).alias("card_index")
    )
    counted_cards = cards.join(pagination.select("scrape_run_id", "page_index"), ["scrape_run_id", "page_index"], "left_semi")
    details = (
        linked_details(counted_cards, parsed)
        .where(F.col("detail_page_id").isNotNull())
        .select("source_name", "scrape_run_id", "page_index", F.col("detail_page_id").alias("page_id"), "card_index")
    )
    visits = listings_a.unionByName(listings_b).unionByName(details).join(
        failed_runs.select("scrape_run_id"), "scrape_run_id", "left_anti"
    )
    first_visit = visits.groupBy("source_name", "scrape_run_id", "page_id").agg(
        F.min(F.struct("page_index", "card_index")).alias("_at")
    )
    order = Window.partitionBy("scrape_run_id").orderBy(F.col("_at.page_index"), F.col("_at.card_index"))
    numbered = first_visit.withColumn("index", F.row_number().over(order))
    pages = parsed.select("page_id", "page_type", "page_url", "requested_url", "status_code", "captured_at")
    return numbered.join(pages, "page_id").select(
        "source_name",
        "scrape_run_id",
        F.col("index").cast("int").alias("index"),
        "page_type",
        "page_url",
        archive_file_name("index", "page_type", "page_url").alias("file_name"),
        "page_id",
        "requested_url",
        "status_code",
        "captured_at",
    )
