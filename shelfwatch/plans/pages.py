"""Jobs over captured pages: extraction per layout, pagination, structure checks, archive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract, layout_rules
from shelfwatch.operators.quality import normalize_records
from shelfwatch.session import checkpoint_dir, fresh_dir
from shelfwatch.sources import tables
from shelfwatch.sources.page_archive import read_archive, write_archive


@dataclass
class CapturedPages:
    """Captured pages parsed once, with everything derived from them built on first use.

    The parsed pages are checkpointed: the parse pass is the one Python step,
    and several extractions read its output.
    """

    spark: SparkSession
    pages: DataFrame
    shops: DataFrame

    @cached_property
    def parsed(self) -> DataFrame:
        checkpoint_dir(self.spark)
        return extract.parsed_pages(self.pages, self.shops).checkpoint(eager=True)

    @cached_property
    def pagination(self) -> DataFrame:
        return extract.follow_pagination(self.parsed)

    @cached_property
    def listing_cards(self) -> DataFrame:
        return extract.extract_listing_cards(self.parsed, self.pagination)

    @cached_property
    def details(self) -> DataFrame:
        return extract.extract_product_details(self.parsed)

    @cached_property
    def merged(self) -> DataFrame:
        return extract.merge_listing_detail(self.listing_cards, self.details, self.parsed)

    @cached_property
    def thumbnails(self) -> DataFrame:
        return extract.extract_thumbnail_cards(self.parsed)

    @cached_property
    def structure_errors(self) -> DataFrame:
        return extract.check_page_structure(self.parsed, self.pagination, self.listing_cards)

    @cached_property
    def run_errors(self) -> DataFrame:
        """Every run that must fail: structurally broken, or of a shop without a known layout.

        Checkpointed, since its plan is large and would be part of the plan of every job that leaves these runs out.
        """
        unknown = extract.unknown_layout_runs(self.pages, self.shops)
        broken = self.structure_errors.join(unknown.select("scrape_run_id"), "scrape_run_id", "left_anti")
        return unknown.unionByName(broken.select("source_name", "scrape_run_id", "error")).checkpoint(eager=True)

    @cached_property
    def raw_records(self) -> DataFrame:
        return extract.extract_by_layout(self.merged, self.thumbnails)

    @cached_property
    def visited_records(self) -> DataFrame:
        """Raw records of the listings that the walk over next links reached; only these are ingested."""
        reached = self.listing_cards.where(F.col("page_index").isNotNull())
        return extract.extract_by_layout(extract.merge_listing_detail(reached, self.details, self.parsed), self.thumbnails)


def captured_pages(spark: SparkSession, tables_dir: str) -> CapturedPages:
    return CapturedPages(spark, tables.page_captures(spark, tables_dir), tables.shops(spark, tables_dir))


def extract_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per product card of every layout A listing page."""
    return captured_pages(spark, tables_dir).listing_cards


def extract_product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw product record per layout A detail page."""
    return captured_pages(spark, tables_dir).details


def extract_attribute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute table of each detail page as a header -> value map."""
    return extract.extract_attribute_table(captured_pages(spark, tables_dir).parsed)


def extract_breadcrumb_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category named by the third breadcrumb link of each detail page."""
    return extract.extract_breadcrumb_category(captured_pages(spark, tables_dir).parsed)


def extract_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-page link of each listing page, resolved against the page URL."""
    return extract.extract_next_links(captured_pages(spark, tables_dir).parsed)


def follow_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings each layout A run visits by following next links, numbered from 0."""
    return captured_pages(spark, tables_dir).pagination


def extract_thumbnail_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per thumbnail card of every layout B listing."""
    return captured_pages(spark, tables_dir).thumbnails


def check_page_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose captured pages are structurally broken, with the first error."""
    return captured_pages(spark, tables_dir).structure_errors


def merge_listing_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layout A card combined with its detail page."""
    return captured_pages(spark, tables_dir).merged


def extract_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every captured page, routed by the shop's layout."""
    return captured_pages(spark, tables_dir).raw_records


def extract_by_rules(spark: SparkSession, tables_dir: str, layouts: dict[str, layout_rules.Layout] | None = None) -> DataFrame:
    """Name, price and rating of every product card on the captured listings, or the fields that ``layouts`` name."""
    return layout_rules.extract_by_rules(tables.page_captures(spark, tables_dir), tables.shops(spark, tables_dir), layouts)


def shops_without_layout(spark: SparkSession, tables_dir: str, layouts: dict[str, layout_rules.Layout] | None = None) -> DataFrame:
    """Shops that ``extract_by_rules`` skips because their scraper has no layout."""
    return layout_rules.shops_without_layout(tables.shops(spark, tables_dir), layouts)


def archive_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the raw HTML of every run that extracted cleanly, with a manifest in visit order."""
    out_dir = out_dir or fresh_dir(spark, "page_archive")
    pages = captured_pages(spark, tables_dir)
    manifest = extract.archive_manifest(pages.parsed, pages.pagination, pages.listing_cards, pages.run_errors)
    manifest = manifest.checkpoint(eager=True)
    write_archive(pages.pages, manifest, out_dir)
    return manifest.select("source_name", "scrape_run_id", "index", "page_type", "page_url", "file_name").where(
        F.col("index").isNotNull()
    )


def replay_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Product records of past runs, extracted and normalized anew from their archived HTML files.

    Without ``archive_dir`` the captured pages are archived first.  Layouts and base URLs come from
    the stored shops.  Runs that lack files give no rows; ``page_archive.missing_files`` lists them.
    """
    if archive_dir is None:
        archive_dir = fresh_dir(spark, "page_archive")
        archive_pages(spark, tables_dir, archive_dir)
    archived = CapturedPages(spark, read_archive(spark, archive_dir), tables.shops(spark, tables_dir))
    return normalize_records(archived.visited_records, keep=extract.CARD_KEYS)
