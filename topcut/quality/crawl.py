"""Crawl quality checks for missing pages and pages that cannot be parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, ifnull, lit, when

from topcut.functions.urls import EVENTS_URL, event_url
from topcut.ingest.catalog import PAGE_ORDER, catalog_rows
from topcut.ingest.extraction import parse_site_pages
from topcut.ingest.pages import get_latest_pages, with_page_kind
from topcut.operators.keys import first_per_key
from topcut.sources.inputs import read_table
from topcut.tables import CATALOG_PAGES, SITE_PAGES


def page_rejects(
    spark: SparkSession, source: str, events_url: str = EVENTS_URL
) -> DataFrame:
    """Report page and row parse failures in the latest pages, to detect layout changes.

    Row -1 marks a page-level failure, with reason "no_table" or "no_tbody". Row-level reasons are
    "cell_count", "no_flag", "bad_link" and "untitled_member".
    """
    site_pages = read_table(spark, source, SITE_PAGES)
    return (
        parse_site_pages(
            get_latest_pages(site_pages, "index", "event", events_url=events_url)
        )
        .filter(col("reason").isNotNull())
        .select("page_id", "row_no", "url", "kind", "reason")
    )


def catalog_losses(spark: SparkSession, source: str) -> DataFrame:
    """List valid species that the catalog load skips because they follow a malformed row.

    Each is reported at its first occurrence, with the `first_bad_row` to fix. Species that load
    successfully from another HTML table are excluded.
    """
    entries = catalog_rows(read_table(spark, source, CATALOG_PAGES)).filter(
        ~col("is_bad")
    )
    is_skipped = ifnull(col("row_no") > col("first_bad_row"), lit(False))
    return (
        first_per_key(entries, ["species_id"], is_skipped, *PAGE_ORDER)
        .filter(is_skipped)
        .select("species_id", "species_name", *PAGE_ORDER, "first_bad_row")
    )


def crawl_gaps(
    spark: SparkSession, source: str, events_url: str = EVENTS_URL
) -> DataFrame:
    """List tournaments that need refetching, or were fetched but are missing from the index.

    `problem` is the first matching condition among "unlisted", "never_fetched", "fetch_failed" and
    "no_standings".
    """
    return find_crawl_gaps(read_table(spark, source, SITE_PAGES), events_url)


def find_crawl_gaps(site_pages: DataFrame, events_url: str = EVENTS_URL) -> DataFrame:
    """Return the URL, fetch count and last fetch time of each tournament with a crawl problem."""
    parsed = parse_site_pages(
        get_latest_pages(site_pages, "index", "event", events_url=events_url)
    )
    content_signals = parsed.select(
        coalesce("listing.event_id", "event_id").alias("event_id"),
        when(col("listing").isNotNull(), "listed")
        .when(col("standing").isNotNull(), "standings")
        .alias("sign"),
    )
    fetch_signals = with_page_kind(site_pages, events_url).select(
        "event_id", when(col("html").isNotNull(), "page").alias("sign"), "fetched_at"
    )

    def is_missing(signal: str) -> Column:
        return count_if(col("sign") == signal) == 0

    problem = (
        when(is_missing("listed"), "unlisted")
        .when(count("fetched_at") == 0, "never_fetched")
        .when(is_missing("page"), "fetch_failed")
        .when(is_missing("standings"), "no_standings")
    )
    return (
        content_signals.unionByName(fetch_signals, allowMissingColumns=True)
        .filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            event_url(col("event_id"), events_url).alias("url"),
            problem.alias("problem"),
            count("fetched_at").alias("n_fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(col("problem").isNotNull())
    )
