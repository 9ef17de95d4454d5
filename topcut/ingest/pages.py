"""Selection of fetched pages to parse, and general-purpose HTML extraction."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, length, posexplode, struct, when

from topcut.functions.urls import EVENTS_URL, event_id_of_url, page_kind
from topcut.operators.keys import last_per_key
from topcut.operators.markup import Page, on_all_cores, read_markup
from topcut.sources.inputs import read_table
from topcut.tables import SITE_PAGES, WEB_PAGES

# Sort key for the fetches of a URL; the last successful fetch is the current page.
FETCH_ORDER = ("fetched_at", "page_id")

CELLS_SCHEMA = (
    "cells array<struct<text:string,span_titles:array<string>,href:string,src:string>>"
)


def with_page_kind(pages: DataFrame, events_url: str = EVENTS_URL) -> DataFrame:
    """Add `kind` and, for tournament pages, `event_id`, both derived from the URL."""
    url = col("url")
    return pages.withColumns(
        {
            "kind": page_kind(url, events_url),
            "event_id": event_id_of_url(url, events_url),
        }
    )


def get_latest_pages(
    site_pages: DataFrame, *kinds: str, events_url: str = EVENTS_URL
) -> DataFrame:
    """Return the latest successful fetch per URL of the given kinds; older ones are not parsed."""
    is_eligible = col("html").isNotNull() & page_kind(col("url"), events_url).isin(
        *kinds
    )
    return with_page_kind(
        last_per_key(site_pages.filter(is_eligible), ["url"], *FETCH_ORDER), events_url
    )


def page_scan(
    spark: SparkSession, source: str, events_url: str = EVENTS_URL
) -> DataFrame:
    """Summarise the current page for every fetched URL: its kind, size and fetch count."""
    return summarise_urls(read_table(spark, source, SITE_PAGES), events_url)


def summarise_urls(site_pages: DataFrame, events_url: str = EVENTS_URL) -> DataFrame:
    """Return one row per successfully fetched URL. `n_fetches` includes failed fetches."""
    fetch_info = struct(*FETCH_ORDER, length("html").cast("bigint").alias("n_chars"))
    url_stats = (
        site_pages.select(
            "url", when(col("html").isNotNull(), fetch_info).alias("copy")
        )
        .groupBy("url")
        .agg(F.max("copy").alias("copy"), count("*").alias("n_fetches"))
        .filter(col("copy").isNotNull())
    )
    return with_page_kind(url_stats, events_url).select(
        "url",
        "copy.page_id",
        "copy.fetched_at",
        "kind",
        "event_id",
        "copy.n_chars",
        "n_fetches",
    )


def extract_cells(page: Page, row: int) -> list[tuple]:
    """Extract a row's cells as `CELLS_SCHEMA`: text, span titles, first link and first image."""
    return [
        (
            page.text(cell),
            [page.attribute(span, "title") for span in page.all("span", cell)],
            page.attribute(page.first("a", cell), "href"),
            page.attribute(page.first("img", cell), "src"),
        )
        for cell in page.all("td", row)
    ]


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract every table row with its `cells`. Nested rows also appear under the outer table."""

    def parse_rows(page: Page) -> Iterator[tuple]:
        for table_no, table in enumerate(page.all("table")):
            for row_no, row in enumerate(page.all("tr", table)):
                yield table_no, row_no, extract_cells(page, row)

    return read_markup(
        _select_page_html(pages),
        parse_rows,
        f"table_no int, row_no int, {CELLS_SCHEMA}",
    )


def html_table_cells(spark: SparkSession, source: str) -> DataFrame:
    """Flatten every table of every fetched page into cells: text, first title, link and image."""
    rows = extract_table_rows(read_table(spark, source, SITE_PAGES))
    return rows.select("*", posexplode("cells").alias("cell_no", "cell")).select(
        "page_id",
        "table_no",
        "row_no",
        "cell_no",
        col("cell.text").alias("cell_text"),
        get("cell.span_titles", 0).alias("span_title"),
        col("cell.href").alias("link_href"),
        col("cell.src").alias("img_src"),
    )


def extract_element_texts(
    pages: DataFrame, **selector_paths: Sequence[str]
) -> DataFrame:
    """Extract element text from each page, with one column per path of tag and class selectors.

    A column is null if the element is missing, and '' if it has no text.
    """

    def parse_texts(page: Page) -> Iterator[tuple]:
        yield tuple(page.text(page.follow(path)) for path in selector_paths.values())

    return read_markup(
        _select_page_html(pages),
        parse_texts,
        ", ".join(f"{name} string" for name in selector_paths),
    )


def extract_attribute_values(pages: DataFrame, tag: str, attribute: str) -> DataFrame:
    """Collect `attribute` from each page's `tag` elements into `values`, with null if missing."""

    def parse_values(page: Page) -> Iterator[tuple]:
        yield ([page.attribute(element, attribute) for element in page.all(tag)],)

    return read_markup(_select_page_html(pages), parse_values, "values array<string>")


def html_element_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the text of each web page's title, first advert, first navigation link and body."""
    return extract_element_texts(
        read_table(spark, source, WEB_PAGES),
        title_text=["title"],
        ad_text=[".ad"],
        nav_link_text=["nav", "a"],
        body_text=["body"],
    )


def html_link_lists(spark: SparkSession, source: str) -> DataFrame:
    """List the raw `href` of every link on each web page, in document order."""
    return (
        extract_attribute_values(read_table(spark, source, WEB_PAGES), "a", "href")
        .withColumn("first_href", get("values", 0))
        .select("page_id", posexplode("values").alias("link_no", "href"), "first_href")
    )


def _select_page_html(pages: DataFrame) -> DataFrame:
    return on_all_cores(pages.select("page_id", "html"))
