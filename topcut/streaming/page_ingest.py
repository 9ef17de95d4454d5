"""Streaming page ingestion. Results are independent of arrival order and batch boundaries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from topcut.functions.urls import EVENTS_URL
from topcut.ingest import extraction
from topcut.ingest.cleaning import clean_appearances
from topcut.ingest.pages import FETCH_ORDER, get_latest_pages
from topcut.ingest.rejects import REJECTS
from topcut.sources.inputs import stream_table
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from topcut.tables import APPEARANCES, EVENT_BUCKET, SITE_PAGES, Table

LIVE_APPEARANCES = APPEARANCES.variant("live_appearances", page_id="bigint")
LIVE_PAGE_REJECTS = replace(REJECTS, name="live_rejected_pages", bucket=EVENT_BUCKET)

# The latest page applied for each tournament, recorded even if it produced no results.
APPLIED_PAGES = Table(
    "applied_pages",
    {"event_id": "bigint", "fetched_at": "timestamp", "page_id": "bigint"},
    key=("event_id",),
    order=("event_id",),
    bucket=EVENT_BUCKET,
)


def stream_page_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    events_url: str = EVENTS_URL,
) -> DataFrame:
    """Parse incoming tournament pages and merge their results into the live appearances table.

    A newer page replaces all results and rejects from an older one, even if it has none itself.
    Failed fetches and late-arriving older pages are ignored.
    """
    warehouse = Warehouse(spark, target)

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return extraction.parse_site_pages(
            get_latest_pages(batch_df, "event", events_url=events_url)
        )

    def stage_batch(parsed: DataFrame) -> list[StagedTable]:
        fetch_order = struct(*FETCH_ORDER)
        incoming_pages = parsed.filter(col("row_no") == extraction.WHOLE_PAGE)
        applied_pages = warehouse.read(APPLIED_PAGES, near=incoming_pages)
        newer_pages = materialize(
            incoming_pages.join(
                applied_pages.select("event_id", fetch_order.alias("applied")),
                "event_id",
                "left",
            )
            .filter(col("applied").isNull() | (fetch_order > col("applied")))
            .select(*APPLIED_PAGES.columns)
        )
        event_ids = newer_pages.select("event_id")
        parsed = parsed.join(event_ids, "event_id", "left_semi")
        source_pages = newer_pages.select("event_id", "page_id")
        appearances, rejects = clean_appearances(
            extraction.standings(parsed), source_pages
        )
        changes = {
            LIVE_APPEARANCES: appearances,
            LIVE_PAGE_REJECTS: rejects.unionByName(extraction.unreadable(parsed)),
            APPLIED_PAGES: newer_pages,
        }
        return warehouse.draft_merges(changes, event_ids)

    pages = stream_table(spark, source, SITE_PAGES, pace.files_per_batch)
    run_stream("page_ingest", pages, warehouse, stage_batch, pace, condense=parse_batch)
    return warehouse.read(LIVE_APPEARANCES)
