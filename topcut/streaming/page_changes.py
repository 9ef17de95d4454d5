"""Streaming detection of content changes and fetch failures for crawled URLs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from topcut.ingest.pages import FETCH_ORDER
from topcut.operators.joins import skew_aware_join, filter_by_keys, min_max_literals
from topcut.operators.keys import first_per_key
from topcut.operators.ordering import range_partition, with_previous
from topcut.session import run_concurrently
from topcut.sources.inputs import stream_table
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from topcut.tables import SITE_PAGES, Table, day_bucket

# One row per successful fetch, with its content digest and the previous digest for the same URL.
PAGE_HISTORY = Table(
    "page_history",
    {
        "url": "string",
        "fetched_at": "timestamp",
        "page_id": "bigint",
        "digest": "binary",
        "previous_digest": "binary",
    },
    order=FETCH_ORDER,
    bucket=day_bucket("fetched_at"),
)

STATUS = {
    "url": "string",
    "n_fetches": "bigint",
    "n_failed": "bigint",
    "n_changes": "bigint",
    "last_changed_at": "timestamp",
    "is_failing": "boolean",
}
PAGE_STATUS = Table(
    "page_status",
    STATUS
    | {
        "last_fetch": "struct<fetched_at:timestamp,page_id:bigint>",
        "last_digest": "binary",
    },
    key=("url",),
    order=("url",),
    # Hash the prefix to co-locate URLs that differ only in their suffix, such as consecutive IDs.
    bucket="pmod(xxhash64(left(url, length(url) - 4)), 256)",
)


def stream_page_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track how often each URL's content has changed and whether its fetches are failing.

    A late-arriving fetch can fall between any two earlier ones, so the full history is retained.
    It is stored as a table of digests because a hot URL would outgrow streaming state. Each batch
    reprocesses only the history from its earliest fetch onward.
    """
    warehouse = Warehouse(spark, target)

    def stage_batch(fetches: DataFrame) -> list[StagedTable]:
        urls = materialize(fetches.select("url").distinct())
        status = filter_by_keys(warehouse.read(PAGE_STATUS, near=urls), urls)
        earliest, _ = min_max_literals(fetches, "fetched_at")
        recent_history = warehouse.read(PAGE_HISTORY).filter(
            col("fetched_at") >= earliest
        )
        affected_history = recent_history.join(urls, "url", "left_semi")
        updated_history = materialize(
            _relink_history(affected_history, fetches, status)
        )
        updated_status = _update_status(
            status, fetches, affected_history, updated_history
        )
        merges = [
            partial(
                warehouse.draft_merge,
                PAGE_HISTORY,
                updated_history,
                affected_history.select(*FETCH_ORDER),
            ),
            partial(warehouse.draft_merge, PAGE_STATUS, updated_status, urls),
        ]
        return run_concurrently(spark, merges)

    pages = stream_table(spark, source, SITE_PAGES, pace.files_per_batch)
    digests = pages.withColumn("digest", unhex(sha2("html", 256))).drop("html")
    run_stream("page_changes", digests, warehouse, stage_batch, pace)
    return warehouse.read(PAGE_STATUS).select(*STATUS)


def _relink_history(
    affected_history: DataFrame, fetches: DataFrame, status: DataFrame
) -> DataFrame:
    """Add successful fetches to the affected history and recompute `previous_digest`."""
    # Seed each URL's previous digest from its first affected row, or its status if it has none.
    first_affected = first_per_key(affected_history, ["url"], *FETCH_ORDER)
    baseline_digests = first_affected.select(
        "url", col("previous_digest").alias("shown")
    ).union(
        status.join(first_affected, "url", "left_anti").select("url", "last_digest")
    )
    pages = affected_history.drop("previous_digest").unionByName(
        fetches.filter(isnotnull("digest"))
    )
    lagged = with_previous(
        range_partition(pages, "url", *FETCH_ORDER), ["url"], "digest"
    )
    lagged = skew_aware_join(lagged, baseline_digests, "url", "left")
    previous_digest = coalesce("previous.digest", "shown")
    return PAGE_HISTORY.conform(lagged.withColumn("previous_digest", previous_digest))


def _update_status(
    status: DataFrame,
    fetches: DataFrame,
    affected_history: DataFrame,
    updated_history: DataFrame,
) -> DataFrame:
    """Add new fetches to each URL's status and recount the changes in the affected history."""
    is_failed = isnull("digest")
    fetch_order = struct(*FETCH_ORDER)
    is_changed = col("digest") != col("previous_digest")
    dfs = [
        status,
        fetches.select(
            "url",
            lit(1).alias("n_fetches"),
            is_failed.cast("int").alias("n_failed"),
            is_failed.alias("is_failing"),
            fetch_order.alias("last_fetch"),
        ),
        affected_history.filter(is_changed).select("url", lit(-1).alias("n_changes")),
        updated_history,
    ]
    last_changed_at = F.max(when(is_changed, col("fetched_at")))
    last_digest = max_by("digest", when(isnotnull("digest"), fetch_order))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("url")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.sum("n_failed").alias("n_failed"),
            (zeroifnull(F.sum("n_changes")) + count_if(is_changed)).alias("n_changes"),
            coalesce(last_changed_at, F.max("last_changed_at")).alias(
                "last_changed_at"
            ),
            max_by("is_failing", "last_fetch").alias("is_failing"),
            F.max("last_fetch").alias("last_fetch"),
            coalesce(last_digest, F.max("last_digest")).alias("last_digest"),
        )
    )
