"""Streaming jobs that process scraped tournament details and standings.

Rows can be duplicated or arrive arbitrarily late and must still be counted, so none of these
streams has a watermark. Duplicates are detected by looking up a batch's distinct keys in a stored
table, reading only the buckets the batch touches. Spark's streaming deduplication would instead
keep every key in state indefinitely and shuffle all duplicates of a row to one task.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    row_number,
    unix_seconds,
)

from topcut.functions.text import clean_team_members
from topcut.ingest.cleaning import clean_tournaments, latest_details, usable_teams
from topcut.ingest.rejects import REJECTS
from topcut.operators.joins import filter_by_keys, min_max_literals
from topcut.operators.keys import exclude_existing_keys
from topcut.session import run_concurrently
from topcut.sources.inputs import read_table, stream_table
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from topcut.tables import (
    APPEARANCES,
    EVENT_BUCKET,
    RULESET_ERAS,
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    TOURNAMENTS,
    Table,
    day_bucket,
)

LIVE_TOURNAMENTS = TOURNAMENTS.variant("live_tournaments", scraped_at="timestamp")
LIVE_TOURNAMENT_REJECTS = replace(
    REJECTS, name="live_rejected_tournaments", bucket=EVENT_BUCKET
)
LIVE_STANDINGS_REJECTS = LIVE_TOURNAMENT_REJECTS.variant("live_rejected_standings")

NEW_APPEARANCES = replace(
    APPEARANCES,
    name="new_appearances",
    columns={name: APPEARANCES.columns[name] for name in APPEARANCES.key},
)

# Deduplication keys. The timestamp comes first because each batch covers only a narrow
# time range.
STANDINGS_ROW_KEY = ("scraped_at", "event_id", "row_no")
DETAILS_ROW_KEY = ("details_at", "event_id")

SEEN_DETAILS = Table(
    "seen_details",
    {
        "event_id": "bigint",
        "details_at": "timestamp",
        "title": "string",
        "ruleset": "string",
    },
    key=DETAILS_ROW_KEY,
    order=DETAILS_ROW_KEY,
    bucket=day_bucket("details_at"),
)
DETAILED_STANDINGS = Table(
    "detailed_standings",
    {
        "event_id": "bigint",
        "scraped_at": "timestamp",
        "row_no": "int",
        "details_at": "timestamp",
        "placement": "string",
        "player": "string",
        "title": "string",
        "ruleset": "string",
    },
    order=STANDINGS_ROW_KEY,
    bucket=day_bucket("scraped_at"),
)
DETAILS_VALID_FOR = timedelta(hours=1)

COUNTED_STANDINGS = Table(
    "counted_standings",
    {name: SCRAPED_STANDINGS.columns[name] for name in STANDINGS_ROW_KEY},
    order=STANDINGS_ROW_KEY,
    bucket=day_bucket("scraped_at"),
)
WINDOW_USAGE = Table(
    "window_usage",
    {"window_start": "timestamp", "raw_name": "string", "n_teams": "bigint"},
    key=("window_start", "raw_name"),
    order=("window_start", "raw_name"),
    bucket=day_bucket("window_start"),
)
USAGE_WINDOW = "24 hours"
USAGE_SLIDE = "6 hours"
MAX_USAGE_RANK = 20


def stream_upsert_tournaments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streamed tournament details, keeping the latest record for each tournament.

    Streaming state retains each tournament's latest record even if it was dropped or rejected,
    so an older, late-arriving record cannot reinsert the tournament.
    """
    warehouse = Warehouse(spark, target)
    ruleset_eras = read_table(spark, source, RULESET_ERAS)

    def stage_batch(details: DataFrame) -> list[StagedTable]:
        valid_rows, rejects = clean_tournaments(details, ruleset_eras)
        changes = {LIVE_TOURNAMENTS: valid_rows, LIVE_TOURNAMENT_REJECTS: rejects}
        return warehouse.draft_merges(changes, details.select("event_id"))

    latest = latest_details(
        stream_table(spark, source, SCRAPED_TOURNAMENTS, pace.files_per_batch)
    )
    run_stream(
        "upsert_tournaments", latest, warehouse, stage_batch, pace, output_mode="update"
    )
    return warehouse.read(LIVE_TOURNAMENTS)


def stream_new_appearances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each appearance exactly once, regardless of duplicate or late scrapes.

    Invalid rows are deduplicated and quarantined.
    """
    warehouse = Warehouse(spark, target)

    def stage_new_rows(table: Table, df: DataFrame, key: Sequence[str]) -> StagedTable:
        df = materialize(table.conform(df).distinct())
        return warehouse.draft_append(
            table, exclude_existing_keys(df, warehouse.read(table, near=df), key)
        )

    def stage_batch(standings: DataFrame) -> list[StagedTable]:
        teams, rejects = usable_teams(standings)
        members = teams.withColumn("raw_name", explode("members"))
        append_tasks = [
            partial(stage_new_rows, NEW_APPEARANCES, members, NEW_APPEARANCES.key),
            partial(
                stage_new_rows, LIVE_STANDINGS_REJECTS, rejects, ("event_id", "record")
            ),
        ]
        return run_concurrently(spark, append_tasks)

    standings_stream = stream_table(
        spark, source, SCRAPED_STANDINGS, pace.files_per_batch
    )
    run_stream("new_appearances", standings_stream, warehouse, stage_batch, pace)
    return warehouse.read(NEW_APPEARANCES)


def stream_standings_join(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Left join each standings row to its tournament's details scraped up to an hour earlier.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, rows
    are written immediately, with null details if unmatched, and rejoined when their details arrive.
    """
    warehouse = Warehouse(spark, target)
    standings_cols = [*STANDINGS_ROW_KEY, "placement", "player"]

    def stage_batch(batch: DataFrame) -> list[StagedTable]:
        is_details = col("details_at").isNotNull()
        existing_rows = warehouse.read(DETAILED_STANDINGS).select(standings_cols)
        new_rows = exclude_existing_keys(
            batch.filter(~is_details).select(standings_cols),
            existing_rows,
            STANDINGS_ROW_KEY,
        )
        batch_details = SEEN_DETAILS.conform(batch.filter(is_details))
        existing_details = warehouse.read(SEEN_DETAILS, near=batch_details)
        new_details = materialize(
            exclude_existing_keys(batch_details, existing_details, DETAILS_ROW_KEY)
        )
        staged_details = warehouse.draft_append(SEEN_DETAILS, new_details)

        earliest, latest = min_max_literals(new_details, "details_at")
        candidates = existing_rows.filter(
            col("scraped_at").between(earliest, latest + DETAILS_VALID_FOR)
        )
        stale_rows = materialize(
            _join_details(candidates, new_details, "left_semi").distinct()
        )

        rows_to_join = new_rows.unionByName(stale_rows)
        earliest, latest = min_max_literals(rows_to_join, "scraped_at")
        in_time_range = col("details_at").between(earliest - DETAILS_VALID_FOR, latest)
        joined = _join_details(
            rows_to_join,
            warehouse.read_draft(staged_details).filter(in_time_range),
            "left",
        )
        stale_keys = stale_rows.select(*STANDINGS_ROW_KEY)
        return [
            staged_details,
            warehouse.draft_merge(DETAILED_STANDINGS, joined, stale_keys),
        ]

    standings = stream_table(spark, source, SCRAPED_STANDINGS, pace.files_per_batch)
    details = stream_table(spark, source, SCRAPED_TOURNAMENTS, pace.files_per_batch)
    details = SEEN_DETAILS.conform(
        details.withColumnRenamed("scraped_at", "details_at")
    )
    combined = standings.select(standings_cols).unionByName(
        details, allowMissingColumns=True
    )
    run_stream(
        "standings_join",
        combined,
        warehouse,
        stage_batch,
        pace,
        condense=_deduplicate_batch,
    )
    return warehouse.read(DETAILED_STANDINGS)


def _join_details(standings: DataFrame, details: DataFrame, how: str) -> DataFrame:
    """Join standings to details by tournament and time range.

    Details are exploded into the two hourly bins they can match. Including the bin in the join
    key avoids comparing every pair of records for a frequently scraped tournament.
    """

    def hour_bin(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / DETAILS_VALID_FOR.total_seconds())

    candidate_bins = explode(array(hour_bin("details_at"), hour_bin("details_at") + 1))
    binned_details = details.withColumn("hour", candidate_bins).withColumnRenamed(
        "event_id", "details_of"
    )
    details_at = col("details_at")
    join_conditions = [
        col("event_id") == col("details_of"),
        hour_bin("scraped_at") == col("hour"),
        col("scraped_at").between(details_at, details_at + DETAILS_VALID_FOR),
    ]
    return standings.join(binned_details, join_conditions, how).drop(
        "details_of", "hour"
    )


def stream_usage_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return the 20 most used team members in each sliding 24-hour window of scrape time.

    Counts are stored for all members because a late row can move any of them into the top 20.
    """
    warehouse = Warehouse(spark, target)

    def stage_batch(batch: DataFrame) -> list[StagedTable]:
        new_rows = exclude_existing_keys(
            batch, warehouse.read(COUNTED_STANDINGS, near=batch), STANDINGS_ROW_KEY
        )
        count_deltas = materialize(_count_by_window(new_rows))
        windows = count_deltas.select("window_start").distinct()
        counts = (
            filter_by_keys(warehouse.read(WINDOW_USAGE, near=windows), windows)
            .unionByName(count_deltas)
            .groupBy(*WINDOW_USAGE.key)
            .agg(F.sum("n_teams").alias("n_teams"))
        )
        staging_tasks = [
            partial(warehouse.draft_append, COUNTED_STANDINGS, new_rows),
            partial(warehouse.draft_merge, WINDOW_USAGE, counts, windows),
        ]
        return run_concurrently(spark, staging_tasks)

    standings = stream_table(spark, source, SCRAPED_STANDINGS, pace.files_per_batch)
    teams = standings.select(
        *STANDINGS_ROW_KEY, clean_team_members(col("team")).alias("members")
    )
    run_stream(
        "usage_windows",
        teams,
        warehouse,
        stage_batch,
        pace,
        condense=_deduplicate_batch,
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("n_teams"), "raw_name"
    )
    return (
        warehouse.read(WINDOW_USAGE)
        .withColumn("usage_rank", row_number().over(rank_window))
        .filter(col("usage_rank") <= MAX_USAGE_RANK)
    )


def _count_by_window(teams: DataFrame) -> DataFrame:
    window = F.window("scraped_at", USAGE_WINDOW, USAGE_SLIDE)
    return (
        teams.withColumn("raw_name", explode("members"))
        .groupBy(window["start"].alias("window_start"), "raw_name")
        .agg(count("*").alias("n_teams"))
    )


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    return batch.distinct()
