"""Change history of tournament details and standings across scraped snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    posexplode,
    sort_array,
    struct,
    when,
)

from topcut.functions.text import clean_team_members
from topcut.operators.ordering import range_partition, with_previous, with_sum_before
from topcut.sources.inputs import read_table
from topcut.sources.warehouse import Warehouse
from topcut.tables import (
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    TOURNAMENT_DETAILS,
    Table,
)

TOURNAMENT_VERSIONS = Table(
    "tournament_versions",
    {
        "event_id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "n_readings": "bigint",
    }
    | TOURNAMENT_DETAILS,
    key=("event_id", "version_no"),
)


def tournament_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each tournament's scraped details, with validity periods.

    Snapshots are ordered by scrape time, not arrival time, and compared on raw values. Reverting
    to earlier values creates a new version.
    """
    versions = build_version_history(read_table(spark, source, SCRAPED_TOURNAMENTS))
    return Warehouse(spark, target).replace(TOURNAMENT_VERSIONS, versions)


def build_version_history(scraped_tournaments: DataFrame) -> DataFrame:
    """Return one row per run of identical snapshots. `valid_to` is null for the current version."""
    snapshots = range_partition(
        scraped_tournaments.distinct(), "event_id", "scraped_at"
    )
    snapshots = with_previous(snapshots, ["event_id"], *TOURNAMENT_DETAILS)
    has_changed = ~col("previous").eqNullSafe(struct(*TOURNAMENT_DETAILS))
    snapshots = with_sum_before(
        snapshots, ["event_id"], has_changed.cast("int"), "n_earlier"
    )

    # A snapshot that starts a new version also closes the previous one.
    prev_version_no = col("n_earlier")
    scraped_at = col("scraped_at")
    active = struct(
        (prev_version_no + has_changed.cast("int")).alias("version_no"),
        *TOURNAMENT_DETAILS
    )
    closed = when(
        has_changed & (prev_version_no > 0),
        struct(prev_version_no.alias("version_no"), "previous.*"),
    )
    is_active = col("role") == 0
    versions = (
        snapshots.select(
            "event_id",
            scraped_at,
            posexplode(array(active, closed)).alias("role", "version"),
        )
        .filter(col("version").isNotNull())
        .groupBy("event_id", "version")
        .agg(
            F.min(scraped_at).alias("valid_from"),
            F.max(when(~is_active, scraped_at)).alias("valid_to"),
            count_if(is_active).alias("n_readings"),
        )
    )
    return TOURNAMENT_VERSIONS.conform(versions.select("*", "version.*"))


def standings_corrections(spark: SparkSession, source: str) -> DataFrame:
    """List the standings rows that were added or removed between consecutive snapshots.

    Rows are compared as unparsed text. Row order, duplicate rows and member order within a team
    are ignored.
    """
    return diff_standings_snapshots(read_table(spark, source, SCRAPED_STANDINGS))


def diff_standings_snapshots(standings: DataFrame) -> DataFrame:
    """Return rows found in only one of two consecutive snapshots, with both timestamps."""
    snapshot_key = ["event_id", "scraped_at"]
    snapshots = range_partition(
        standings.select(snapshot_key).distinct(), *snapshot_key
    )
    # A snapshot appears in up to two comparisons: as the earlier side (0) and the later side (1).
    comparisons = (
        with_previous(snapshots, ["event_id"], "scraped_at")
        .select(*snapshot_key, col("previous.scraped_at").alias("previous_at"))
        .filter(col("previous_at").isNotNull())
        .select(
            "*", posexplode(array("previous_at", "scraped_at")).alias("side", "read_at")
        )
    )
    value_cols = ["placement", "player", "country", "team"]
    change_kind = when(F.min("side") == 1, "added").when(F.max("side") == 0, "removed")
    return (
        standings.withColumn(
            "team", array_join(sort_array(clean_team_members(col("team"))), "|")
        )
        .withColumnRenamed("scraped_at", "read_at")
        .join(comparisons, ["event_id", "read_at"])
        .groupBy(*snapshot_key, "previous_at", *value_cols)
        .agg(change_kind.alias("change_kind"))
        .filter(col("change_kind").isNotNull())
        .select(*snapshot_key, "previous_at", "change_kind", *value_cols)
    )
