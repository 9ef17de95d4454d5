"""Find lineups shared by multiple players and cluster similar lineups into families."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from topcut.operators.graph import connected_components
from topcut.operators.joins import skew_aware_join
from topcut.results import (
    TEAM_SIZE,
    dated_events,
    events_with_era,
    build_lineups,
    with_encoded_forms,
)
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS


def popular_lineups(spark: SparkSession, source: str) -> DataFrame:
    """Find lineups used by multiple players, with their results and who played them first."""
    return find_shared_lineups(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def find_shared_lineups(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per lineup used by more than one player.

    `first_date` and `first_player` are null if none of the lineup's tournaments has a date.
    """
    played_on = col("played_on")
    dated_entry = when(
        played_on.isNotNull(), struct(played_on, "placement", "player_name")
    )
    return (
        build_lineups(appearances)
        .join(dated_events(tournaments), "event_id", "left")
        .groupBy("members")
        .agg(
            count("*").alias("n_teams"),
            count_distinct("player_name").alias("n_players"),
            count_if(col("placement") == 1).alias("n_titles"),
            F.min("placement").alias("best_placement"),
            F.min(dated_entry).alias("debut"),
        )
        .filter(col("n_players") > 1)
        .select(
            array_join("members", "|").alias("lineup"),
            "n_teams",
            "n_players",
            "n_titles",
            "best_placement",
            col("debut.played_on").alias("first_date"),
            col("debut.player_name").alias("first_player"),
        )
    )


def lineup_families(spark: SparkSession, source: str) -> DataFrame:
    """Group each era's six-member teams into families linked by swapping one member at a time."""
    return cluster_lineup_families(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES)
    )


def cluster_lineup_families(
    tournaments: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return one row per six-member team in a known era, with its family's first team and size.

    Each distinct lineup in an era is a node. Lineups that share five members are linked to one
    representative rather than pairwise, which gives the same connected components with at most six
    edges per lineup. A family is identified by its first team in `TEAM_KEY` order.
    """
    full_teams = materialize(
        build_lineups(with_encoded_forms(appearances))
        .filter(size("members") == TEAM_SIZE)
        .join(events_with_era(tournaments), "event_id")
    )
    nodes = full_teams.select("era", "members").distinct()
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    subsets = nodes.withColumn("swapped", explode("members")).select(
        "era",
        array_remove("members", col("swapped")).alias("five"),
        col("node").alias("a"),
    )
    # Window partitions are bounded: a five-member subset appears in at most one lineup per form,
    # regardless of how often it is played.
    edges = subsets.select(
        "a", F.min("a").over(Window.partitionBy("era", "five")).alias("b")
    )

    components = materialize(connected_components(edges))
    labelled_lineups = materialize(
        nodes.join(components, "node", "left").select(
            "era", "members", coalesce("component", "node").alias("family")
        )
    )
    teams = materialize(
        full_teams.join(labelled_lineups, ["era", "members"]).drop("members")
    )
    families = teams.groupBy("family").agg(
        F.min(struct(*TEAM_KEY)).alias("first_team"), count("*").alias("n_teams")
    )
    lineup_counts = labelled_lineups.groupBy("family").agg(
        count("*").alias("n_lineups")
    )
    # Most families have a single team, so exclude them from the join and fill in defaults after.
    families = materialize(
        families.filter(col("n_teams") > 1).join(lineup_counts, "family")
    )
    teams = teams.join(families, "family", "left").fillna(1, ["n_teams", "n_lineups"])
    return teams.withColumn(
        "first_team", coalesce("first_team", struct(*TEAM_KEY))
    ).select(
        *TEAM_KEY,
        "era",
        col("first_team.event_id").alias("family_event_id"),
        col("first_team.placement").alias("family_placement"),
        col("first_team.player_name").alias("family_player"),
        "n_teams",
        "n_lineups",
    )
