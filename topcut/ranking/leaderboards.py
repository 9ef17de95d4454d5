"""Leaderboards that apply the ranking's scoring rules to eras, types, players and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    posexplode,
    rank,
    when,
)

from topcut.functions.scoring import (
    STANDARD_SCORING,
    Scoring,
    compute_score_tenths,
    get_generation,
    made_top_cut,
    score_from_tenths,
)
from topcut.functions.text import null_if_empty
from topcut.operators.ordering import with_rank
from topcut.ranking.greatness import count_scoring_results
from topcut.results import classify_results, join_matching_species, distinct_teams
from topcut.sources.inputs import read_tables
from topcut.tables import APPEARANCES, RANKING_INPUTS, TEAM_KEY, TOURNAMENTS

MAX_LEADERBOARD_RANK = 10


def era_leaderboards(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Return the top ten species per era and tier; ties can produce more than ten rows."""
    return rank_by_era_and_tier(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def rank_by_era_and_tier(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Return the top species per era and tier, ranked by points before any longevity bonus."""
    counts = count_scoring_results(tournaments, appearances).filter(
        col("era").isNotNull()
    )
    n = col("n")
    rank_window = Window.partitionBy("era", "tier").orderBy(desc("total_points"))
    return (
        join_matching_species(counts, species)
        .groupBy("era", "tier", "species_id", "species_name")
        .agg(
            F.sum(n * scoring.earnings()).alias("total_points"),
            F.sum(n).alias("n_scoring"),
            F.sum(when(col("placement_type") == "winner", n).otherwise(0)).alias(
                "n_wins"
            ),
        )
        # Filtering on the rank lets Spark apply a per-task top-k limit before the shuffle.
        .withColumn("score_rank", rank().over(rank_window))
        .filter(col("score_rank") <= MAX_LEADERBOARD_RANK)
        .withColumn("score_rank", col("score_rank").cast("bigint"))
    )


def type_gen_era_cube(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Aggregate points by species type, generation and tournament era, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for type, 2 for generation, 1 for era.
    A plain cube would double-count dual-type species in totals across types, so each credit is
    exploded to one row per type plus an "any type" row, and only generation and era are cubed.
    """
    return cube_points(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def cube_points(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Return one row per cube cell. A credit is a (top-eight appearance, matched species) pair."""
    # Each type falls back to the other, so the type is null only when both are missing.
    type_1 = coalesce("type_1", "type_2")
    type_2 = coalesce("type_2", "type_1")
    types = array_distinct(array(type_1, type_2))
    types_with_rollup = concat(array(lit(None).cast("string")), types)
    credits = (
        join_matching_species(count_scoring_results(tournaments, appearances), species)
        .select(
            "species_id",
            get_generation(col("species_id")).alias("gen"),
            "era",
            "n",
            (col("n") * scoring.earnings()).alias("earned"),
            posexplode(types_with_rollup).alias("slot", "species_type"),
        )
        .withColumn("any_type", (col("slot") == 0).cast("int"))
    )
    type_cols = ["any_type", "species_type"]
    grouping_sets = [
        type_cols + dims for dims in (["gen", "era"], ["gen"], ["era"], [])
    ]
    rolled_up = 4 * col("any_type") + 2 * grouping("gen") + grouping("era")
    return (
        credits.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            rolled_up.alias("rolled_up"),
            F.sum("n").alias("n_credits"),
            F.sum("earned").alias("total_points"),
            count_distinct("species_id").alias("n_species"),
        )
        .select(
            "rolled_up",
            "species_type",
            "gen",
            "era",
            "n_credits",
            "total_points",
            "n_species",
        )
    )


def player_ranking(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Rank all players using the species scoring rules, counting each top-eight team once."""
    return rank_players(*read_tables(spark, source, TOURNAMENTS, APPEARANCES), scoring)


def rank_players(
    tournaments: DataFrame, appearances: DataFrame, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Return one row per player name with a top-eight team. Tied scores share a rank."""
    longevity = count_distinct("era")
    score_tenths = compute_score_tenths(F.sum(scoring.earnings()), longevity)
    players = (
        classify_results(
            distinct_teams(appearances.filter(made_top_cut())), tournaments
        )
        .groupBy("player_name")
        .agg(
            count("*").alias("n_top8"),
            count_if(col("placement") == 1).alias("n_titles"),
            longevity.alias("longevity"),
            score_from_tenths(score_tenths).alias("greatness_metric"),
        )
    )
    return with_rank(players, "greatness_metric", "player_name")


def country_medal_table(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Compare countries by entries, finals, points and titles won at home.

    A team with conflicting country values is assigned to the first one in code-point order.
    """
    return rank_countries(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES), scoring
    )


def rank_countries(
    tournaments: DataFrame, appearances: DataFrame, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Return one row per country, ranked by points. Teams without a country are excluded."""
    team_countries = (
        appearances.filter(null_if_empty(col("player_country")).isNotNull())
        .groupBy(*TEAM_KEY)
        .agg(F.min("player_country").alias("country"))
    )
    placement_type = col("placement_type")
    is_home_event = col("event_country") == col("country")
    countries = (
        classify_results(team_countries, tournaments, "event_country")
        .groupBy("country")
        .agg(
            count("*").alias("n_teams"),
            count_distinct("player_name").alias("n_players"),
            count_if(placement_type == "winner").alias("n_first"),
            count_if(placement_type == "runner-up").alias("n_second"),
            count_if(placement_type == "top8").alias("n_other_top8"),
            F.sum(scoring.earnings()).alias("total_points"),
            count_if((placement_type == "winner") & is_home_event).alias(
                "n_home_titles"
            ),
        )
    )
    return with_rank(countries, "total_points", "country")
