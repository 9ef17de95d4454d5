"""The all-time species ranking.

Each top-eight appearance earns its tier weight times its placement points. A raw name's score is
its total points plus 10% for each era in which it scored, and a species' score is the sum over
its matching raw names. The top-eight rows are scanned once and aggregated to counts right after
the join with tournaments; names are matched to the catalog only after this aggregation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    rank,
    row_number,
    size,
    when,
)

from topcut.functions.scoring import (
    DOCUMENTED_SCORING,
    STANDARD_SCORING,
    WIN_COLUMNS,
    Scoring,
    compute_score_tenths,
    get_generation,
    made_top_cut,
    score_from_tenths,
)
from topcut.results import classify_results, join_matching_species
from topcut.sources.inputs import read_tables
from topcut.sources.warehouse import Warehouse
from topcut.tables import RANKING, RANKING_INPUTS, SPECIES

# Grouping key: the only attributes of an appearance that affect scoring.
RESULT_CLASS = ("raw_name", "era", "tier", "placement_type")


def count_results(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Count appearances per result class as column `n`."""
    return (
        classify_results(appearances, tournaments)
        .groupBy(*RESULT_CLASS)
        .agg(count("*").alias("n"))
    )


def count_scoring_results(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Apply `count_results` to top-eight appearances, the only ones that affect the ranking."""
    return count_results(tournaments, appearances.filter(made_top_cut()))


def sum_counts(*counts: DataFrame) -> DataFrame:
    """Sum counts per result class across DataFrames, dropping classes that total zero."""
    total = (
        reduce(DataFrame.unionByName, counts)
        .groupBy(*RESULT_CLASS)
        .agg(F.sum("n").alias("n"))
    )
    return total.filter(col("n") != 0)


def score_names(
    scoring_counts: DataFrame, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Compute `n_scoring`, `longevity`, the score in `tenths` and the win columns per raw name."""
    n = col("n")
    is_winner = col("placement_type") == "winner"
    longevity = size(collect_set("era")).cast("bigint")
    return scoring_counts.groupBy("raw_name").agg(
        F.sum(n).alias("n_scoring"),
        longevity.alias("longevity"),
        compute_score_tenths(F.sum(n * scoring.earnings()), longevity).alias("tenths"),
        *(
            F.sum(when(is_winner & col("tier").isin(*tiers), n).otherwise(0)).alias(
                column
            )
            for column, tiers in scoring.win_columns().items()
        ),
    )


def rank_from_counts(
    scoring_counts: DataFrame, species: DataFrame, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Build the ranking from counts. A name that matches two species credits both in full."""
    totals = (
        join_matching_species(score_names(scoring_counts, scoring), species)
        .groupBy(*SPECIES.columns)
        .agg(
            score_from_tenths(F.sum("tenths")).alias("greatness_metric"),
            F.max("longevity").alias("longevity"),
            *(F.sum(column).alias(column) for column in WIN_COLUMNS),
        )
    )
    return RANKING.conform(totals.withColumn("gen", get_generation(col("species_id"))))


def rank_species(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Build the unsorted ranking, with one row per species that has a top-eight appearance."""
    return rank_from_counts(
        count_scoring_results(tournaments, appearances), species, scoring
    )


def with_species_rank(
    df: DataFrame, score_column: str, *partition_by: str
) -> DataFrame:
    """Add `score_rank`. Expects one row per species per partition, so catalog size bounds each."""
    window = Window.partitionBy(*partition_by).orderBy(desc(score_column))
    return df.withColumn("score_rank", rank().over(window).cast("bigint"))


def _with_species_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    position = row_number().over(Window.orderBy(*order_by))
    return df.withColumn("sort_position", position.cast("bigint"))


def greatness_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Rank all species by tier, placement and longevity, and overwrite the ranking table."""
    ranking = rank_species(*read_tables(spark, source, *RANKING_INPUTS), scoring)
    return (
        Warehouse(spark, target).replace(RANKING, ranking).orderBy(RANKING.sort_order)
    )


def ranking_documented_rules(
    spark: SparkSession, source: str, scoring: Scoring = DOCUMENTED_SCORING
) -> DataFrame:
    """Rank species and add `sort_position`, scoring by the documented rules by default.

    The documented rules weight the tiers 5, 4, 3, 2, 1 and report each title under its own tier.
    """
    ranking = rank_species(*read_tables(spark, source, *RANKING_INPUTS), scoring)
    return _with_species_position(ranking, *RANKING.sort_order)


def species_titles(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Count each species' appearances on winning teams by tier, ranked by world titles."""
    tournaments, appearances, species = read_tables(spark, source, *RANKING_INPUTS)
    winners = appearances.filter(col("placement") == 1)
    titles = rank_species(tournaments, winners, species, scoring).select(
        "species_id", "species_name", *WIN_COLUMNS
    )
    return _with_species_position(titles, desc("times_won_world"), "species_id")
