"""Ranking variants: merged forms, alternative tier weights and year-end snapshots."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    ifnull,
    lag,
    lead,
    lit,
    posexplode,
    size,
    when,
)

from topcut.functions.scoring import (
    STANDARD_SCORING,
    TIERS,
    Scoring,
    compute_score_tenths,
    made_top_cut,
    score_from_tenths,
)
from topcut.ranking.greatness import count_scoring_results, with_species_rank
from topcut.results import (
    classify_results,
    dated_events,
    resolve_species_ids,
    join_matching_species,
)
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import RANKING_INPUTS, TEAM_KEY

DISPUTED_TIERS = TIERS[:4]
HIGHEST_WEIGHT = 5


def ranking_merged_forms(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Rank species with their forms merged before scoring, so longevity spans all forms.

    Each name resolves to a single species, and species are deduplicated within each team.
    """
    return rank_merged_forms(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def rank_merged_forms(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Return one row per scoring species, with its team count, form count, score and rank."""
    top_cut = appearances.filter(made_top_cut())
    forms = materialize(resolve_species_ids(top_cut, species))
    team_species = (
        top_cut.join(forms, "raw_name").select(*TEAM_KEY, "species_id").distinct()
    )
    longevity = count_distinct("era")
    totals = (
        classify_results(team_species, tournaments)
        .groupBy("species_id")
        .agg(
            count("*").alias("n_teams"),
            longevity.alias("longevity"),
            compute_score_tenths(F.sum(scoring.earnings()), longevity).alias("tenths"),
        )
        .join(
            forms.groupBy("species_id").agg(count("*").alias("n_forms")), "species_id"
        )
        .join(species, "species_id")
        .withColumn("greatness_metric", score_from_tenths(col("tenths")))
        .select(
            "species_id",
            "species_name",
            "n_teams",
            "n_forms",
            "longevity",
            "greatness_metric",
        )
    )
    return with_species_rank(totals, "greatness_metric")


def weight_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Measure how sensitive each species' rank is to the tier weights.

    Evaluates every non-increasing assignment of weights from 5 to 1 to the four highest tiers.
    Scores are linear in the weights, so results are pre-aggregated once per species and tier,
    and the 70 weightings need no additional scans.
    """
    return rank_under_all_weightings(*read_tables(spark, source, *RANKING_INPUTS))


def rank_under_all_weightings(
    tournaments: DataFrame, appearances: DataFrame, species: DataFrame
) -> DataFrame:
    """Return one row per ranked species, with its default, best, worst and mean rank."""
    tier_groups = [*DISPUTED_TIERS, "undisputed"]
    tier_group = when(col("tier").isin(*DISPUTED_TIERS), col("tier")).otherwise(
        "undisputed"
    )
    points = col("n") * STANDARD_SCORING.placement_points()
    longevity = size(collect_set("era"))
    subtotal_exprs = [
        compute_score_tenths(
            F.sum(when(tier_group == name, points).otherwise(0)), longevity
        ).alias(name)
        for name in tier_groups
    ]
    names = (
        count_scoring_results(tournaments, appearances)
        .groupBy("raw_name")
        .agg(*subtotal_exprs)
    )
    subtotals = (
        join_matching_species(names, species)
        .groupBy("species_id")
        .agg(*(F.sum(name).alias(name) for name in tier_groups))
    )

    descending_weights = range(HIGHEST_WEIGHT, 0, -1)
    weightings = list(
        combinations_with_replacement(descending_weights, len(DISPUTED_TIERS))
    )
    default_index = weightings.index(
        tuple(STANDARD_SCORING.weights.get(t, 1) for t in DISPUTED_TIERS)
    )
    weighted_terms = (
        col("weights")[i] * col(tier) for i, tier in enumerate(DISPUTED_TIERS)
    )
    scores = subtotals.select(
        "*",
        posexplode(lit([list(w) for w in weightings])).alias("weighting", "weights"),
    ).select(
        "species_id",
        "weighting",
        sum(weighted_terms, col("undisputed")).alias("tenths"),
    )
    rank = col("score_rank")
    return (
        with_species_rank(scores, "tenths", "weighting")
        .groupBy("species_id")
        .agg(
            F.max(when(col("weighting") == default_index, rank)).alias("default_rank"),
            F.min(rank).alias("best_rank"),
            F.max(rank).alias("worst_rank"),
            avg(rank).alias("mean_rank"),
            count_if(rank <= 10).alias("n_top10"),
        )
    )


def ranking_history(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Rebuild the all-time ranking as of the end of each year that had a tournament."""
    return rank_at_year_ends(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def rank_at_year_ends(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Return one row per `as_of_year` and species that had scored in a dated tournament by then.

    Results are aggregated once per name and year before computing running totals. Window size
    therefore depends on the number of years and eras, not the number of results.
    """
    year = F.year("played_on").alias("year")
    name_window = Window.partitionBy("raw_name").orderBy("year")
    cumulative_eras = array_distinct(flatten(collect_list("eras").over(name_window)))
    name_years = (
        classify_results(appearances.filter(made_top_cut()), tournaments, "played_on")
        .filter(col("played_on").isNotNull())
        .groupBy("raw_name", year)
        .agg(
            F.sum(scoring.earnings()).alias("earned"), collect_set("era").alias("eras")
        )
        .withColumn("longevity", size(cumulative_eras).cast("bigint"))
        .withColumn(
            "tenths",
            compute_score_tenths(F.sum("earned").over(name_window), col("longevity")),
        )
        .withColumn("gain", col("tenths") - lag("tenths", default=0).over(name_window))
    )

    species_window = Window.partitionBy("species_id").orderBy("year")
    as_of = col("as_of_year")
    all_years = dated_events(tournaments).select(collect_set(year)).scalar()
    standings = (
        join_matching_species(name_years, species)
        .groupBy("species_id", "year")
        .agg(F.sum("gain").alias("gain"), F.max("longevity").alias("longevity"))
        .select(
            "species_id",
            "year",
            lead("year").over(species_window).alias("next_year"),
            score_from_tenths(F.sum("gain").over(species_window)).alias(
                "greatness_metric"
            ),
            F.max("longevity").over(species_window).alias("longevity"),
        )
        .withColumn("all_years", all_years)
        .withColumn("as_of_year", explode("all_years"))
        .filter((as_of >= col("year")) & ifnull(as_of < col("next_year"), lit(True)))
        .select("as_of_year", "species_id", "greatness_metric", "longevity")
    )
    return with_species_rank(standings, "greatness_metric", "as_of_year")
