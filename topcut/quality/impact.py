"""Impact of data quality issues on the ranking."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, zeroifnull

from topcut.functions.scoring import STANDARD_SCORING, Scoring
from topcut.models.eras import predict_eras
from topcut.operators.keys import first_per_key
from topcut.quality.teams import suggest_species
from topcut.quality.tournaments import find_copies
from topcut.ranking.greatness import (
    count_scoring_results,
    rank_from_counts,
    rank_species,
)
from topcut.ranking.incremental import compare_rankings
from topcut.results import join_matching_species
from topcut.session import run_concurrently
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import RANKING_INPUTS


def points_audit(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Reconcile points earned with points credited to species, per era and tier.

    Names that match no species lose their points, and names that match several are credited more
    than once: `credited = earned - lost + repeated`. Longevity bonuses are excluded.
    """
    return audit_points(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def audit_points(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Aggregate points by era and tier; both are null for results without a tournament."""
    counts = materialize(count_scoring_results(tournaments, appearances))
    matches = join_matching_species(counts.select("raw_name").distinct(), species)
    n_matches = zeroifnull("count")

    def sum_points(multiplier: Column) -> Column:
        return F.sum(col("n") * scoring.earnings() * multiplier)

    return (
        counts.join(matches.groupBy("raw_name").count(), "raw_name", "left")
        .groupBy("era", "tier")
        .agg(
            sum_points(lit(1)).alias("earned"),
            sum_points((n_matches == 0).cast("int")).alias("lost"),
            sum_points(greatest(n_matches - 1, lit(0))).alias("repeated"),
            sum_points(n_matches).alias("credited"),
        )
    )


def ranking_after_repairs(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Preview how the ranking would change if the issues found by the other reports were fixed.

    Tournaments are deduplicated, misspelled names are replaced with their suggested species, and
    missing eras are imputed from each tournament's teams. No stored table is modified.
    """
    return compare_with_repaired(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def compare_with_repaired(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Compare the rankings computed from the current ("old") and repaired ("new") tables."""
    tasks = [
        partial(find_copies, appearances),
        partial(suggest_species, appearances, species),
        partial(predict_eras, tournaments, appearances),
    ]
    duplicates, suggestions, predicted_eras = run_concurrently(
        appearances.sparkSession, tasks
    )

    redundant_ids = _find_redundant_duplicates(duplicates, tournaments)
    deduplicated = appearances.join(materialize(redundant_ids), "event_id", "left_anti")
    imputed = predicted_eras.join(tournaments, "event_id", "left")
    imputed = materialize(imputed.withColumn("era", coalesce("era", "predicted_era")))
    corrected_counts = (
        count_scoring_results(imputed, deduplicated)
        .join(suggestions.select("raw_name", "species_name"), "raw_name", "left")
        .withColumn("raw_name", coalesce("species_name", "raw_name"))
    )
    current_ranking = rank_species(tournaments, appearances, species, scoring)
    return compare_rankings(
        current_ranking, rank_from_counts(corrected_counts, species, scoring)
    )


def _find_redundant_duplicates(
    duplicates: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return the ids to drop. Prefer to keep one with a tournament row, then era, then lowest id."""
    details = tournaments.select("event_id", "era", lit(True).alias("is_stored"))
    duplicates = materialize(duplicates.join(details, "event_id", "left"))
    priority_order = (isnull("is_stored"), isnull("era"), "event_id")
    canonical = first_per_key(duplicates, ["kept_event_id"], *priority_order)
    return duplicates.join(canonical, "event_id", "left_anti").select("event_id")
