"""Checks for invalid teams and team members with no match in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    greatest,
    lower,
    size,
)

from topcut.functions.scoring import get_generation, made_top_cut
from topcut.functions.text import extract_id
from topcut.operators.keys import first_per_key
from topcut.operators.matching import fuzzy_join
from topcut.ranking.names import match_names
from topcut.results import TEAM_SIZE, resolve_species_ids
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, RANKING_INPUTS, SPECIES, TEAM_KEY

MAX_EDIT_DISTANCE = 2


def unmatched_name_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest species for each unmatched name, with counts of affected appearances.

    Lowercased names are matched within an edit distance of two; ties go to the lowest id.
    """
    return suggest_species(*read_tables(spark, source, APPEARANCES, SPECIES))


def suggest_species(appearances: DataFrame, species: DataFrame) -> DataFrame:
    """Return each unmatched raw name with its appearance counts and closest species, if any."""
    name_counts = appearances.groupBy("raw_name").agg(
        F.count("*").alias("n_appearances"), count_if(made_top_cut()).alias("n_scoring")
    )
    unmatched = match_names(name_counts, species).filter(col("n_matches") == 0)
    unmatched = materialize(unmatched.select(name_counts.columns))
    candidates = fuzzy_join(
        unmatched.select("raw_name"),
        lower("raw_name"),
        species.select("species_id", "species_name"),
        lower("species_name"),
        MAX_EDIT_DISTANCE,
    )
    best_matches = first_per_key(candidates, ["raw_name"], "distance", "species_id")
    return unmatched.join(best_matches, "raw_name", "left")


def team_audit(spark: SparkSession, source: str) -> DataFrame:
    """Flag teams of the wrong size, or with unknown, duplicate or not yet introduced species."""
    return audit_teams(*read_tables(spark, source, *RANKING_INPUTS))


def audit_teams(
    tournaments: DataFrame, appearances: DataFrame, species: DataFrame
) -> DataFrame:
    """Return one row per invalid team, with its size and violation count for each check."""
    newest_gen = extract_id(col("era"), r"\Agen_(\d)\z").alias("newest_gen")
    matched_ids = col("species_ids")
    unreleased_ids = F.filter(
        matched_ids, lambda species_id: get_generation(species_id) > col("newest_gen")
    )
    violations = {
        "n_unmatched": col("n_members") - size(matched_ids),
        "n_repeated": size(matched_ids) - size(array_distinct(matched_ids)),
        "n_too_new": size(unreleased_ids),
    }
    return (
        appearances.join(
            materialize(resolve_species_ids(appearances, species)), "raw_name", "left"
        )
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("n_members"),
            collect_list("species_id").alias("species_ids"),
        )
        .join(tournaments.select("event_id", newest_gen), "event_id", "left")
        .withColumns({name: count.cast("bigint") for name, count in violations.items()})
        .select(*TEAM_KEY, "n_members", *violations)
        .filter((col("n_members") != TEAM_SIZE) | (greatest(*violations) > 0))
    )
