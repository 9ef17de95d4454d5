"""Intermediate ranking results per raw name, before names are aggregated into species."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from topcut.functions.scoring import (
    PLACEMENT_TYPES,
    STANDARD_SCORING,
    TIERS,
    Scoring,
    compute_score_tenths,
    get_label_rank,
    made_top_cut,
    score_from_tenths,
)
from topcut.operators.joins import skew_aware_join
from topcut.operators.matching import with_affixes
from topcut.operators.ordering import with_position
from topcut.ranking.greatness import count_results, count_scoring_results, score_names
from topcut.results import classify_results, join_matching_species
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, RANKING_INPUTS, SPECIES, TOURNAMENTS


def match_names(names: DataFrame, species: DataFrame) -> DataFrame:
    """Join distinct raw names to their species, adding `match_kind` and `n_matches`.

    An unmatched name is kept as a single row with `match_kind` set to "none".
    """
    catalog = species.select("species_id", "species_name")
    raw_name = col("raw_name")
    species_name = col("species_name")
    is_matched = col("species_id").isNotNull()
    match_kind = (
        when(~is_matched, "none")
        .when(raw_name == species_name, "exact")
        .when(raw_name.startswith(concat(species_name, lit(" "))), "prefix")
        .otherwise("suffix")
    )
    return (
        with_affixes(names, "raw_name", catalog, "species_name")
        .join(catalog, "species_name", "left")
        .withColumn(
            "n_matches", count("species_id").over(Window.partitionBy("raw_name"))
        )
        .filter(is_matched | ((col("n_matches") == 0) & (raw_name == species_name)))
        .withColumns(
            {"match_kind": match_kind, "species_name": when(is_matched, species_name)}
        )
    )


def affix_join(spark: SparkSession, source: str) -> DataFrame:
    """Match every raw name to the species catalog, including unmatched and ambiguous names."""
    appearances, species = read_tables(spark, source, APPEARANCES, SPECIES)
    names = appearances.groupBy("raw_name").agg(count("*").alias("n_appearances"))
    return match_names(names, species).select(
        "raw_name",
        "species_id",
        "species_name",
        "match_kind",
        "n_matches",
        "n_appearances",
    )


def name_scores(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Score each form and spelling separately and left-join the catalog on the exact name."""
    tournaments, appearances, species = read_tables(spark, source, *RANKING_INPUTS)
    scores = score_names(count_scoring_results(tournaments, appearances), scoring)
    return scores.join(species, col("raw_name") == col("species_name"), "left").select(
        "raw_name",
        "species_id",
        "type_1",
        "type_2",
        "n_scoring",
        "longevity",
        score_from_tenths(col("tenths")).alias("greatness_metric"),
    )


def appearance_counts_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Count appearances by name, era, tier and placement type, and add a global row number.

    Tiers and placement types sort by their declared rank, with nulls last. `longevity` is null
    for a name that never reached the top eight.
    """
    return number_result_classes(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def number_result_classes(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return count `n`, `longevity` and `sort_position` per name, era, tier and placement type."""
    counts = count_results(tournaments, appearances)
    is_top8 = col("placement_type") != "other"
    # Window partitions stay small: each name has at most one row per era, tier and placement type.
    name_window = Window.partitionBy("raw_name")
    n_eras = size(collect_set(when(is_top8, col("era"))).over(name_window)).cast(
        "bigint"
    )
    return with_position(
        counts.withColumn(
            "longevity", when(bool_or(is_top8).over(name_window), n_eras)
        ),
        "raw_name",
        asc_nulls_last("era"),
        get_label_rank(col("tier"), TIERS).asc_nulls_last(),
        get_label_rank(col("placement_type"), PLACEMENT_TYPES),
    )


def score_breakdown(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Break down each species' score by form, with each form's highest-scoring tournament."""
    return break_down_scores(*read_tables(spark, source, *RANKING_INPUTS), scoring)


def break_down_scores(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Return one row per species and scoring form. `is_shared` flags multi-species matches."""
    event_sort_key = struct(-col("earned"), "event_id", "earned")
    name_totals = (
        classify_results(appearances.filter(made_top_cut()), tournaments)
        .groupBy("raw_name", "event_id", "era")
        .agg(F.sum(scoring.earnings()).alias("earned"))
        .groupBy("raw_name")
        .agg(
            F.sum("earned").alias("earnings"),
            size(collect_set("era")).cast("bigint").alias("longevity"),
            F.min(event_sort_key).alias("best"),
        )
        .withColumn("tenths", compute_score_tenths(col("earnings"), col("longevity")))
    )
    forms = materialize(
        join_matching_species(
            name_totals, species.select("species_id", "species_name")
        ).withColumn("is_shared", count("*").over(Window.partitionBy("raw_name")) > 1)
    )
    species_totals = forms.groupBy("species_id").agg(
        F.sum("tenths").alias("species_tenths")
    )
    return skew_aware_join(forms, species_totals, "species_id").select(
        "species_id",
        "raw_name",
        score_from_tenths(col("tenths")).alias("name_score"),
        "longevity",
        try_divide("tenths", "species_tenths").alias("score_share"),
        "is_shared",
        col("best.event_id").alias("best_event_id"),
        col("best.earned").alias("best_event_points"),
    )
