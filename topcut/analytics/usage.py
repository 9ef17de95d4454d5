"""Usage and performance metrics for species and forms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    month,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from topcut.functions.scoring import made_top_cut
from topcut.operators.joins import skew_aware_join
from topcut.results import (
    dated_events,
    events_with_era,
    field_sizes,
    join_matching_species,
)
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, RANKING_INPUTS, TEAM_KEY, TOURNAMENTS

TRAILING_MONTHS = 12


def usage_by_era(spark: SparkSession, source: str) -> DataFrame:
    """Compute the usage share and top-cut performance of each species per era.

    A team includes a species if any member matches it. `cut_rate` is the share of those teams that
    reach the top eight, and `cut_lift` divides that by the rate for all teams in the era.
    """
    return compute_usage(*read_tables(spark, source, *RANKING_INPUTS))


def compute_usage(
    tournaments: DataFrame, appearances: DataFrame, species: DataFrame
) -> DataFrame:
    """Return one row per known era and species played in it, at any placement."""
    raw_names = appearances.select("raw_name").distinct()
    matches = materialize(
        join_matching_species(raw_names, species).select("raw_name", "species_id")
    )
    # Append a null species to every team to compute the era totals in the same pass.
    species_ids_with_null = array_append(
        collect_set("species_id"), lit(None).cast("bigint")
    )
    counts = materialize(
        appearances.join(matches, "raw_name", "left")
        .groupBy(*TEAM_KEY)
        .agg(species_ids_with_null.alias("held"))
        .join(events_with_era(tournaments), "event_id")
        .withColumn("species_id", explode("held"))
        .groupBy("era", "species_id")
        .agg(count("*").alias("n_teams"), count_if(made_top_cut()).alias("n_top8"))
        .withColumn("cut_rate", col("n_top8") / col("n_teams"))
    )
    era_totals = counts.filter(col("species_id").isNull()).select(
        "era", col("n_teams").alias("era_teams"), col("cut_rate").alias("era_cut_rate")
    )
    return (
        counts.filter(col("species_id").isNotNull())
        .join(era_totals, "era")
        .select(
            "era",
            "species_id",
            "n_teams",
            (col("n_teams") / col("era_teams")).alias("usage_share"),
            "n_top8",
            "cut_rate",
            try_divide("cut_rate", "era_cut_rate").alias("cut_lift"),
        )
    )


def monthly_usage_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare each form's monthly usage share with the previous month and the trailing year.

    Months in which a form was not played count as zero in both comparisons but produce no output
    row. `previous_share` is null if the previous month had no teams at all.
    """
    return compute_monthly_usage(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def compute_monthly_usage(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per raw name and month in which it was used in a dated tournament."""
    event_months = dated_events(tournaments).select(
        "event_id",
        trunc("played_on", "month").alias("month_start"),
        (12 * year("played_on") + month("played_on")).alias("month_no"),
    )
    n_teams = col("n_teams")
    month_offset = col("age")
    monthly_totals = (
        field_sizes(appearances)
        .join(event_months, "event_id")
        .groupBy("month_no")
        .agg(F.sum("n_field").alias("n_teams"))
        .withColumn("age", explode(lit(list(range(TRAILING_MONTHS)))))
        .groupBy((col("month_no") + month_offset).alias("month_no"))
        .agg(
            F.sum(when(month_offset == 0, n_teams)).alias("all_now"),
            F.sum(when(month_offset == 1, n_teams)).alias("all_before"),
            F.sum(n_teams).alias("all_trailing"),
        )
    )
    # The window input has one row per form and month, regardless of how often it was played.
    form_window = Window.partitionBy("raw_name").orderBy("month_no")
    usage = (
        appearances.join(event_months, "event_id")
        .groupBy("raw_name", "month_no", "month_start")
        .agg(count("*").alias("n_teams"))
        .withColumns(
            {
                "n_before": F.sum(n_teams).over(form_window.rangeBetween(-1, -1)),
                "n_trailing": F.sum(n_teams).over(
                    form_window.rangeBetween(1 - TRAILING_MONTHS, 0)
                ),
            }
        )
    )
    return skew_aware_join(usage, monthly_totals, "month_no").select(
        "raw_name",
        "month_start",
        n_teams,
        (n_teams / col("all_now")).alias("usage_share"),
        (zeroifnull("n_before") / col("all_before")).alias("previous_share"),
        (col("n_trailing") / col("all_trailing")).alias("share_12m"),
    )
