"""Tournament era classification based on the teams played."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    log,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TOURNAMENTS

# Jelinek-Mercer smoothing weight for a name's overall frequency. A name unseen in an era gets a
# small nonzero likelihood there, and a name unseen in every era favours none of them.
BACKGROUND_SHARE = 0.1


def infer_missing_era(spark: SparkSession, source: str) -> DataFrame:
    """Infer each tournament's era from its team members, so that missing eras can be imputed.

    Uses multinomial naive Bayes with leave-one-out prediction: a tournament's own counts are
    subtracted before it is scored. This prevents label leakage, so agreement with `known_era`
    measures out-of-sample accuracy.
    """
    return predict_eras(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def predict_eras(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return `known_era` and `predicted_era` for each tournament with results."""
    n = col("n")
    known_era = col("known_era")
    era = col("era")
    usage = materialize(
        appearances.groupBy("event_id", "raw_name")
        .agg(count("*").alias("n"))
        .join(
            tournaments.select("event_id", era.alias("known_era")), "event_id", "left"
        )
    )
    era_count = when(known_era.isNotNull(), struct(known_era, n))
    counts_by_era = map_from_entries(collect_list(era_count))
    name_counts = materialize(
        usage.groupBy("raw_name", known_era)
        .agg(F.sum(n).alias("n"))
        .groupBy("raw_name")
        .agg(counts_by_era.alias("name_by_era"), F.sum(n).alias("name_total"))
    )
    events = materialize(
        usage.groupBy("event_id", known_era).agg(F.sum(n).alias("event_total"))
    )
    totals = events.groupBy(known_era).agg(F.sum("event_total").alias("n"))
    era_totals = totals.select(counts_by_era).scalar()
    grand_total = totals.select(F.sum(n)).scalar()

    is_own_era = known_era.eqNullSafe(era).cast("int")
    count_in_era = zeroifnull(try_element_at("name_by_era", era)) - is_own_era * n
    # Null for an era with no other tournament, which excludes it as a candidate.
    share_in_era = try_divide(
        count_in_era, col("era_total") - is_own_era * col("event_total")
    )
    likelihood = (1 - BACKGROUND_SHARE) * share_in_era + BACKGROUND_SHARE * col(
        "overall_share"
    )
    scored_era = when(col("fit").isNotNull(), struct("fit", era))
    return (
        usage.join(
            name_counts.withColumn("overall_share", col("name_total") / grand_total),
            "raw_name",
        )
        .join(events.drop("known_era"), "event_id")
        .withColumn("era_totals", era_totals)
        .select("*", explode_outer("era_totals").alias("era", "era_total"))
        .groupBy("event_id", known_era, era)
        .agg(F.sum(n * log(likelihood)).alias("fit"))
        .groupBy("event_id", known_era)
        .agg(F.max(scored_era)["era"].alias("predicted_era"))
    )
