"""Tournament statistics by year and tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct, year

from topcut.functions.text import null_if_empty
from topcut.operators.joins import skew_aware_join
from topcut.operators.ordering import range_partition, with_sum_before
from topcut.results import select_event_details
from topcut.sources.inputs import read_table
from topcut.tables import TOURNAMENTS


def tournament_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Count tournaments, host countries and entrants per year and tier.

    Tournaments whose date cannot be parsed are grouped under a null year.
    """
    return summarise_calendar(read_table(spark, source, TOURNAMENTS))


def summarise_calendar(tournaments: DataFrame) -> DataFrame:
    """Aggregate by year and tier. The total and median are null if all player counts are null."""
    events = select_event_details(
        tournaments, "played_on", "tier", "event_country", "num_players"
    )
    events = events.withColumn(
        "cell", struct(year("played_on").alias("event_year"), "tier")
    )
    return (
        events.groupBy("cell")
        .agg(
            count("*").alias("n_events"),
            count_distinct(null_if_empty(col("event_country"))).alias("n_countries"),
            F.sum("num_players").alias("total_players"),
        )
        .join(_compute_median_players(events), "cell", "left")
        .select("cell.*", "n_events", "n_countries", "total_players", "median_players")
    )


def _compute_median_players(events: DataFrame) -> DataFrame:
    """Compute the exact median player count per `cell` (year and tier).

    Uses a histogram because Spark's built-in median collects each group in a single task.
    """
    histogram = (
        events.filter(col("num_players").isNotNull())
        .groupBy("cell", "num_players")
        .count()
    )
    histogram = range_partition(histogram, "cell", "num_players")
    totals = histogram.groupBy("cell").agg(F.sum("count").alias("n_all"))
    n_below = col("n_below")
    return (
        skew_aware_join(
            with_sum_before(histogram, ["cell"], col("count"), "n_below"),
            totals,
            "cell",
        )
        .filter(col("n_all").between(2 * n_below, 2 * (n_below + col("count"))))
        .groupBy("cell")
        .agg(avg("num_players").alias("median_players"))
    )
