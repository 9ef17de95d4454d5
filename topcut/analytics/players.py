"""Player analytics: careers, rolling points, rivalries and retention. Names are matched exactly."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    least,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from topcut.functions.scoring import STANDARD_SCORING, Scoring, made_top_cut
from topcut.operators.joins import skew_aware_join, tiled_join
from topcut.operators.ordering import range_partition, with_previous, with_sum_before
from topcut.results import (
    best_finishes,
    classify_results,
    dated_events,
    build_form_index,
    distinct_teams,
    with_encoded_forms,
)
from topcut.session import small_tasks
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TOURNAMENTS

ROLLING_WINDOW_DAYS = 365

# Target number of appearance rows per task when aggregating entries and careers.
APPEARANCES_PER_TASK = 1_000_000


def player_careers(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each player's career: date range, top-eight streak, longest gap and member reuse.

    A player has one entry per dated tournament, with their best placement and all members used.
    """
    return summarise_careers(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def summarise_careers(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per player. `longest_gap_days` and `mean_kept` are null for a single entry.

    Collecting members and ordering entries both sort all rows in a task, so the task count scales
    with the number of appearances. That count comes from the same scan as the distinct names.
    """
    name_counts = materialize(appearances.groupBy("raw_name").count())
    n_tasks = ceil(
        (name_counts.agg(F.sum("count")).first()[0] or 0) / APPEARANCES_PER_TASK
    )
    encoded_appearances = with_encoded_forms(appearances, build_form_index(name_counts))
    with small_tasks(appearances.sparkSession, n_tasks):
        return materialize(_aggregate_careers(tournaments, encoded_appearances))


def _aggregate_careers(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    entries = (
        appearances.groupBy("player_name", "event_id")
        .agg(
            F.min("placement").alias("placement"),
            collect_set("raw_name").alias("members"),
        )
        .join(dated_events(tournaments), "event_id")
    )
    entries = range_partition(entries, "player_name", "played_on", "event_id")
    # Compute the member overlap first, so the next sort carries a count instead of two arrays.
    entries = with_previous(
        entries, ["player_name"], "played_on", "members"
    ).withColumns(
        {
            "gap_days": datediff("played_on", "previous.played_on"),
            "n_kept": array_size(array_intersect("members", "previous.members")),
        }
    )
    # Gaps and islands: top-eight finishes in the same streak share a running count of missed cuts.
    # A player's remaining entries fall into a single null group.
    entries = with_sum_before(
        entries, ["player_name"], (~made_top_cut()).cast("int"), "n_misses"
    )
    return (
        entries.groupBy("player_name", when(made_top_cut(), col("n_misses")))
        .agg(
            F.min("played_on").alias("first_date"),
            F.max("played_on").alias("last_date"),
            count("*").alias("n_events"),
            count_if(made_top_cut()).alias("streak"),
            F.max("gap_days").alias("gap_days"),
            F.sum("n_kept").alias("n_kept"),
        )
        .groupBy("player_name")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_events").alias("n_events"),
            F.sum("streak").alias("n_top8"),
            F.max("streak").alias("longest_streak"),
            F.max("gap_days").alias("longest_gap_days"),
            try_divide(F.sum("n_kept"), F.sum("n_events") - 1).alias("mean_kept"),
        )
    )


def player_rolling_points(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Compute each player's rolling 365-day points and team count for every day played."""
    return compute_rolling_points(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES), scoring
    )


def compute_rolling_points(
    tournaments: DataFrame, appearances: DataFrame, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Return one row per player and day played. Each team is scored once, regardless of size."""
    # The window input has one row per player and day, regardless of the number of tournaments.
    player_window = Window.partitionBy("player_name").orderBy(unix_date("played_on"))
    rolling_window = player_window.rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    return (
        classify_results(distinct_teams(appearances), tournaments, "played_on")
        .filter(col("played_on").isNotNull())
        .groupBy("player_name", "played_on")
        .agg(
            F.sum(scoring.earnings()).alias("day_points"), count("*").alias("day_teams")
        )
        .select(
            "player_name",
            "played_on",
            "day_points",
            F.sum("day_points").over(rolling_window).alias("points_365d"),
            F.sum("day_teams").over(rolling_window).alias("teams_365d"),
        )
    )


def player_rivalries(spark: SparkSession, source: str) -> DataFrame:
    """Compute head-to-head records for players who met in at least two top eights."""
    return find_rivalries(read_table(spark, source, APPEARANCES))


def find_rivalries(appearances: DataFrame) -> DataFrame:
    """Return one row per pair of rivals, using each player's best placement per tournament.

    Rivals always share a tournament that is neither player's largest. Each player's largest top cut
    is therefore excluded from the self-join and looked up afterwards for the candidate pairs. This
    prevents a join explosion on a single very large tie while keeping the result exact.
    """
    finishes = materialize(best_finishes(appearances.filter(made_top_cut())))
    with_cut_size = skew_aware_join(
        finishes, finishes.groupBy("event_id").count(), "event_id"
    )
    with_cut_size = with_cut_size.withColumn("cut", struct("count", "event_id"))
    largest_cuts = with_cut_size.groupBy("player_name").agg(
        F.max("cut").alias("largest")
    )
    candidates = materialize(
        skew_aware_join(with_cut_size, largest_cuts, "player_name")
        .filter(col("cut") < col("largest"))
        .select("event_id", "player_name", "placement", "largest")
    )

    def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renames = {"player_name": "player", "placement": "result", "largest": "largest"}
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in renames.items()}
        )

    a, b = col("result_a"), col("result_b")
    outcomes = {"wins_a": a < b, "wins_b": a > b, "n_ties": a == b}
    # Of the two excluded tournaments, only the smaller can contain both players.
    excluded_event_id = least("largest_a", "largest_b")["event_id"].alias("event_id")
    return (
        tiled_join(
            with_suffix(candidates, "a"), with_suffix(candidates, "b"), "event_id"
        )
        .filter(col("player_a") < col("player_b"))
        .groupBy("player_a", "player_b", excluded_event_id)
        .agg(*(count_if(cond).alias(name) for name, cond in outcomes.items()))
        .join(with_suffix(finishes, "a"), ["event_id", "player_a"], "left")
        .join(with_suffix(finishes, "b"), ["event_id", "player_b"], "left")
        .withColumns(
            {n: col(n) + when(cond, 1).otherwise(0) for n, cond in outcomes.items()}
        )
        .select(
            "player_a",
            "player_b",
            sum(map(col, outcomes)).alias("n_meetings"),
            *outcomes,
        )
        .filter(col("n_meetings") > 1)
    )


def player_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count how many players from each yearly cohort are active in each later year."""
    return compute_cohort_retention(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES)
    )


def compute_cohort_retention(
    tournaments: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return one row per cohort (the players' first active year) and `years_later` offset."""
    # Every player is active in their first year, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_year"))
    return (
        appearances.join(dated_events(tournaments), "event_id")
        .select("player_name", year("played_on").alias("year"))
        .distinct()
        .withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("player_name"))
        )
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_later"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )
