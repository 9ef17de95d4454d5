"""Forecast models trained on earlier years and applied to later ones."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    stddev_pop,
    year,
)

from topcut.functions.scoring import TOP_CUT, made_top_cut
from topcut.results import dated_events, field_sizes
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS

# Models train on earlier years and predict from this year onwards.
FORECAST_START_YEAR = 2024

PROBABILITY_RANGE = (0.01, 0.99)

# Pseudo-counts of average finishes, which shrink short histories towards the mean.
PLAYER_PRIOR_TEAMS = 3
MEMBER_PRIOR_TEAMS = 100

# Number of feature hashing buckets for the words in tournament names.
WORD_DIMENSIONS = 1 << 15
ATTENDANCE_PRIOR_EVENTS = 3


def top_cut_forecast(
    spark: SparkSession, source: str, from_year: int = FORECAST_START_YEAR
) -> DataFrame:
    """Predict the top-eight probability of each team from `from_year` (default 2024) onwards.

    Fits a logistic regression on field size and the past performance of the player and members.
    To avoid leakage, a training team's features use only years before its own, and a predicted
    team's use only years before `from_year`.
    """
    return forecast_top_cuts(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES), from_year
    )


def forecast_top_cuts(
    tournaments: DataFrame, appearances: DataFrame, from_year: int = FORECAST_START_YEAR
) -> DataFrame:
    """Return the `probability` and actual outcome for each team dated `from_year` or later."""
    season = least(year("played_on"), lit(from_year)).alias("season")
    seasons = dated_events(tournaments).select("event_id", season)
    events = materialize(seasons.join(field_sizes(appearances), "event_id"))

    members = appearances.join(events, "event_id")
    member_history = materialize(
        _prior_season_performance(members, "raw_name", MEMBER_PRIOR_TEAMS)
    )
    entries = materialize(
        members.join(member_history, ["raw_name", "season"])
        .groupBy(*TEAM_KEY, "season", "n_field")
        .agg(F.sum("record").alias("member_record"))
    )
    base_rate = _clip(TOP_CUT / col("n_field"), *PROBABILITY_RANGE)
    player_history = _prior_season_performance(
        entries, "player_name", PLAYER_PRIOR_TEAMS
    )
    entries = entries.join(
        materialize(player_history), ["player_name", "season"]
    ).withColumns(
        {"field_odds": log(base_rate / (1 - base_rate)), "made_top8": made_top_cut()}
    )

    is_training = col("season") < from_year
    log_odds = _fit_log_odds(
        entries.filter(is_training), ["field_odds", "record", "member_record"]
    )
    probability = _clip(1 / (1 + exp(-log_odds)), *PROBABILITY_RANGE)
    return entries.filter(~is_training).select(
        *TEAM_KEY, "made_top8", probability.alias("probability")
    )


def _prior_season_performance(
    entries: DataFrame, key: str, prior_teams: int
) -> DataFrame:
    """Return the smoothed mean finish above mid-field in earlier seasons, per key and season."""
    centered_score = 0.5 - _clip((col("placement") - 0.5) / col("n_field"), 0.0, 1.0)
    prior_seasons = (
        Window.partitionBy(key)
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_mean = F.sum("total").over(prior_seasons) / (
        F.sum("n").over(prior_seasons) + prior_teams
    )
    return (
        entries.groupBy(key, "season")
        .agg(F.sum(centered_score).alias("total"), count("*").alias("n"))
        .select(key, "season", coalesce(smoothed_mean, lit(0.0)).alias("record"))
    )


def _fit_log_odds(training: DataFrame, features: list[str]) -> Column:
    """Return the fitted log-odds expression, or `field_odds` given fewer than two classes."""
    label = col("made_top8").cast("double").alias("label")
    training = materialize(training.select(*features, label))
    if training.select("label").distinct().count() < 2:
        return col("field_odds")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(vectors)
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def attendance_forecast(
    spark: SparkSession, source: str, from_year: int = FORECAST_START_YEAR
) -> DataFrame:
    """Predict the attendance of each tournament from `from_year` (default 2024) onwards.

    Fits a ridge regression of log attendance on the tier, the words in the name, the host country
    and a yearly trend. Each tier and country has its own coefficient, however rare.
    """
    return forecast_attendance(read_table(spark, source, TOURNAMENTS), from_year)


def forecast_attendance(
    tournaments: DataFrame, from_year: int = FORECAST_START_YEAR
) -> DataFrame:
    """Return a prediction per tournament dated `from_year` or later; null without training data."""
    columns = ("tier", "event_name", "event_country", "num_players")
    words = regexp_extract_all(lower(ifnull("event_name", lit(""))), lit(r"\p{L}+"), 0)
    categories = array(
        *(concat_ws("=", lit(name), name) for name in ("tier", "event_country"))
    )
    # Clip the trend far from the split so that a mistyped year cannot cause extreme extrapolation.
    decades = _clip((year("played_on") - from_year) / 10, -3.0, 1.0)
    events = dated_events(tournaments, *columns).withColumns(
        {"labels": categories, "words": words, "decades": decades}
    )
    is_training = year("played_on") < from_year
    training = events.filter(is_training & (col("num_players") > 0))
    upcoming = events.filter(~is_training)

    training = training.withColumn("label", log("num_players"))
    n_training, label_stddev = training.agg(count("*"), stddev_pop("label")).first()
    if n_training:
        # Spark divides the penalty by the standard deviation of the labels.
        penalty = ATTENDANCE_PRIOR_EVENTS * label_stddev / n_training
        n_categories = training.select(explode("labels")).distinct().count()
        stages = [
            CountVectorizer(
                inputCol="labels", outputCol="labelled", vocabSize=n_categories
            ),
            HashingTF(
                inputCol="words",
                outputCol="worded",
                numFeatures=WORD_DIMENSIONS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["labelled", "worded", "decades"], outputCol="features"
            ),
            LinearRegression(regParam=penalty, standardization=False),
        ]
        model = Pipeline(stages=stages).fit(
            training.withColumn("label", log("num_players"))
        )
        upcoming = model.transform(upcoming)
    else:
        upcoming = upcoming.withColumn("prediction", lit(None).cast("double"))
    predicted_players = exp("prediction").alias("predicted_players")
    return upcoming.select("event_id", "num_players", predicted_players)


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
