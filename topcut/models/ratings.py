"""Player ratings adjusted for opponent strength."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topcut.functions.scoring import made_top_cut
from topcut.operators.joins import skew_aware_join
from topcut.results import best_finishes, dated_events, with_wins
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import IterationCheckpoint, materialize
from topcut.tables import APPEARANCES, TOURNAMENTS

STRENGTH_ITERATIONS = 20

# Target block size when splitting a field. Each collected list holds at most two blocks.
PLAYERS_PER_BLOCK = 256

INITIAL_RATING = 1500.0
RATING_SCALE = 400
K_FACTOR = 32
MAX_EVENTS_PER_YEAR = 10


def player_strength(spark: SparkSession, source: str) -> DataFrame:
    """Rate players by their top-eight placements, adjusted for opponent strength.

    Each pair of players in a top eight counts as one game, with ties worth half a win each.
    Strengths come from 20 iterations of a Bradley-Terry fit, regularized by giving every player
    one win and one loss against an opponent of strength 1.
    """
    top_cut = read_table(spark, source, APPEARANCES).filter(made_top_cut())
    return fit_strengths(best_finishes(top_cut))


def fit_strengths(
    finishes: DataFrame,
    iterations: int = STRENGTH_ITERATIONS,
    band_size: int = PLAYERS_PER_BLOCK,
) -> DataFrame:
    """Fit Bradley-Terry strengths from one finish per player and tournament.

    Each field is summed exactly, one pair of player blocks at a time, without generating a row
    per game. Most fields fit in a single block.
    """
    entries = materialize(
        with_wins(finishes).select("event_id", "player_name", "n_field", "wins")
    )
    n_blocks = ceil(col("n_field") / band_size)
    block_pairings = entries.select(
        "event_id",
        "player_name",
        pmod(xxhash64("player_name"), n_blocks).alias("band"),
        explode(sequence(lit(0), n_blocks - 1)).alias("against"),
    )
    static_cols = ["player_name", "n_games", "wins"]
    checkpoint = IterationCheckpoint()
    players = checkpoint.store(
        entries.groupBy("player_name")
        .agg(F.sum(col("n_field") - 1).alias("n_games"), F.sum("wins").alias("wins"))
        .withColumn("strength", lit(1.0))
    )
    strength = col("strength")

    def add_opponent_term(acc: Column, other: Column) -> Column:
        is_opponent = (other.band == col("against")) & (
            other.player_name != col("player_name")
        )
        return acc + when(is_opponent, 1 / (strength + other.strength)).otherwise(0.0)

    updated_strength = (col("wins") + 1) / (2 / (strength + 1) + F.sum("exposure"))
    for _ in range(iterations):
        players = checkpoint.store(
            block_pairings.join(players, "player_name")
            .groupBy("event_id", least("band", "against"), greatest("band", "against"))
            .agg(
                collect_list(struct(*players.columns, "band", "against")).alias("tile")
            )
            .select("tile", inline("tile"))
            .select(
                *players.columns,
                aggregate("tile", lit(0.0), add_opponent_term).alias("exposure")
            )
            .groupBy(*players.columns)
            .agg(updated_strength.alias("updated"))
            .select(*static_cols, col("updated").alias("strength"))
        )
    return players


def player_yearly_rating(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's yearly Elo-style rating, scoring every finish against its field.

    Ratings are fixed within a year. A finish's residual (`surprise`) is the fraction of the field
    outplaced minus the fraction expected from the opponents' mean rating. The yearly update is
    proportional to the mean residual and to the number of tournaments, capped at ten. Each year
    depends on the previous one, so years run sequentially and each reads only its own results.
    """
    return compute_yearly_ratings(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def compute_yearly_ratings(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per player and year played, with the rating after that year's update."""
    years = dated_events(tournaments).select(
        "event_id", F.year("played_on").alias("rating_year")
    )
    n_opponents = col("n_field") - 1
    entries = materialize(
        with_wins(best_finishes(appearances))
        .join(years, "event_id")
        .select("event_id", "player_name", "n_field", "wins", "rating_year"),
        folders_by="rating_year",
    )
    rating = col("rating")
    n_events = count("surprise")
    mean_opponent_rating = (col("field_rating") - rating) / n_opponents
    expected = 1 / (1 + F.pow(10.0, (mean_opponent_rating - rating) / RATING_SCALE))
    delta = avg("surprise") * K_FACTOR * least(n_events, lit(MAX_EVENTS_PER_YEAR))

    schema = "player_name string, rating_year int, n_events bigint, rating double"
    snapshots = [appearances.sparkSession.createDataFrame([], schema).limit(0)]
    for (year,) in sorted(years.select("rating_year").distinct().collect()):
        ratings = snapshots[-1].select("player_name", rating)
        year_entries = (
            entries.filter(col("rating_year") == year)
            .join(ratings, "player_name", "left")
            .fillna({"rating": INITIAL_RATING})
        )
        field_totals = year_entries.groupBy("event_id").agg(
            F.sum(rating).alias("field_rating")
        )
        snapshot = (
            skew_aware_join(year_entries, field_totals, "event_id")
            .select(
                "player_name",
                rating,
                (col("wins") / n_opponents - expected).alias("surprise"),
            )
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy("player_name")
            .agg(
                n_events.alias("n_events"),
                (F.max(rating) + zeroifnull(delta)).alias("rating"),
            )
        )
        snapshots.append(materialize(snapshot).withColumn("rating_year", lit(year)))
    return reduce(DataFrame.unionByName, snapshots).filter(col("n_events") > 0)
