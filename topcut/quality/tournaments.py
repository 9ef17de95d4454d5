"""Reconciliation of stored tournaments with their results, and duplicate detection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from topcut.operators.joins import skew_aware_join
from topcut.results import distinct_teams
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TOURNAMENTS

# Two tournaments are duplicates if all their results match on these columns.
RESULT_COLUMNS = ["placement", "player_name", "raw_name"]


def reconcile_tournaments(spark: SparkSession, source: str) -> DataFrame:
    """Check each tournament against its results: orphans, gaps, wrong winners and player counts.

    The two flags are null unless both the tournament and its results exist and the tournament
    column being checked is non-null.
    """
    return reconcile(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def reconcile(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per id in either table, with `status` "linked", "orphan" or "no_results"."""
    is_winner = col("placement") == 1
    result_stats = (
        distinct_teams(appearances)
        .join(tournaments.select("event_id", "winner"), "event_id", "left")
        .groupBy("event_id")
        .agg(
            count("*").alias("n_teams"),
            count_if(is_winner).alias("n_winners"),
            bool_or(is_winner & (col("player_name") == col("winner"))).alias(
                "winner_won"
            ),
        )
    )
    status = (
        when(col("is_stored").isNull(), "orphan")
        .when(col("n_teams").isNull(), "no_results")
        .otherwise("linked")
    )
    return (
        tournaments.withColumn("is_stored", lit(True))
        .join(result_stats, "event_id", "full")
        .select(
            "event_id",
            status.alias("status"),
            zeroifnull("n_teams").alias("n_teams"),
            zeroifnull("n_winners").alias("n_winners"),
            when(col("winner").isNotNull(), col("winner_won")).alias("winner_agrees"),
            (col("num_players") >= col("n_teams")).alias("count_plausible"),
        )
    )


def duplicate_tournaments(spark: SparkSession, source: str) -> DataFrame:
    """Find tournaments that are double-counted because their results exist under multiple ids."""
    return find_copies(read_table(spark, source, APPEARANCES))


def find_copies(
    appearances: DataFrame, row_hash: Callable[..., Column] = xxhash64
) -> DataFrame:
    """Map each duplicated tournament to its canonical id, the lowest id with identical results.

    An order-independent checksum of `row_hash` identifies candidates. Each is compared row by row
    with only the lowest id in its checksum group, avoiding an all-pairs comparison. Mismatches are
    regrouped and compared again, so hash collisions cannot affect the result.
    """
    checksum_key = ["n_appearances", "checksum"]
    checksum = bit_xor(row_hash(*RESULT_COLUMNS))
    pending = materialize(
        appearances.groupBy("event_id").agg(
            count("*").alias("n_appearances"), checksum.alias("checksum")
        )
    )
    resolved = None
    while resolved is None or not pending.isEmpty():
        groups = (
            pending.groupBy(*checksum_key)
            .agg(F.min("event_id").alias("kept_event_id"), count("*").alias("n_events"))
            .filter(col("n_events") > 1)
        )
        compared = _compare_with_canonical(
            skew_aware_join(pending, groups, checksum_key), appearances
        )
        matched = compared.filter(col("n_different").isNull())
        resolved = matched if resolved is None else resolved.unionByName(matched)
        pending = compared.filter(col("n_different").isNotNull()).select(
            "event_id", *checksum_key
        )

    group_sizes = resolved.groupBy("kept_event_id").agg(count("*").alias("n_copies"))
    return skew_aware_join(
        resolved, group_sizes.filter(col("n_copies") > 1), "kept_event_id"
    ).select("event_id", "kept_event_id", "n_copies", "n_appearances")


def _compare_with_canonical(candidates: DataFrame, appearances: DataFrame) -> DataFrame:
    """Add `n_different`: the count of rows missing from the canonical tournament, null if none."""
    candidates = materialize(candidates)
    results = appearances.join(
        candidates.select("event_id", "kept_event_id"), "event_id"
    )
    is_canonical = col("event_id") == col("kept_event_id")
    join_key = ["kept_event_id", *RESULT_COLUMNS]
    differences = (
        results.filter(~is_canonical)
        .join(results.filter(is_canonical).select(join_key), join_key, "left_anti")
        .groupBy("event_id")
        .agg(count("*").alias("n_different"))
    )
    return materialize(candidates.join(differences, "event_id", "left"))
