"""Team member analytics: co-occurrence, frequent itemsets, centrality and finals matchups."""

import math
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from topcut.functions.scoring import made_top_cut
from topcut.operators.graph import page_rank
from topcut.operators.itemsets import find_frequent_itemsets
from topcut.operators.joins import skew_aware_join, tiled_join
from topcut.results import (
    events_with_era,
    field_sizes,
    aggregate_member_pairs,
    build_teammate_edges,
    distinct_teams,
)
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS

# Minimum team count for a pair or core. A core also needs support >= 1 / CORE_SUPPORT_DIVISOR.
MIN_TEAMS = 5
CORE_SUPPORT_DIVISOR = 100
TRIO_SUPPORT_DIVISOR = 500


def teammate_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-occurrence, lift and top-eight counts for pairs of team members.

    `lift` is 1 for members chosen independently. Names below the minimum support are pruned
    before pairs are generated.
    """
    return compute_pair_associations(read_table(spark, source, APPEARANCES))


def compute_pair_associations(appearances: DataFrame) -> DataFrame:
    """Return one row per pair of raw names (in code-point order) on at least `MIN_TEAMS` teams."""
    frequent_names = materialize(
        appearances.groupBy("raw_name").count().filter(col("count") >= MIN_TEAMS)
    )
    n_teams = col("n_teams")
    frequent_members = collect_list(when(col("count").isNotNull(), col("raw_name")))
    lineups = materialize(
        appearances.join(frequent_names, "raw_name", "left")
        .groupBy(*TEAM_KEY)
        .agg(sort_array(frequent_members).alias("members"))
        .select(
            "members",
            lit(1).alias("n_teams"),
            made_top_cut().cast("int").alias("n_top8"),
        )
    )
    total_teams = lineups.select(count("*")).scalar()
    return (
        aggregate_member_pairs(lineups, "n_teams", "n_top8")
        .filter(n_teams >= MIN_TEAMS)
        .join(frequent_names.toDF("name_a", "n_a"), "name_a")
        .join(frequent_names.toDF("name_b", "n_b"), "name_b")
        .select(
            "name_a",
            "name_b",
            n_teams,
            "n_top8",
            (n_teams / col("n_a")).alias("share_of_a"),
            (n_teams / col("n_b")).alias("share_of_b"),
            (n_teams / col("n_a") * total_teams / col("n_b")).alias("lift"),
        )
    )


def frequent_cores(spark: SparkSession, source: str) -> DataFrame:
    """Mine member combinations of any size used by at least five teams and 1% of an era's teams."""
    return mine_frequent_cores(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def mine_frequent_cores(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per era and `core` (names joined by "|"), including subsets of each core."""
    eras = events_with_era(tournaments)
    teams_by_era = (
        field_sizes(appearances).join(eras, "event_id").groupBy("era").sum("n_field")
    )
    era_totals = [
        when(col("era") == era, n_teams) for era, n_teams in teams_by_era.collect()
    ]
    n_era_teams = coalesce(*era_totals, lit(1))
    min_count = greatest(ceil(n_era_teams / CORE_SUPPORT_DIVISOR), lit(MIN_TEAMS))
    itemsets_by_size = find_frequent_itemsets(
        appearances.join(eras, "event_id"), ["era"], TEAM_KEY, "raw_name", min_count
    )
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        "era",
        array_join("items", "|").alias("core"),
        size("items").alias("core_size"),
        col("n_baskets").alias("n_teams"),
        (col("n_baskets") / n_era_teams).alias("support"),
    )


def approx_heavy_trios(spark: SparkSession, source: str) -> DataFrame:
    """Find the three-member combinations used by at least one in 500 teams."""
    return mine_frequent_trios(read_table(spark, source, APPEARANCES))


def mine_frequent_trios(appearances: DataFrame) -> DataFrame:
    """Return one row per frequent trio, with its names in code-point order and its team count.

    Only trios that extend a frequent pair are counted (Apriori pruning). This leaves few enough
    candidates that no sketch is needed, so the counts are exact.
    """
    min_count = math.ceil(distinct_teams(appearances).count() / TRIO_SUPPORT_DIVISOR)
    *_, trios = islice(
        find_frequent_itemsets(appearances, [], TEAM_KEY, "raw_name", lit(min_count)), 2
    )
    name_cols = (
        get("items", i).alias(f"name_{suffix}") for i, suffix in enumerate("abc")
    )
    return trios.select(*name_cols, col("n_baskets").alias("n_teams"))


def teammate_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each member's PageRank centrality in the teammate graph."""
    return compute_centrality(read_table(spark, source, APPEARANCES))


def compute_centrality(appearances: DataFrame) -> DataFrame:
    """Return one row per raw name, using shared teams as edges. The centralities sum to 1."""
    nodes = appearances.select(col("raw_name").alias("node")).distinct()
    return page_rank(nodes, build_teammate_edges(appearances)).select(
        col("node").alias("raw_name"),
        col("share").alias("centrality"),
        col("n_neighbours").alias("n_partners"),
    )


def finals_matchups(spark: SparkSession, source: str) -> DataFrame:
    """Count head-to-head wins between members in finals, excluding members on both teams."""
    return count_matchups(read_table(spark, source, APPEARANCES))


def count_matchups(appearances: DataFrame) -> DataFrame:
    """Return one row per pair of raw names that faced each other, with the win count of each.

    With tied placements, every pairing of a winner and a runner-up counts as a final. Pairings are
    counted without enumerating them: X's wins over Y equal the number of winners with X but not Y,
    times the number of runners-up with Y but not X.
    """
    placement = col("placement")
    finalists = materialize(appearances.filter(placement.isin(1, 2)))

    def sort_pair(*cols: str) -> list[Column]:
        return [least(*cols).alias("name_a"), greatest(*cols).alias("name_b")]

    def count_members(place: int, side: str) -> DataFrame:
        counts = (
            finalists.filter(placement == place).groupBy("event_id", "raw_name").count()
        )
        return counts.toDF("event_id", side, f"n_{side}")

    # Two teammates can face each other only if one of them is also on the opposing side.
    opponents = finalists.select(
        "event_id", "raw_name", (3 - placement).alias("placement")
    )
    on_both_sides = skew_aware_join(
        finalists, opponents.distinct(), opponents.columns, "left_semi"
    )
    cooccurrences = (
        on_both_sides.select(*TEAM_KEY, col("raw_name").alias("shared"))
        .join(finalists, list(TEAM_KEY))
        .select(*TEAM_KEY, *sort_pair("shared", "raw_name"))
        .distinct()
        .groupBy("event_id", "name_a", "name_b")
        .agg(
            count_if(placement == 1).alias("both_winner"),
            count_if(placement == 2).alias("both_loser"),
        )
    )

    def count_exclusive_teams(side: str) -> Column:
        return col(f"n_{side}") - zeroifnull(f"both_{side}")

    def sum_wins(name_col: str) -> Column:
        return F.sum(when(col("winner") == col(name_col), col("n_finals")).otherwise(0))

    return (
        tiled_join(count_members(1, "winner"), count_members(2, "loser"), "event_id")
        .filter(col("winner") != col("loser"))
        .select("*", *sort_pair("winner", "loser"))
        .join(cooccurrences, ["event_id", "name_a", "name_b"], "left")
        .withColumn(
            "n_finals", count_exclusive_teams("winner") * count_exclusive_teams("loser")
        )
        .filter(col("n_finals") > 0)
        .groupBy("name_a", "name_b")
        .agg(sum_wins("name_a").alias("wins_a"), sum_wins("name_b").alias("wins_b"))
    )
