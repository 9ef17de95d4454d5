"""Set similarity join from each team to the nearest lineup that won another tournament."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    array_union,
    bit_count,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from topcut.operators.joins import skew_aware_join, tiled_join
from topcut.operators.ordering import with_position
from topcut.results import TEAM_SIZE, build_lineups, with_encoded_forms
from topcut.sources.inputs import read_table
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY

MIN_SIMILARITY = 0.5

# Maximum lineup size for subset enumeration. A standard-size team cannot match a larger lineup.
MAX_ENUMERATED_SIZE = 2 * TEAM_SIZE

# Candidates are packed into a sortable integer: similarity, then this many bits of winner id.
WINNER_BITS = 40
SIMILARITY_STEPS = 1 << 22

# Maximum 64-bit words in the Bloom filter of winner subsets. A saturated filter only prunes less.
MAX_BLOOM_FILTER_WORDS = 1 << 20


def approx_nearest_winner(spark: SparkSession, source: str) -> DataFrame:
    """Find each team's most similar winning lineup from another tournament.

    Similarity is the Jaccard index and must be at least 0.5. The winner columns are null if no
    lineup meets that threshold.
    """
    return find_nearest_winners(
        build_lineups(with_encoded_forms(read_table(spark, source, APPEARANCES)))
    )


def find_nearest_winners(
    teams: DataFrame, max_listed: int = MAX_ENUMERATED_SIZE
) -> DataFrame:
    """Run the search for `approx_nearest_winner`, using numeric ids until the final join."""
    teams = materialize(teams.withColumn("team_id", monotonically_increasing_id()))
    winners = with_position(teams.filter(col("placement") == 1), *TEAM_KEY, "team_id")
    winners = materialize(winners.withColumnRenamed("sort_position", "winner"))

    is_enumerable = F.size("members") <= max_listed
    search_subsets = _build_subset_search(
        teams.filter(is_enumerable), winners.filter(is_enumerable), max_listed
    )
    is_large_subset = col("size") - col("subset_size") <= 1
    candidates = search_subsets(teams.filter(is_enumerable), is_large_subset)
    if not teams.filter(~is_enumerable).isEmpty():
        candidates = candidates.unionByName(
            _prefix_filter_candidates(teams, winners, max_listed)
        )
    teams = materialize(
        _with_best_candidate(teams.withColumn("merit", lit(0)), candidates)
    )

    # Smaller subsets are numerous, so search them only if they could tie or beat the best match.
    upper_bound = _quantize_similarity(
        (F.size("members") - 2) / greatest(F.size("members"), lit(1))
    )
    can_improve = is_enumerable & (shiftright("merit", WINNER_BITS) <= upper_bound)
    pending = teams.filter(can_improve)
    teams = teams.filter(~can_improve).unionByName(
        _with_best_candidate(pending, search_subsets(pending, ~is_large_subset))
    )

    # Give unmatched teams distinct join keys that match no winner, to avoid null-key skew.
    winner_id = when(col("merit") > 0, col("merit") % (1 << WINNER_BITS))
    winner_cols = ["winner_event_id", "winner_player"]
    winning_lineups = winners.select(
        "winner", "event_id", "player_name", "members"
    ).dropna()
    match = when(
        col("similarity") >= MIN_SIMILARITY, struct(*winner_cols, "similarity")
    )
    return (
        teams.select(
            *TEAM_KEY, "members", winner_id.otherwise(-col("team_id")).alias("winner")
        )
        .join(winning_lineups.toDF("winner", *winner_cols, "winning"), "winner", "left")
        # Subset hashes can collide, so recompute the similarity from the members.
        .withColumn("similarity", _jaccard("members", "winning"))
        .select(*TEAM_KEY, match.alias("match"))
        .select(*TEAM_KEY, "match.*")
    )


def _quantize_similarity(similarity: Column) -> Column:
    return floor(similarity * SIMILARITY_STEPS)


def _with_best_candidate(teams: DataFrame, candidates: DataFrame) -> DataFrame:
    """Update each team's `merit` to its best candidate's packed score, if that is higher."""
    packed_score = shiftleft(
        _quantize_similarity(col("similarity")), WINNER_BITS
    ) + col("winner")
    best = candidates.groupBy("team_id").agg(F.max(packed_score).alias("best"))
    updated = teams.join(best, "team_id", "left").withColumn(
        "merit", greatest("merit", "best")
    )
    return updated.drop("best")


def _build_subset_search(
    queries: DataFrame, winners: DataFrame, max_size: int
) -> Callable[[DataFrame, Column], DataFrame]:
    """Build a search function for small lineups that takes query teams and a subset predicate.

    The search avoids pairwise comparison. The intersection of two similar lineups covers at least
    half of each, and among winners containing a given subset, the smallest is the most similar to
    any query containing it. Indexing only those winners keeps the join nearly one-to-one, even
    for frequent subsets, without missing a best match.

    A subset of exactly half a lineup qualifies only if it equals the entire other lineup. Other
    half-size subsets, and nearly all subsets absent from the winners, are pruned before the shuffle.
    """
    overlap = col("subset_size")
    size = col("size")
    winner_size = col("cost")
    is_half = overlap == MIN_SIMILARITY * size

    def build_half_filter(
        lineups: DataFrame, others: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        half_sizes = lineups.select(
            (MIN_SIMILARITY * F.size("members")).alias("half")
        ).distinct()
        small_lineups = others.join(
            broadcast(half_sizes), F.size("members") == col("half"), "left_semi"
        )
        zero = lit(0).cast("bigint")
        lineup_hash = aggregate(
            "members", zero, lambda acc, name: acc.bitwiseXOR(xxhash64(name))
        )
        return _build_bloom_filter(
            small_lineups.select(lineup_hash.alias("subset")), is_exempt=~is_half
        )

    prune_query_halves = build_half_filter(queries, winners)
    prune_winner_halves = build_half_filter(winners, queries)
    subset_index = materialize(
        _top_two_winners_per_key(
            prune_winner_halves(_enumerate_subsets(winners, max_size)), "subset", size
        )
    )
    prune_unindexed = _build_bloom_filter(subset_index)

    def find_candidates(lineups: DataFrame, predicate: Column) -> DataFrame:
        return (
            prune_unindexed(
                prune_query_halves(
                    _enumerate_subsets(lineups, max_size).filter(predicate)
                )
            )
            .join(subset_index.withColumnRenamed("event_id", "won_at"), "subset")
            .withColumn("similarity", overlap / (size + winner_size - overlap))
            .filter(
                (col("similarity") >= MIN_SIMILARITY)
                & (col("won_at") != col("event_id"))
            )
            .select("team_id", "winner", "similarity")
        )

    return find_candidates


def _build_bloom_filter(
    subsets: DataFrame, is_exempt: Column | bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter on `subset` that keeps matching or exempt rows, plus false positives."""
    n_words = min(MAX_BLOOM_FILTER_WORDS, subsets.count() // 4 + 1)
    word_idx = pmod(shiftright("subset", 18), n_words)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((subset >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    words = materialize(
        subsets.groupBy(word_idx.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    return lambda df: (
        df.join(broadcast(words), word_idx == col("word"), "left")
        .filter((col("bits").bitwiseAND(bitmask) == bitmask) | is_exempt)
        .drop("word", "bits")
    )


def _enumerate_subsets(lineups: DataFrame, max_size: int) -> DataFrame:
    """Return one row, with a hash and size, per subset containing at least half of `members`."""
    n_masks = F.pow(2, "size").cast("bigint") - 1
    hashes = {
        f"hash_{slot}": xxhash64(get("members", slot)) for slot in range(max_size)
    }
    # The shifts sign-extend a slot's bit into a 64-bit mask, which keeps the loop branch-free.
    terms = (
        shiftright(shiftleft("mask", 63 - slot), 63).bitwiseAND(col(name))
        for slot, name in enumerate(hashes)
    )
    return (
        lineups.withColumns(hashes)
        .withColumn("size", F.size("members"))
        .withColumn("mask", explode(sequence(lit(1), n_masks)))
        .withColumn("subset_size", bit_count("mask"))
        .filter(col("subset_size") >= MIN_SIMILARITY * col("size"))
        .withColumn("subset", reduce(lambda left, right: left.bitwiseXOR(right), terms))
    )


def _prefix_filter_candidates(
    teams: DataFrame, winners: DataFrame, max_listed: int
) -> DataFrame:
    """Find candidates where either lineup is too large for subset enumeration.

    Uses prefix filtering: two similar lineups must share a member among the rarer half of each.
    """
    is_large_enough = F.size("members") > MIN_SIMILARITY * max_listed
    teams = teams.filter(is_large_enough)
    winners = winners.filter(is_large_enough)
    queries = materialize(
        teams.groupBy("members").agg(F.min("team_id").alias("lineup_id"))
    )
    usage = queries.select(explode("members").alias("name")).groupBy("name").count()

    def extract_prefixes(lineups: DataFrame, id_col: str, size_col: str) -> DataFrame:
        names = lineups.select(
            id_col, F.size("members").alias(size_col), explode("members")
        )
        rarity_rank = row_number().over(
            Window.partitionBy(id_col).orderBy("count", "name")
        )
        return materialize(
            skew_aware_join(names.toDF(id_col, size_col, "name"), usage, "name")
            .withColumn("rarity", rarity_rank)
            .filter(col("rarity") <= (1 - MIN_SIMILARITY) * col(size_col) + 1)
            .select(id_col, size_col, "name")
        )

    query_prefixes = extract_prefixes(queries, "lineup_id", "size")
    winner_prefixes = extract_prefixes(winners, "team_id", "winner_size")
    sizes = col("size"), col("winner_size")
    is_large_query, is_large_winner = (size > max_listed for size in sizes)
    pairs = (
        tiled_join(query_prefixes.filter(is_large_query), winner_prefixes, "name")
        .unionByName(
            tiled_join(
                query_prefixes.filter(~is_large_query),
                winner_prefixes.filter(is_large_winner),
                "name",
            )
        )
        .filter(least(*sizes) >= MIN_SIMILARITY * greatest(*sizes))
        .select("lineup_id", "team_id")
        .distinct()
        .join(queries, "lineup_id")
        .join(winners.withColumnRenamed("members", "winning"), "team_id")
    )
    similarity = _jaccard("members", "winning")
    best = _top_two_winners_per_key(
        pairs.filter(similarity >= MIN_SIMILARITY), "lineup_id", -similarity
    )
    candidates = queries.join(best.withColumnRenamed("event_id", "won_at"), "lineup_id")
    return (
        skew_aware_join(teams, candidates, "members")
        .filter(col("won_at") != col("event_id"))
        .groupBy("team_id")
        .agg(F.max(struct((-col("cost")).alias("similarity"), "winner")).alias("best"))
        .select("team_id", "best.*")
    )


def _top_two_winners_per_key(winners: DataFrame, key: str, cost: Column) -> DataFrame:
    """Return the lowest-`cost` winners from two distinct tournaments for each key.

    Two are needed because one may be from the query team's own tournament.
    """
    window = Window.partitionBy(key).orderBy("cost", "event_id")
    return (
        winners.groupBy(key, "event_id")
        .agg(F.min(struct(cost.alias("cost"), "winner")).alias("best"))
        .select(key, "event_id", "best.*")
        .withColumn("choice", row_number().over(window))
        .filter(col("choice") <= 2)
        .drop("choice")
    )


def _jaccard(left: str, right: str) -> Column:
    return array_size(array_intersect(left, right)) / array_size(
        array_union(left, right)
    )
