"""Tests that compare the generic operators with Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
from pyspark.sql.functions import col, levenshtein, lit, spark_partition_id

from tests.support import assert_same_rows, group_rows_by, collect_rows
from topcut.operators.graph import connected_components, page_rank
from topcut.operators.itemsets import find_frequent_itemsets
from topcut.operators.joins import filter_by_keys, tiled_join
from topcut.operators.matching import affix_join, fuzzy_join
from topcut.operators.ordering import (
    range_partition,
    with_previous,
    with_rank,
    with_sum_before,
)
from topcut.sources.scratch import materialize


def generate_all_strings(alphabet, max_length):
    return [
        "".join(s)
        for length in range(max_length + 1)
        for s in product(alphabet, repeat=length)
    ]


def make_string_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def test_affix_join_matches_brute_force(spark):
    texts = generate_all_strings("ab ", 6)
    names = generate_all_strings("ab ", 3)
    texts_df = make_string_df(spark, "text", texts)
    names_df = make_string_df(spark, "name", names)
    matches_df = affix_join(texts_df, "text", names_df, "name")
    assert_same_rows(
        matches_df.select("text", "name"),
        [
            (text, name)
            for text, name in product(texts, names)
            if text == name or text.startswith(name + " ") or text.endswith(" " + name)
        ],
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    texts_df = make_string_df(spark, "text", generate_all_strings("a😀", 8))
    names_df = make_string_df(spark, "name", generate_all_strings("a😀", 7))
    all_pairs_df = texts_df.crossJoin(names_df).withColumn(
        "distance", levenshtein("text", "name")
    )
    actual_df = fuzzy_join(texts_df, col("text"), names_df, col("name"), 2)
    assert_same_rows(actual_df.distinct(), all_pairs_df.filter("distance <= 2"))


def test_window_operators_handle_hot_key_spanning_partitions(spread_out):
    sizes = {None: 40, "hot": 100, "z": 1}
    rows = [(key, n, n % 5) for key, size in sizes.items() for n in range(size)]
    partitioned_df = range_partition(
        spread_out.createDataFrame(rows, "key string, n int, v int"), "key", "n"
    )
    assert partitioned_df.filter("key = 'hot'").select("_slice").distinct().count() > 3
    actual_df = with_previous(
        with_sum_before(partitioned_df, ["key"], col("v"), "before"), ["key"], "n"
    )
    assert_same_rows(
        actual_df.select("key", "n", "before", col("previous.n").alias("previous")),
        [
            (key, n, sum(m % 5 for m in range(n)), n - 1 if n else None)
            for key, n, _ in rows
        ],
    )


def test_ties_share_a_rank_across_partitions(spread_out):
    scores = [9] * 3 + [5] * 80 + list(range(4))
    scores_df = spread_out.createDataFrame(list(enumerate(scores)), "id int, score int")
    expected = [
        (n, s, 1 + sum(other > s for other in scores)) for n, s in enumerate(scores)
    ]
    assert_same_rows(with_rank(scores_df, "score", "id"), expected)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.createDataFrame(
        [(n // 60, n) for n in range(62)] + [(7, 0)], "key int, x int"
    )
    right_df = spark.createDataFrame(
        [(n // 50, n % 45) for n in range(51)], "key int, y int"
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=8)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_filter_by_keys_pushes_down_range_predicate(spark, capsys):
    actual_df = filter_by_keys(materialize(spark.range(100)), spark.range(40, 50, 3))
    assert_same_rows(actual_df, [(40,), (43,), (46,), (49,)])
    actual_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in capsys.readouterr().out
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = range(300)
    star = range(1000, 1100)
    pair = range(-2, 0)
    edges = [*zip(chain, chain[1:]), *((star[0], n) for n in star), (-1, -2), (-2, -1)]
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    components = group_rows_by(actual, lambda row: row.component).values()
    members = sorted(sorted(row.node for row in rows) for rows in components)
    assert members == [list(pair), list(chain), list(star)]


def test_page_rank_converges_to_stationary_distribution_on_bipartite_graph(spark):
    edges = [(0, 1, 1), (1, 2, 9), (2, 3, 1), (4, 5, 2), (4, 6, 1)]
    weights = np.zeros((8, 8))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    transition_matrix = [
        0.85 * row / row.sum() + 0.15 / 8 if row.any() else [1 / 8] * 8
        for row in weights
    ]
    stationary_probs = np.linalg.matrix_power(transition_matrix, 1000)[0]
    nodes_df = spark.range(8).toDF("node")
    actual_df = page_rank(nodes_df, spark.createDataFrame(edges, ["a", "b", "weight"]))
    expected = [
        (n, np.count_nonzero(weights[n]), float(stationary_probs[n])) for n in range(8)
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-8)


def test_frequent_itemsets_avoid_combinatorial_explosion_on_large_basket(spark):
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(60), 4)) for _ in range(400)] + [
        [0, 1, 2, 3]
    ] * 2
    counts = Counter(
        items for b in baskets for n in (2, 3, 4) for items in combinations(b, n)
    )
    rows = [
        (n, item) for n, basket in enumerate([*baskets, range(200)]) for item in basket
    ]
    baskets_df = spark.createDataFrame(rows, ["basket", "item"])
    itemsets_by_size = find_frequent_itemsets(
        baskets_df, [], ["basket"], "item", lit(3)
    )
    actual = [
        row for itemsets_df in itemsets_by_size for row in collect_rows(itemsets_df)
    ]
    assert_same_rows(
        actual, [(list(items), n + 1) for items, n in counts.items() if n + 1 >= 3]
    )
