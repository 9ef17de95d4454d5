import random
import re
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, count_if

from tests.llm.support import brute_force_links, make_documents_df, get_min_id, words
from tests.support import assert_same_rows
from topcut.llm import jaccard
from topcut.llm.incidence import Block, count_overlaps
from topcut.llm.jaccard import JaccardJoin, drop_near_duplicates, link_documents

SMALL_BLOCK_JOIN = JaccardJoin(row_block_bytes=4000, tile_cells=600, tile_rows=8)


def brute_force_jaccard_links(rows, join):
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        width = min(join.shingle_words, len(tokens))
        return {
            tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        } - {()}

    def meets_threshold(a, b):
        return a and len(a & b) >= Fraction(str(join.threshold)) * len(a | b)

    shingle_sets = [get_shingles(text) for _, text in rows]
    links = brute_force_links(shingle_sets, meets_threshold)
    return [
        (row[0], len(shingle_set), get_min_id(rows, component), n_links)
        for row, shingle_set, (n_links, component) in zip(rows, shingle_sets, links)
    ]


def generate_near_duplicate_groups():
    """Generate edited copies, a sliding-window chain, shared boilerplate and very short texts."""
    rng = random.Random(3)
    boilerplate = words(30, "boilerplate")
    texts = []
    for group_id, group_size in enumerate([120, 30, 8, 3, 2, 2, 1, 1, 1]):
        original = boilerplate[: 30 * (group_id % 2)] + words(
            rng.randrange(40, 110), group_id
        )
        for _ in range(group_size):
            variant = list(original)
            for _ in range(rng.randrange(4)):
                i = rng.randrange(len(variant))
                variant[i : i + rng.randrange(3)] = words(
                    rng.randrange(3), rng.random(), 40
                )
            texts.append(variant)
    chain_words = words(200, "chain")
    texts += [chain_words[start : start + 80] for start in range(0, 120, 3)]
    texts += [words(rng.randrange(12), n, 2) for n in range(100)]
    texts += [[*words(size, "form"), f"stamp{n}"] for size in (8, 60) for n in range(6)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        SMALL_BLOCK_JOIN,
        replace(SMALL_BLOCK_JOIN, shingle_words=2, threshold=0.35),
    ],
)
def test_links_match_brute_force(spark, join):
    rows = generate_near_duplicate_groups()
    assert_same_rows(
        link_documents(make_documents_df(spark, rows), join),
        brute_force_jaccard_links(rows, join),
    )


def test_components_without_link_counts_match_brute_force(spark):
    rows = generate_near_duplicate_groups()
    components_df = link_documents(
        make_documents_df(spark, rows), SMALL_BLOCK_JOIN, count_links=False
    )
    assert_same_rows(
        components_df,
        [row[:3] for row in brute_force_jaccard_links(rows, SMALL_BLOCK_JOIN)],
    )


def test_deduplicating_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original = words(300, "original")
    rng = random.Random(0)
    deletions = [rng.sample(range(300), 2) for _ in range(3000)]
    texts = [
        " ".join(word for i, word in enumerate(original) if i not in positions)
        for positions in deletions
    ]
    original_tiles = jaccard._tiles
    comparison_counts = []

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        pair_counts_df = tiles_df.groupBy("host", "chunk").agg(
            count_if("is_resident") * count("*")
        )
        comparison_counts.extend(row[-1] for row in pair_counts_df.collect())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, enumerate(texts)), JaccardJoin(tile_rows=16)
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,)])
    assert sum(comparison_counts) < 150 * len(texts)


def test_edge_case_rows_and_similarity_equal_to_threshold(spread_out):
    long_text = " ".join(words(150_000, "long"))
    boundary_words = words(12, "tie")
    texts = [None, None, "", " \t\r\n", " \t\r\n", "One", "one\x0b", "É", "é", "a\xa0b"]
    texts += [
        "a b",
        "b a",
        long_text,
        f"{long_text} end",
        " ".join(boundary_words),
        " ".join(boundary_words[:11]),
    ]
    rows = [*enumerate(texts), (None, "ONE"), (None, "nameless"), (5, "another")]
    rows += [(99, "x y")] * 2
    join = JaccardJoin(3, 0.9)
    expected = brute_force_jaccard_links(rows, join)
    assert (15, 9, 14, 1) in expected
    assert_same_rows(
        link_documents(make_documents_df(spread_out, rows), join), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(words(60, 1))
    other_text = " ".join(words(60, 2))
    expected = [
        (2, f"{text} more"),
        (2, other_text),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "alone"),
    ]
    documents_df = make_documents_df(
        spark, [(3, text), (None, text), (2, other_text), *expected]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 60), st.integers(1, 3000), st.floats(0, 1))
def test_block_product_matches_dense_product(n_rows, n_columns, density):
    rng = np.random.default_rng(n_rows)
    matrices = rng.random((2, n_rows, n_columns)) < density * rng.random(n_columns) ** 4
    left, right = (
        Block.of([np.flatnonzero(row) for row in matrix]) for matrix in matrices
    )
    assert np.array_equal(
        count_overlaps(left, right), matrices[0].astype(float) @ matrices[1].T
    )
