from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import brute_force_links, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from topcut.llm.embedding_dedup import PivotIndex, link_embeddings, measure_recall


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    uniform = l2_normalise(rng.normal(size=(1500, 64)))
    cluster = rotate_to_cosine(
        np.repeat(l2_normalise(rng.normal(size=(1, 64))), 1500, axis=0), 0.975, rng
    )
    above_threshold = rotate_to_cosine(uniform[:1000], 0.9501, rng)
    below_threshold = rotate_to_cosine(uniform[1000:], 0.9499, rng)
    vectors = np.concatenate([uniform, above_threshold, below_threshold, cluster])
    expected_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1

    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    links_df = link_embeddings(embeddings_df)
    actual_counts = np.array([row.n_links for row in sorted(collect_rows(links_df))])
    assert (actual_counts <= expected_counts).all()
    for subset in (slice(3000), slice(3000, None)):
        assert actual_counts[subset].sum() >= 0.97 * expected_counts[subset].sum()
    recall = actual_counts[::20].sum() / expected_counts[::20].sum()
    assert measure_recall(embeddings_df, links_df) == pytest.approx(recall)


def test_tiling_counts_each_link_once_and_finds_connected_components(spread_out):
    rng = np.random.default_rng(1)
    chain = [l2_normalise(rng.normal(size=16))]
    while len(chain) < 30:
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(
        np.repeat(l2_normalise(rng.normal(size=(1, 16))), 60, axis=0), 0.972, rng
    )
    vectors = rng.permutation(np.concatenate([chain, cluster, cluster[:5]]))
    exhaustive_index = replace(
        PivotIndex(), listed_pivots=16, min_shared=1, max_pivots=16, tile_rows=20
    )
    assert_same_rows(
        link_embeddings(
            make_embeddings_df(spread_out, list(enumerate(vectors.tolist()))),
            exhaustive_index,
        ),
        [
            (vec_id, n_links, min(component), vec_id == min(component))
            for vec_id, (n_links, component) in enumerate(
                brute_force_links(list(vectors), lambda a, b: a @ b >= 0.95)
            )
        ],
    )


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    parallel_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    other_rows = [
        (30, [-1.0, -2.0]),
        (31, [1.0, 2.0, 0.0]),
        (32, [1.0, 2.0, 0.01]),
        (33, [1.0]),
    ]
    assert_same_rows(
        link_embeddings(
            make_embeddings_df(
                spark, [*enumerate(invalid_vectors), *parallel_rows, *other_rows]
            )
        ),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in parallel_rows]
        + [(30, 0, 30, True), (31, 1, 31, True), (32, 1, 31, False), (33, 0, 33, True)],
    )


def test_empty_table(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).count() == 0
