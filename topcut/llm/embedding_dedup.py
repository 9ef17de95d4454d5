"""Find near-duplicate vectors with a pivot-permutation index and verify them by cosine similarity.

A vector's signature lists its nearest pivots in order of distance. The vector is added to the
posting lists of the first few. Two vectors in the same list are a candidate pair if their
signatures share enough pivots, and only candidate pairs are verified (Tellez, Chávez and Navarro,
"Succinct nearest neighbor search", 2013).
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topcut.llm.corpus import lengths_to_offsets, make_chunked_udf
from topcut.llm.links import SUMMARY_SCHEMA, resolve_links, summarise_links
from topcut.operators.joins import skew_aware_join
from topcut.session import get_shuffle_partitions
from topcut.sources.scratch import materialize

# About this many pivots per sqrt(vector count) balances the cost of signatures and comparisons.
PIVOTS_PER_SQRT_N = 4
MAX_SIMILARITIES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Vectors are linked if their cosine similarity is at least `threshold`. A signature holds
    `signature_pivots` pivots; the first `listed_pivots` are indexed, and candidate pairs must have
    at least `min_shared` in common. Pivots are chosen from a sample of at most twice `max_pivots`
    vectors, the only rows collected to the driver; every vector is still indexed. Posting lists
    longer than `tile_rows` are compared in tiles, with no loss of recall.
    """

    threshold: float = 0.95
    signature_pivots: int = 16
    listed_pivots: int = 5
    min_shared: int = 4
    max_pivots: int = 16_384
    tile_rows: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be in (0, 1]")


def link_embeddings(
    embeddings_df: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    `n_links` counts the other rows found with a double-precision cosine similarity at or above the
    threshold. `component_id` is the smallest id in the connected component, and the row with that
    id is marked `kept`. There are no false positives; use `measure_recall` to estimate missed links.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Neither are vectors of different dimensions. Identical valid vectors, such as those in duplicate
    rows, are always linked. Null ids are ignored when choosing a component id, and other columns
    are dropped.
    """
    vectors_df = _with_vector_hash(embeddings_df)
    distinct_df = materialize(
        vectors_df.filter(col("key").isNotNull())
        .groupBy("key", "embedding")
        .agg(count("*").alias("n_rows"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    pivots = _choose_pivots(distinct_df, index)
    signature_udf = make_chunked_udf(
        lambda: lambda chunk: _compute_signatures(chunk, pivots, index), "array<int>"
    )
    signatures_df = materialize(
        distinct_df.select(
            "node", "n_rows", "embedding", signature_udf("embedding").alias("signature")
        )
    )
    tile_keys = ["list", "low", "high"]
    summaries_df = (
        _tiles(signatures_df, index)
        .repartition(get_shuffle_partitions(embeddings_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _compare_tile_vectors(tile, index), SUMMARY_SCHEMA)
    )
    components_df = resolve_links(distinct_df.drop("embedding"), summaries_df)
    component_id = coalesce("component_id", "vec_id")
    return skew_aware_join(
        vectors_df.drop("embedding"), components_df, "key", "left"
    ).select(
        "vec_id",
        zeroifnull(col("n_links") + col("n_rows") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings_df: DataFrame,
    links_df: DataFrame,
    index: PivotIndex = PivotIndex(),
    sample_every: int = 20,
) -> float:
    """Return the recall of `links_df` on ids divisible by `sample_every`; 1 if no true links exist.

    Ground truth comes from a blockwise brute-force comparison of these queries with all vectors.
    """
    vectors_df = (
        _with_vector_hash(embeddings_df).filter(col("key").isNotNull()).drop("key")
    )
    is_query = col("vec_id") % sample_every == 0
    df_by_side = {"query": vectors_df.filter(is_query), "row": vectors_df}
    n_blocks = {
        side: ceil(df.count() / index.tile_rows) or 1 for side, df in df_by_side.items()
    }

    def assign_blocks(side: str, other_side: str) -> DataFrame:
        return df_by_side[side].select(
            "embedding",
            size("embedding").alias("length"),
            lit(side == "query").alias("is_query"),
            pmod(xxhash64("vec_id"), n_blocks[side]).cast("int").alias(side),
            explode(sequence(lit(0), lit(n_blocks[other_side] - 1))).alias(other_side),
        )

    def count_matches(block: pa.Table) -> pa.Table:
        unit_vectors = _normalise_vectors(
            block["embedding"].combine_chunks(), block["length"][0].as_py()
        )
        query_mask = block["is_query"].to_numpy()
        return pa.table(
            {
                "n": [
                    np.count_nonzero(
                        unit_vectors[query_mask] @ unit_vectors[~query_mask].T
                        >= index.threshold
                    )
                ]
            }
        )

    blocks_df = assign_blocks("query", "row").unionByName(assign_blocks("row", "query"))
    match_counts_df = blocks_df.groupBy("length", "query", "row").applyInArrow(
        count_matches, "n bigint"
    )
    n_true_links = (match_counts_df.agg(F.sum("n")).first()[0] or 0) - df_by_side[
        "query"
    ].count()
    n_found_links = links_df.filter(is_query).agg(F.sum("n_links")).first()[0]
    return n_found_links / n_true_links if n_true_links > 0 else 1.0


def _with_vector_hash(embeddings_df: DataFrame) -> DataFrame:
    """Add `key`: a 128-bit hash for finite, nonzero vectors, and null for all others."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    vector_hash = array(*(xxhash64(lit(salt), "embedding") for salt in (0, 1)))
    return embeddings_df.select(
        "vec_id", "embedding", when(is_valid, vector_hash).alias("key")
    )


def _normalise_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Resize to `dim` and L2-normalise. Short vectors are zero-padded; long ones wrap and sum."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        matrix = values.reshape(-1, dim).astype(np.float64)
    else:
        matrix = np.zeros((len(lengths), dim))
        positions = np.arange(len(values)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        np.add.at(
            matrix,
            (np.repeat(np.arange(len(lengths)), lengths), positions % dim),
            values,
        )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _choose_pivots(distinct_df: DataFrame, index: PivotIndex) -> np.ndarray:
    """Select pivots from a sample, keeping them at least twice the threshold angle apart.

    Many pivots inside one large near-duplicate cluster would give its members unrelated signatures.
    """
    target_count = min(
        index.max_pivots, ceil(PIVOTS_PER_SQRT_N * sqrt(distinct_df.count()))
    )
    if not target_count:
        return np.ones((1, 1), np.float32)
    sample = (
        distinct_df.orderBy("key")
        .limit(2 * target_count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    most_common_dim = np.bincount(sample.value_lengths().to_numpy()).argmax()
    max_similarity = 2 * index.threshold**2 - 1
    pivots = np.zeros((target_count, most_common_dim), np.float32)
    n_chosen = 0
    for candidate in _normalise_vectors(sample, most_common_dim).astype(np.float32):
        if (
            n_chosen < target_count
            and not (pivots[:n_chosen] @ candidate > max_similarity).any()
        ):
            pivots[n_chosen] = candidate
            n_chosen += 1
    return pivots[:n_chosen]


def _compute_signatures(
    vectors: pa.ListArray, pivots: np.ndarray, index: PivotIndex
) -> pa.Array:
    signature_length = min(index.signature_pivots, len(pivots))
    unit_vectors = _normalise_vectors(vectors, pivots.shape[1]).astype(np.float32)
    signatures = []
    for batch in np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(pivots) // MAX_SIMILARITIES_PER_BATCH
    ):
        distances = -(batch @ pivots.T)
        nearest_pivots = np.argpartition(distances, signature_length - 1, axis=1)[
            :, :signature_length
        ]
        order = np.argsort(
            np.take_along_axis(distances, nearest_pivots, axis=1), axis=1
        )
        signatures.append(np.take_along_axis(nearest_pivots, order, axis=1))
    flat_signatures = np.concatenate(signatures).ravel().astype(np.int32)
    return pa.ListArray.from_arrays(
        np.arange(len(unit_vectors) + 1) * signature_length, flat_signatures
    )


def _tiles(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Split each posting list into bands and build one tile per (`low`, `high`) pair of bands."""
    pivot = explode(F.slice("signature", 1, index.listed_pivots))
    postings_df = signatures_df.withColumn("pivot", pivot).withColumn(
        "list", struct("pivot", size("embedding").alias("width"))
    )
    band_counts_df = postings_df.groupBy("list").agg(
        F.ceil(count("*") / index.tile_rows).alias("n_bands")
    )
    return (
        skew_aware_join(postings_df, band_counts_df, "list")
        .withColumn("band", pmod(xxhash64("node"), "n_bands"))
        .withColumn("other", explode(sequence(lit(0), col("n_bands") - 1)))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .drop("pivot", "n_bands", "other")
    )


def _compare_tile_vectors(tile: pa.Table, index: PivotIndex) -> pa.Table:
    list_key = tile["list"][0].as_py()
    bands = tile["band"].to_numpy()
    low_band = tile["low"][0].as_py()
    high_band = tile["high"][0].as_py()
    left_rows = np.flatnonzero(bands == low_band)
    right_rows = np.flatnonzero(bands == high_band)
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )

    min_shared = min(index.min_shared, signatures.shape[1])
    candidates = _count_shared_pivots(signatures, left_rows, right_rows) >= min_shared
    # Deduplicate pairs that share several posting lists by keeping only the lowest pivot's list.
    indexed_pivots = signatures[:, : index.listed_pivots]
    candidates &= (
        _count_shared_pivots(
            indexed_pivots, left_rows, right_rows, below=list_key["pivot"]
        )
        == 0
    )
    if low_band == high_band:
        candidates = np.triu(candidates, 1)

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left_rows = left_rows[left_mask]
    right_rows = right_rows[right_mask]
    candidates = candidates[left_mask][:, right_mask]
    unit_vectors = _normalise_vectors(
        tile["embedding"].combine_chunks(), list_key["width"]
    )
    left_matches, right_matches = np.nonzero(
        candidates
        & (unit_vectors[left_rows] @ unit_vectors[right_rows].T >= index.threshold)
    )
    return summarise_links(tile, left_rows[left_matches], right_rows[right_matches])


def _count_shared_pivots(
    signatures: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    below: float = np.inf,
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows by summing posting lists."""
    pivots, local_ids = np.unique(signatures, return_inverse=True)
    posting_lists = np.zeros((len(pivots), len(right_rows)), np.uint8)
    posting_lists[local_ids[right_rows], np.arange(len(right_rows))[:, None]] = (
        signatures[right_rows] < below
    )
    shared_counts = np.zeros(
        (len(left_rows), len(right_rows)), np.min_scalar_type(signatures.shape[1])
    )
    for pivot_ids in local_ids[left_rows].T:
        shared_counts += posting_lists[pivot_ids]
    return shared_counts
