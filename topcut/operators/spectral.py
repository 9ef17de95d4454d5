"""Dense row embeddings of a sparse symmetric matrix in coordinate format (`a`, `b`, `weight`)."""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from topcut.sources.scratch import IterationCheckpoint

POWER_ITERATIONS = 3

# Every vector is shuffled twice per block, so use large blocks unless that leaves cores idle.
BLOCK_ROWS = 65_536
MIN_BLOCK_ROWS = 2048
TILES_PER_CORE = 2

# Number of dot products per tile held in memory at once.
CELLS_PER_CHUNK = 1 << 22


def spectral_embedding(matrix: DataFrame, n_dims: int) -> DataFrame:
    """Embed each row `a` as a unit `vector` in the matrix's dominant subspace.

    Approximates the subspace with randomised power iteration (Halko, Martinsson and Tropp,
    "Finding structure with randomness", 2011). Each matrix multiplication is a join and an
    aggregation. Only the `n_dims` x `n_dims` Gram matrix is collected to the driver.
    """

    def weighted_sum(df: DataFrame, elements: list[Column]) -> DataFrame:
        sums = (F.sum(col("weight") * element) for element in elements)
        return df.groupBy("a").agg(array(*sums).alias("vector"))

    def multiply(vectors: DataFrame) -> DataFrame:
        elements = [get("vector", i) for i in range(n_dims)]
        return weighted_sum(matrix.join(vectors.toDF("b", "vector"), "b"), elements)

    checkpoint = IterationCheckpoint()
    noise = [F.hash(lit(i), "b") / 2**31 for i in range(n_dims)]
    basis = checkpoint.store(weighted_sum(matrix, noise))
    for _ in range(1, POWER_ITERATIONS):
        basis = checkpoint.store(multiply(basis))

    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(basis, n_dims))
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    whitening_matrix = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )

    @arrow_udf("array<double>")
    def to_unit_embedding(vectors: pa.Array) -> pa.Array:
        rows = _as_matrix(vectors, n_dims) @ whitening_matrix
        rows /= np.maximum(
            np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * n_dims, rows.ravel())

    return multiply(basis).withColumn("vector", to_unit_embedding("vector"))


def find_most_similar(
    vectors: DataFrame, k: int, excluded: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact top `k` neighbours `b` of each `a` by the dot product of their `vector`.

    Returns `a`, `place`, `b` and `similarity`, the dot product rounded to nine decimals. Only
    positive similarities are kept, and ties are broken by ascending `b`. Self-pairs, pairs from
    different values of `group` and pairs in `excluded` are skipped.

    Vectors are hashed into blocks of up to about `block_rows`. Each pair of blocks (a tile) is
    multiplied in chunks and emits only its top `k` per row. The cost is quadratic in the number of
    vectors, but tile size is bounded.
    """
    n_vectors = vectors.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(
        ceil(sqrt(TILES_PER_CORE * n_cores)), ceil(n_vectors / MIN_BLOCK_ROWS)
    )
    n_blocks = max(1, min_blocks, ceil(n_vectors / block_rows))
    block_cols = ["band_a", "band_b"]

    def assign_block(column: str) -> Column:
        return pmod(xxhash64(column), n_blocks).cast("int")

    def replicate_side(block_col: str, other_block_col: str) -> DataFrame:
        df = vectors.withColumns({"side": lit(block_col), block_col: assign_block("a")})
        return df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_blocks - 1)))
        )

    def find_tile_top_k(tile: pa.Table, excluded_pairs: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.field("side") == name).sort_by("a") for name in block_cols
        )
        rows, columns, similarity = _top_k_products(left, right, excluded_pairs, k)
        pairs = {"a": left["a"].take(rows), "b": right["a"].take(columns)}
        return pa.table(pairs | {"similarity": similarity})

    tile_id = col("band_a") * n_blocks + col("band_b")
    vectors_by_tile, excluded_by_tile = (
        df.withColumn("tile", tile_id)
        .repartitionById(n_blocks**2, "tile")
        .groupBy("tile")
        for df in (
            replicate_side("band_a", "band_b").unionByName(
                replicate_side("band_b", "band_a")
            ),
            excluded.select(
                "a",
                "b",
                assign_block("a").alias("band_a"),
                assign_block("b").alias("band_b"),
            ),
        )
    )
    rank_window = Window.partitionBy("a").orderBy(desc("similarity"), "b")
    return (
        vectors_by_tile.cogroup(excluded_by_tile)
        .applyInArrow(find_tile_top_k, "a string, b string, similarity double")
        .select("a", row_number().over(rank_window).alias("place"), "b", "similarity")
        .filter(col("place") <= k)
    )


def _top_k_products(
    left: pa.Table, right: pa.Table, excluded: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of each row's top `k` dot products.

    Only positive products are kept. Ties are broken by lowest column index.
    """
    if not (len(left) and len(right)):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    n_dims = len(left["vector"][0])
    mat_a, mat_b = (
        _as_matrix(side["vector"].combine_chunks(), n_dims) for side in (left, right)
    )
    group_a, group_b = (
        pc.index_in(side["group"], left["group"]).fill_null(-1).to_numpy()
        for side in (left, right)
    )
    excluded_indices = pa.concat_tables(
        pa.table(
            {"a": pc.index_in(a, left["a"]), "b": pc.index_in(b, right["a"])}
        ).drop_null()
        for a, b in ((excluded["a"], excluded["b"]), (left["a"], left["a"]))
    ).sort_by("a")
    excluded_a, excluded_b = (column.to_numpy() for column in excluded_indices.columns)

    chunk_rows = max(1, CELLS_PER_CHUNK // len(right))
    matches = []
    for start in range(0, len(left), chunk_rows):
        products = mat_a[start : start + chunk_rows] @ mat_b.T
        products.round(9, out=products)
        products[np.not_equal.outer(group_a[start : start + chunk_rows], group_b)] = 0
        in_chunk = slice(*np.searchsorted(excluded_a, [start, start + chunk_rows]))
        products[excluded_a[in_chunk] - start, excluded_b[in_chunk]] = 0
        rows = np.arange(len(products))
        for _ in range(k):
            columns = products.argmax(axis=1)
            row_max = products[rows, columns]
            matches.append(
                (start + rows[row_max > 0], columns[row_max > 0], row_max[row_max > 0])
            )
            products[rows, columns] = 0
    return tuple(map(np.concatenate, zip(*matches)))


def _gram_matrix(vectors: DataFrame, n_dims: int) -> np.ndarray:
    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _as_matrix(batch["vector"], n_dims)
            yield pa.record_batch(
                {"at": np.arange(n_dims**2), "sum": (rows.T @ rows).ravel()}
            )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_grams, "at bigint, sum double"
    )
    gram = np.zeros((n_dims, n_dims))
    for flat_index, total in partials.groupBy("at").sum("sum").collect():
        gram.flat[flat_index] = total
    return gram


def _as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_dims)
