"""Distributed ridge regression on indicator terms."""

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit, pmod, when, xxhash64

from topcut.operators.joins import broadcast_if_small
from topcut.operators.ordering import with_position
from topcut.sources.scratch import materialize

TOLERANCE = 1e-7
MAX_ITERATIONS = 1000
BLOCK_ENTRIES = 250_000


def fit_additive_effects(
    entries: DataFrame,
    penalty: float,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    group: str | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Fit a ridge regression that models each case's outcome as the sum of its term effects.

    `entries` has one row per case and term: `case_id`, the case's `outcome`, and the columns that
    identify the term, all non-null. Returns one row per term, with `n_cases`, `mean_outcome` and
    `effect`. The effects minimise the sum of squared errors plus `penalty` times the sum of squared
    effects. Each is guaranteed to be within `tolerance` of the exact solution; `RuntimeError` is
    raised if the fit does not converge.

    `group` optionally names a column that assigns each case to one group, or to none if null.
    Group effects are fitted and penalised like term effects, but are not returned.

    Entries are shuffled once, into blocks of whole groups. Given the term effects, each block can
    compute its group effects in closed form, so conjugate gradient only solves for the terms. Each
    iteration broadcasts one value per term and sums the per-block results. A group too large for
    one block is split across all blocks and treated as an extra term.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only under a positive penalty")
    spark = entries.sparkSession
    term_cols = [
        name for name in entries.columns if name not in ("case_id", "outcome", group)
    ]
    terms = entries.groupBy(*term_cols).agg(
        count("*").alias("n_cases"), avg("outcome").alias("mean_outcome")
    )
    terms = with_position(materialize(terms), *term_cols).withColumnRenamed(
        "sort_position", "_term"
    )
    terms = materialize(terms.withColumn("_term", (col("_term") - 1).cast("int")))
    counts = (
        terms.select("_term", "n_cases")
        .toArrow()
        .sort_by("_term")["n_cases"]
        .to_numpy()
    )
    if not len(counts):
        return terms.drop("_term").withColumn("effect", lit(0.0))

    entries = entries.withColumn(
        "_group", col(group) if group else lit(None).cast("int")
    )
    hot_groups = entries.dropna(subset="_group").groupBy("_group").count()
    hot_groups = [
        key for key, _ in hot_groups.filter(col("count") > block_entries).collect()
    ]
    is_split = col("_group").isNull() | col("_group").isin(hot_groups)
    row_hash = when(is_split, xxhash64("case_id")).otherwise(xxhash64("_group"))
    n_blocks = ceil(counts.sum() / block_entries)
    packed = materialize(
        entries.join(broadcast_if_small(terms.select(*term_cols, "_term")), term_cols)
        .select(
            pmod(row_hash, n_blocks).alias("block"),
            "case_id",
            "outcome",
            "_group",
            "_term",
        )
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: _pack_block(table, hot_groups, len(counts), penalty),
            ", ".join(f"{name} binary" for name in _Block._fields),
        )
    )
    blocks = packed.coalesce(spark.sparkContext.defaultParallelism).rdd.map(
        _unpack_block
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        effects = _solve(
            blocks, len(counts) + len(hot_groups), penalty, tolerance, max_iterations
        )
    finally:
        blocks.unpersist()
    effects = pa.table(
        {"_term": np.arange(len(effects), dtype=np.int32), "effect": effects}
    )
    return terms.join(spark.createDataFrame(effects), "_term").drop("_term")


class _Block(NamedTuple):
    """A block of the sparse design matrix.

    Holds case and term indices per entry, outcome and group per case, and shrinkage per group.
    """

    cases: np.ndarray
    terms: np.ndarray
    outcomes: np.ndarray
    groups: np.ndarray
    shrinkage: np.ndarray

    def fitted(self, effects: np.ndarray) -> np.ndarray:
        return np.bincount(self.cases, effects[self.terms])

    def by_term(self, values: np.ndarray, n_terms: int) -> np.ndarray:
        """Subtract group effects from the per-case `values` and sum the residuals by term."""
        residuals = (
            values - (np.bincount(self.groups, values) * self.shrinkage)[self.groups]
        )
        return np.bincount(self.terms, residuals[self.cases], n_terms)


_BLOCK_TYPES = (np.int32, np.int32, np.float64, np.int32, np.float64)


def _pack_block(
    entries: pa.Table, hot_groups: list, n_terms: int, penalty: float
) -> pa.Table:
    cases = pc.index_in(entries["case_id"], entries["case_id"].unique()).to_numpy()
    case_rows = entries.take(np.unique(cases, return_index=True)[1])
    group_ids = case_rows["_group"].unique()
    groups = pc.index_in(case_rows["_group"], group_ids).to_numpy()
    hot_idx = (
        pc.index_in(group_ids, pa.array(hot_groups, group_ids.type))
        .fill_null(-1)
        .to_numpy()
    )
    is_local_group = group_ids.is_valid().to_numpy(zero_copy_only=False) & (hot_idx < 0)
    hot_cases = np.flatnonzero(hot_idx[groups] >= 0)
    block = _Block(
        np.concatenate([cases, hot_cases]),
        np.concatenate(
            [entries["_term"].to_numpy(), n_terms + hot_idx[groups[hot_cases]]]
        ),
        case_rows["outcome"].to_numpy(),
        groups,
        is_local_group / (np.bincount(groups) + penalty),
    )
    columns = [
        [values.astype(dtype).tobytes()] for values, dtype in zip(block, _BLOCK_TYPES)
    ]
    return pa.table(dict(zip(_Block._fields, columns)))


def _unpack_block(row: Row) -> _Block:
    return _Block(*map(np.frombuffer, row, _BLOCK_TYPES))


def _solve(
    blocks: RDD, n_terms: int, penalty: float, tolerance: float, max_iterations: int
) -> np.ndarray:
    def sum_blocks(func: Callable[[_Block], np.ndarray]) -> np.ndarray:
        return blocks.map(func).treeAggregate(0, np.add, np.add)

    by_term = partial(_Block.by_term, n_terms=n_terms)

    def compute_matvec(x: np.ndarray) -> np.ndarray:
        x_bc = blocks.context.broadcast(x)
        try:
            return (
                sum_blocks(lambda block: by_term(block, block.fitted(x_bc.value)))
                + penalty * x
            )
        finally:
            x_bc.destroy()

    diagonal = (
        sum_blocks(lambda block: np.bincount(block.terms, minlength=n_terms)) + penalty
    )
    residual = sum_blocks(lambda block: by_term(block, block.outcomes))
    effects = np.zeros(n_terms)
    direction = np.zeros(n_terms)
    prev_rho = np.inf
    for _ in range(max_iterations):
        # Every eigenvalue of the system is at least `penalty`, so this ratio bounds the error.
        if np.linalg.norm(residual) / penalty <= tolerance:
            return effects
        preconditioned = residual / diagonal
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        matvec = compute_matvec(direction)
        step = rho / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
    raise RuntimeError(
        f"the effects have not settled after {max_iterations} iterations"
    )
