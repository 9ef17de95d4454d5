"""Algorithms on undirected graphs, represented as edge lists with endpoints `a` and `b`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topcut.sources.scratch import IterationCheckpoint, materialize

MAX_PAGE_RANK_ITERATIONS = 200
PASSES_IN_NODE_ORDER = 2


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    pairs = array(
        struct("a", "b"), struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        inline(pairs), *(col for col in edges.columns if col not in ("a", "b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a representative node of its `component`.

    Each iteration contracts every node into the lowest-hashing of itself and its neighbours
    (Bögeholz et al., "In-database connected component analysis", 2020). The graph shrinks by a
    constant factor each time, so even a long chain takes only O(log n) iterations. The first
    iterations compare node IDs instead, which contracts a star centred on its lowest ID at once.
    """
    mappings, checkpoint = [], IterationCheckpoint()
    edges = checkpoint.store(edges.filter(F.col("a") != F.col("b")))
    while not mappings or not edges.isEmpty():
        mapping = materialize(_select_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = checkpoint.store(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return (
            F.col(column)
            if seed < PASSES_IN_NODE_ORDER
            else xxhash64(lit(seed), column)
        )

    min_endpoint = when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", sort_key("leader")).alias("leader"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with `n_neighbours` and its weighted PageRank as `share`.

    With probability `damping`, the random walk follows an edge chosen in proportion to `weight`.
    Otherwise, and always from a dangling node, it teleports to any node. The unnormalised ranks
    solve x - damping * transition(x) = 1. This system is symmetric when nodes are weighted by
    1 / degree, so conjugate gradient solves it in far fewer edge scans than power iteration. The
    largest residual bounds every node's relative error and must fall below `tolerance`.
    """
    edges = symmetrize_edges(materialize(edges))
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("degree"), count("*").alias("n_neighbours")
    )
    checkpoint = IterationCheckpoint()
    state = checkpoint.store(
        nodes.join(degrees, "node", "left")
        .fillna({"degree": 1, "n_neighbours": 0})
        .withColumns({"x": lit(0.0), "residual": lit(1.0), "direction": lit(1.0)})
    )
    x, residual, direction, matvec = map(F.col, ("x", "residual", "direction", "image"))

    def weighted_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / F.col("degree"))

    for _ in range(MAX_PAGE_RANK_ITERATIONS):
        flow = (direction / F.col("degree")).alias("flow")
        outflow = state.select(F.col("node").alias("a"), flow)
        inflow = (
            edges.join(outflow, "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.sum(F.col("flow") * F.col("weight")).alias("inflow"))
        )
        state = checkpoint.store(
            state.join(inflow, "node", "left")
            .withColumn("image", direction - damping * zeroifnull("inflow"))
            .drop("inflow")
        )
        stats = state.agg(
            F.max(F.abs(residual)).alias("error"),
            F.sum(x).alias("total"),
            weighted_dot(residual, residual).alias("residual"),
            weighted_dot(direction, matvec).alias("curvature"),
            weighted_dot(residual, matvec).alias("overlap"),
            weighted_dot(matvec, matvec).alias("image"),
        ).first()
        if stats.error is None or stats.error < tolerance:
            return state.select(
                "node", "n_neighbours", (x / (stats.total or 1.0)).alias("share")
            )
        step = stats.residual / stats.curvature
        beta = (step * stats.image - stats.overlap) / stats.curvature
        state = state.withColumns(
            {"x": x + step * direction, "residual": residual - step * matvec}
        )
        state = state.withColumn("direction", residual + beta * direction)
    raise RuntimeError(f"page rank did not reach a tolerance of {tolerance}")
