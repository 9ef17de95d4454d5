"""Aggregate per-tile links into link counts and connected components without a global edge list.

A cluster of n near duplicates has about n * n / 2 links. Each tile instead emits at most one row
per node, with the number of rows it links to and the smallest node id in its tile-local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, zeroifnull

from topcut.operators.graph import connected_components
from topcut.operators.joins import skew_aware_join
from topcut.sources.scratch import materialize

SUMMARY_SCHEMA = "node bigint, leader bigint, n_links bigint"


def summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate a tile's links into one row per linked node.

    `left` and `right` list each link once, as row indices into a tile with `node` and `n_rows`.
    """
    nodes = tile["node"].to_numpy()
    weights = tile["n_rows"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, weights[right])
    np.add.at(n_links, right, weights[left])
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = nodes[order][
        _find_component_roots(len(nodes), ranks[left], ranks[right])[ranks]
    ]
    return pa.table({"node": nodes, "leader": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, using hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parents


def find_link_components(summaries: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one link."""
    return connected_components(summaries.select("node", "leader").toDF("a", "b"))


def resolve_links(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to each node.

    `n_links` counts the linked rows that belong to other nodes. `component_id` is the smallest
    `first_id` in the node's connected component.
    """
    summaries = materialize(summaries)
    components = find_link_components(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = materialize(
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", zeroifnull("n_links"))
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_join(labelled_nodes, component_ids, "component").drop("component")
