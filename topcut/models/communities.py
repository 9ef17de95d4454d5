"""Community detection: groups of players who frequently enter the same tournaments."""

from collections.abc import Iterable
from hashlib import sha256
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from topcut.operators.joins import skew_aware_join
from topcut.operators.ordering import with_position
from topcut.sources.inputs import read_table
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES

# Majority-vote label propagation is a fast initialization but would converge to one giant
# community. Later passes maximize modularity, which corrects link counts for community size.
LABEL_PROPAGATION_PASSES = 2

# Target entries per block. Blocks shrink, down to the minimum, if cores would otherwise be idle.
ENTRIES_PER_BLOCK = 2_000_000
MIN_ENTRIES_PER_BLOCK = 100_000

# A node is a player or a tournament. Its id is its block id followed by an index of this many bits.
LOCAL_INDEX_BITS = 32


def player_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities of players who frequently enter the same tournaments.

    Each tournament starts in its own community. Players and tournaments then alternately adopt
    the dominant community among their neighbours until no player's assignment changes (Barber,
    "Modularity and community detection in bipartite networks", 2007). The algorithm runs on the
    bipartite graph of entries, so it never generates player pairs.

    Returns one row per player with `community_id` (the id of the community's seed tournament),
    `community_size`, `n_events` and `home_share` (the fraction of those events in the community).
    """
    return find_communities(read_table(spark, source, APPEARANCES))


def find_communities(
    appearances: DataFrame, band_entries: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Return one row per player name with its community.

    Entries are partitioned once into player blocks and once into tournament blocks, and are not
    shuffled again. Each pass shuffles only community labels, one per node and block in which it
    has a neighbour, and broadcasts the entry count of each remaining community.
    """
    spark = appearances.sparkSession
    entries = materialize(appearances.select("event_id", "player_name").distinct())
    n_entries = entries.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_entries / MIN_ENTRIES_PER_BLOCK)
    )
    n_blocks = max(1, parallelism, ceil(n_entries / band_entries))

    # Ties go to the highest label. Order labels by hash to avoid favouring the oldest tournament.
    events = materialize(entries.groupBy("event_id").agg(count("*").alias("n_links")))
    events = with_position(events, xxhash64("event_id"), "event_id")
    events = materialize(events.withColumnRenamed("sort_position", "scene"))
    local_index = dense_rank().over(Window.partitionBy("band").orderBy("player_name"))
    links = materialize(
        entries.join(events, "event_id", "left")
        .withColumn("band", pmod(xxhash64("player_name"), n_blocks).cast("int"))
        .repartitionById(n_blocks, "band")
        .select(
            "player_name",
            "n_links",
            count("*")
            .over(Window.partitionBy("band", "player_name"))
            .alias("n_events"),
            _encode_node_id(col("band"), local_index).alias("player"),
            _encode_node_id(col("scene") % n_blocks, col("scene")).alias("event"),
        )
        .dropna()
    )
    players = _assign_player_communities(
        spark,
        _build_node_blocks(links.select("player", "event", "n_events"), n_blocks),
        _build_node_blocks(links.select("event", "player", "n_links"), n_blocks),
        n_entries,
    )

    sizes = players.groupBy("scene").agg(count("*").alias("community_size"))
    communities = sizes.join(
        events.select("scene", col("event_id").alias("community_id")), "scene"
    )
    named_players = players.join(
        links.select("player", "player_name").distinct(), "player"
    )
    return skew_aware_join(named_players, communities, "scene").select(
        "player_name",
        "community_id",
        "community_size",
        col("n_links").alias("n_events"),
        (col("n_inside") / col("n_links")).alias("home_share"),
    )


class _NodeBlock(NamedTuple):
    """A block of nodes from one side of the bipartite graph, sorted by id, with all their links.

    For each link, `own` indexes into `nodes` and `other` into the block's sorted distinct
    neighbours. `audiences` maps each block of the other side to the indices of nodes linked to it.
    """

    nodes: np.ndarray
    n_links: np.ndarray
    own: np.ndarray
    other: np.ndarray
    audiences: dict[int, np.ndarray]


class _BlockAssignment(NamedTuple):
    """Community labels, intra-community link counts and outgoing messages for a block's nodes."""

    nodes: np.ndarray
    n_links: np.ndarray
    scenes: np.ndarray
    n_inside: np.ndarray
    news: dict[int, np.ndarray]


def _encode_node_id(block_id: Column, local_index: Column) -> Column:
    return shiftleft(block_id.cast("bigint"), LOCAL_INDEX_BITS) + local_index


def _build_node_blocks(links: DataFrame, n_blocks: int) -> RDD:
    """Build an RDD of (block id, block) pairs from (node, neighbour, node entry count) rows."""
    columns = links.columns

    def pack_columns(table: pa.Table) -> pa.Table:
        return pa.table({name: [table[name].to_numpy().tobytes()] for name in columns})

    return (
        links.withColumn("band", shiftright(columns[0], LOCAL_INDEX_BITS).cast("int"))
        .repartitionById(n_blocks, "band")
        .groupBy("band")
        .applyInArrow(pack_columns, ", ".join(f"{name} binary" for name in columns))
        .rdd.map(_index_block)
        .partitionBy(n_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _index_block(packed: Row) -> tuple[int, _NodeBlock]:
    ids, neighbours, n_links = (np.frombuffer(column, np.int64) for column in packed)
    nodes, first_idx, src_idx = np.unique(ids, return_index=True, return_inverse=True)
    dst_idx = np.unique(neighbours, return_inverse=True)[1]
    pairs = np.unique((neighbours >> LOCAL_INDEX_BITS << LOCAL_INDEX_BITS) + src_idx)
    dst_blocks, offsets = np.unique(pairs >> LOCAL_INDEX_BITS, return_index=True)
    routes = dict(
        zip(dst_blocks.tolist(), np.split(pairs.astype(np.uint32), offsets[1:]))
    )
    block = _NodeBlock(
        nodes,
        n_links[first_idx],
        src_idx.astype(np.uint32),
        dst_idx.astype(np.uint32),
        routes,
    )
    return int(nodes[0] >> LOCAL_INDEX_BITS), block


def _assign_player_communities(
    spark: SparkSession, players: RDD, events: RDD, n_entries: int
) -> DataFrame:
    """Alternately update tournament and player assignments until the players' converge."""
    assignments = events.mapValues(
        lambda block: _build_assignment(block, block.nodes, block.n_links)
    )
    try:
        for side in [players, *[events, players] * (LABEL_PROPAGATION_PASSES - 1)]:
            assignments = _update_assignments(side, assignments, None, n_entries)
        prev_digest, (volumes, digest) = None, _summarize_assignments(assignments)
        # This terminates: each move increases modularity, or keeps it and wins a fixed tie-break.
        while digest != prev_digest:
            prev_digest = digest
            for side in (events, players):
                prev_assignments, volumes_bc = (
                    assignments,
                    spark.sparkContext.broadcast(volumes),
                )
                assignments = _update_assignments(
                    side, prev_assignments, volumes_bc, n_entries
                )
                volumes, digest = _summarize_assignments(assignments)
                prev_assignments.unpersist()
                volumes_bc.unpersist()
        rows = assignments.values().flatMap(
            lambda assignment: zip(*(field.tolist() for field in assignment[:4]))
        )
        schema = "player bigint, n_links bigint, scene bigint, n_inside bigint"
        return materialize(spark.createDataFrame(rows, schema, verifySchema=False))
    finally:
        for cached_rdd in (assignments, players, events):
            cached_rdd.unpersist()


def _summarize_assignments(
    assignments: RDD,
) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Compute and persist the assignments. Return entry counts per community and a digest."""

    def summarize_block(assignment: _BlockAssignment) -> tuple:
        digest = sha256(
            assignment.nodes.tobytes() + assignment.scenes.tobytes()
        ).digest()
        return _sum_by_key(assignment.scenes, assignment.n_links), int.from_bytes(
            digest
        )

    def merge_summaries(left: tuple, right: tuple) -> tuple:
        return (
            _sum_by_key(*map(np.concatenate, zip(left[0], right[0]))),
            left[1] ^ right[1],
        )

    zero_value = (np.empty(0, np.uint32), np.empty(0, np.int64)), 0
    summaries = (
        assignments.persist(StorageLevel.MEMORY_AND_DISK).values().map(summarize_block)
    )
    return summaries.treeAggregate(zero_value, merge_summaries, merge_summaries)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(key_idx, values).astype(np.int64)


def _update_assignments(
    blocks: RDD, neighbours: RDD, volumes_bc: Broadcast | None, n_entries: int
) -> RDD:
    """Assign each node to the community it has the most links to.

    If `volumes_bc` is given, subtract the links expected by chance, using exact integer arithmetic.
    """

    def assign_block(
        block: _NodeBlock, messages: Iterable[tuple[int, np.ndarray]]
    ) -> _BlockAssignment:
        neighbour_labels = np.concatenate(
            [labels for _, labels in sorted(messages, key=lambda item: item[0])]
        )
        vote_keys = (block.own.astype(np.int64) << LOCAL_INDEX_BITS) + neighbour_labels[
            block.other
        ]
        vote_keys, votes = np.unique(vote_keys, return_counts=True)
        node = vote_keys >> LOCAL_INDEX_BITS
        label = vote_keys.astype(np.uint32)
        gain = votes
        if volumes_bc:
            labels, volumes = volumes_bc.value
            gain = (
                votes * n_entries
                - block.n_links[node] * volumes[np.searchsorted(labels, label)]
            )
        max_gain = np.maximum.reduceat(gain, np.flatnonzero(np.diff(node, prepend=-1)))
        tied_idx = np.flatnonzero(gain == max_gain[node])
        best_idx = tied_idx[np.diff(node[tied_idx], append=-1) != 0]
        return _build_assignment(block, label[best_idx], votes[best_idx])

    n_blocks = blocks.getNumPartitions()
    messages = neighbours.flatMap(
        lambda kv: [(dst, (kv[0], labels)) for dst, labels in kv[1].news.items()]
    )
    # Both RDDs are co-partitioned, so the cogroup does not shuffle the blocks.
    cogrouped = blocks.cogroup(messages.partitionBy(n_blocks), n_blocks)
    return cogrouped.mapValues(lambda groups: assign_block(*groups[0], groups[1]))


def _build_assignment(
    block: _NodeBlock, labels: np.ndarray, n_inside: np.ndarray
) -> _BlockAssignment:
    labels = labels.astype(np.uint32)
    messages = {dst: labels[node_idx] for dst, node_idx in block.audiences.items()}
    return _BlockAssignment(block.nodes, block.n_links, labels, n_inside, messages)
