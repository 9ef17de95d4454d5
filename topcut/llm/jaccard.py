"""Exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

Let A be the binary matrix of distinct texts by shingles. A times its transpose gives all pairwise
intersection sizes. Only blocks in which a pair can reach the threshold t are computed:

1. Aggregate column sums across row blocks. Drop columns with a single entry, since they cannot
   contribute to an overlap.
2. Prune rows of size n with fewer than t * n remaining columns, the minimum required overlap. Any
   match for a surviving row must share one of its rarest columns (prefix filtering).
3. Deduplicate rows with the same size and remaining columns, since they have the same matches.
4. Group similar rows into blocks of bounded size. A row probes another block only if that block
   has one of its prefix columns in a prefix, and a size between t * n and n / t (length filtering).
5. Multiply each block with itself and with its probe rows, in chunks of bounded size.

Counting links within a near-duplicate cluster requires multiplying every pair of its blocks. When
only connected components are needed, block pairs within a known component are skipped.

Shingles are compared by 64-bit hashes, and texts by 128-bit digests.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topcut.llm.corpus import lengths_to_offsets, encode_utf8, with_surrogate_key
from topcut.llm.incidence import Block, count_overlaps, hash_shingles
from topcut.llm.links import (
    SUMMARY_SCHEMA,
    find_link_components,
    resolve_links,
    summarise_links,
)
from topcut.operators.joins import skew_aware_join
from topcut.session import get_shuffle_partitions
from topcut.sources.scratch import materialize

_DIGEST_BYTES = 16
_SUMS_SCHEMA = "column_block bigint, row_block bigint, fingerprints binary, sums binary"
_LEVELS_SCHEMA = "column_block bigint, row_block bigint, levels binary"
_ROW_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "profile": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "anchor": pa.int64(),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose Jaccard similarity is at least `threshold`.

    Texts are compared as sets of `shingle_words`-word shingles. The other settings limit task
    memory and never affect the result: the bytes of text per row block, and the nonzero cells and
    rows on each side of a tile multiplication.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    row_block_bytes: int = 1 << 22
    tile_cells: int = 1 << 19
    tile_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, numerator, denominator):
        """Check whether numerator / denominator meets the threshold, using integer arithmetic."""
        threshold = self.exact_threshold
        return numerator * threshold.denominator >= denominator * threshold.numerator


def link_documents(
    documents: DataFrame, join: JaccardJoin = JaccardJoin(), count_links: bool = True
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    `component_id` is the smallest id in the document's connected component, including its own.
    `n_links` is the number of other rows it links to directly. The threshold is inclusive. Setting
    `count_links` to False omits `n_links` and is much cheaper for large near-duplicate clusters.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size produces one shingle. Null or blank texts produce none and never link, even to each other.
    Repeated rows count as exact duplicates. Rows that share an id are still compared by their own
    texts. Rows with a null id link normally but never supply a component's id. Other columns are
    ignored.
    """
    doc_digests = materialize(
        documents.select(
            "doc_id", _text_digest_column(), octet_length("text").alias("n_bytes")
        )
    )
    duplicate_counts = materialize(
        doc_digests.groupBy("digest", "n_bytes").agg(
            count("*").alias("n_copies"), F.min("doc_id").alias("first_copy")
        )
    )
    n_bytes = duplicate_counts.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(
        ceil(n_bytes / join.row_block_bytes),
        get_shuffle_partitions(documents.sparkSession),
    )
    texts = materialize(_build_pruned_rows(documents, n_blocks, join)).join(
        duplicate_counts, "digest"
    )

    profiles = _build_profiles(texts, join)
    blocks = _assign_blocks(profiles, join)
    if count_links or blocks.where("block.band != 0").isEmpty():
        summaries = _compute_block_links(
            blocks, _build_postings(blocks), _build_postings(blocks), join
        )
    else:
        summaries = _find_spanning_links(profiles, blocks, join)
    nodes = profiles.select("profile", "node", "n_rows", "first_id", "links_itself")
    text_links = skew_aware_join(
        texts, resolve_links(nodes, summaries), "profile", "left"
    )

    is_empty = zeroifnull("n_shingles") == 0
    group_size = when(col("links_itself"), col("n_rows")).otherwise(col("n_copies"))
    doc_links = skew_aware_join(doc_digests, text_links, "digest", "left").select(
        "doc_id",
        zeroifnull("n_shingles").alias("n_shingles"),
        when(is_empty, col("doc_id"))
        .when(col("links_itself") | (col("n_links") > 0), col("component_id"))
        .otherwise(col("first_copy"))
        .alias("component_id"),
        when(is_empty, 0)
        .otherwise(group_size - 1 + zeroifnull("n_links"))
        .alias("n_links"),
    )
    return doc_links if count_links else doc_links.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per `link_documents` component.

    The row with the smallest id is kept, with nulls sorted last. Null and blank texts are all kept.
    """
    keyed_rows = with_surrogate_key(documents)
    texts = keyed_rows.select(col("identity").alias("doc_id"), "row.text")
    doc_links = link_documents(texts, join, count_links=False)
    duplicate_ids = doc_links.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return keyed_rows.join(
        materialize(duplicate_ids.toDF("identity")), "identity", "left_anti"
    ).select("row.*")


def _text_digest_column() -> Column:
    return unhex(F.left(sha2("text", 256), lit(2 * _DIGEST_BYTES))).alias("digest")


def _compute_digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:_DIGEST_BYTES]


def _build_pruned_rows(
    documents: DataFrame, n_blocks: int, join: JaccardJoin
) -> DataFrame:
    """Return each distinct text's size and, if it can link, its shared shingles (steps 1 and 2).

    Texts are deduplicated map-side and shuffled once, and the shuffle output is read twice. Each
    row block emits one sum per column, so even a very common shingle does not create a hot key.
    """
    blocks = (
        documents.where(col("text").isNotNull())
        .groupBy(pmod(xxhash64("text"), n_blocks).alias("row_block"))
        .agg(collect_set("text").alias("texts"))
    )
    frequency_levels = (
        blocks.mapInArrow(partial(_compute_column_sums, n_blocks, join), _SUMS_SCHEMA)
        .groupBy("column_block")
        .applyInArrow(_compute_frequency_levels, _LEVELS_SCHEMA)
        .groupBy("row_block")
        .agg(
            sort_array(collect_list(struct("column_block", "levels"))).alias("replies")
        )
        .select("row_block", "replies.levels")
    )
    blocks_with_levels = blocks.join(frequency_levels, "row_block", "left")
    return blocks_with_levels.mapInArrow(
        partial(_prune_batches, n_blocks, join), from_arrow_schema(_ROW_SCHEMA)
    )


def _encode_columns(shingle_sets: list[np.ndarray], n_blocks: int) -> np.ndarray:
    """Encode each shingle as its column block (high 32 bits) and fingerprint (low 32 bits).

    Collisions only overestimate column frequencies, which reduces pruning but never loses a match.
    """
    hashes = np.concatenate(shingle_sets)
    return ((hashes >> 32) % n_blocks) << 32 | hashes & 0xFFFFFFFF


def _compute_column_sums(
    n_blocks: int, join: JaccardJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_block, texts in zip(batch["row_block"], batch["texts"]):
            shingle_sets = [
                hash_shingles(text, join.shingle_words)
                for text in encode_utf8(texts.values)
            ]
            codes, sums = np.unique(
                _encode_columns(shingle_sets, n_blocks), return_counts=True
            )
            column_blocks, starts = np.unique(codes >> 32, return_index=True)
            yield pa.record_batch(
                {
                    "column_block": column_blocks.astype(np.int64),
                    "row_block": pa.repeat(row_block, len(starts)),
                    "fingerprints": _pack_segments(codes.astype(np.uint32), starts),
                    "sums": _pack_segments(sums.astype(np.uint32), starts),
                }
            )


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Return each fingerprint's frequency level, ceil(log2(total count)), in input order."""
    fingerprints = requests["fingerprints"].to_pylist()
    sums = np.frombuffer(b"".join(requests["sums"].to_pylist()), np.uint32)
    _, columns = np.unique(
        np.frombuffer(b"".join(fingerprints), np.uint32), return_inverse=True
    )
    levels = np.ceil(np.log2(np.bincount(columns, sums))).astype(np.int8)[columns]
    starts = lengths_to_offsets(
        [len(segment) // sums.itemsize for segment in fingerprints]
    )[:-1]
    block_keys = requests.select(["column_block", "row_block"])
    return block_keys.append_column("levels", _pack_segments(levels, starts))


def _pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [segment.tobytes() for segment in np.split(values, starts)[1:]], pa.binary()
    )


def _prune_batches(
    n_blocks: int, join: JaccardJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    threshold = join.exact_threshold
    for batch in batches:
        for block, packed_levels in zip(batch["texts"], batch["levels"]):
            texts = encode_utf8(block.values)
            shingle_sets = [hash_shingles(text, join.shingle_words) for text in texts]
            _, columns = np.unique(
                _encode_columns(shingle_sets, n_blocks), return_inverse=True
            )
            levels = np.frombuffer(b"".join(packed_levels.as_py() or []), np.int8)[
                columns
            ]
            levels_by_text = np.split(
                levels,
                lengths_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1],
            )
            rows = [
                _build_pruned_row(*row, threshold)
                for row in zip(texts, shingle_sets, levels_by_text)
            ]
            yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)


def _build_pruned_row(
    text: bytes, shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict:
    row = {"digest": _compute_digest(text), "n_shingles": len(shingles)}
    overlap_slack = np.count_nonzero(levels) - ceil(threshold * len(shingles))
    if overlap_slack < 0 or not len(shingles):
        return row
    shared = shingles[levels > 0].view(np.int64)
    levels = levels[levels > 0]
    prefix = np.argsort(levels, kind="stable")[: overlap_slack + 1]
    # The anchor (blocking key) is the minimum hash among shingles about as frequent as the last
    # prefix shingle, so near duplicates usually share it. Boilerplate is more frequent than that,
    # so it does not put unrelated rows in the same block.
    is_anchor_candidate = np.abs(levels - levels[prefix[-1]]) <= 1
    return row | {
        "profile": _compute_digest(len(shingles).to_bytes(8) + shared.tobytes()),
        "shared": shared.tobytes(),
        "prefix": shared[prefix],
        "anchor": shared[is_anchor_candidate].min(),
    }


def _build_profiles(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Deduplicate pruned rows, giving each a `node` id and a `load` for block sizing (step 3)."""
    n_shared = floor(length("shared") / 8)
    return materialize(
        texts.where(col("profile").isNotNull())
        .groupBy("profile", "n_shingles", "shared", "prefix", "anchor")
        .agg(F.sum("n_copies").alias("n_rows"), F.min("first_copy").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
        .withColumn(
            "load", greatest(n_shared, lit(ceil(join.tile_cells / join.tile_rows)))
        )
        .withColumn(
            "links_itself", join.reaches(n_shared, 2 * col("n_shingles") - n_shared)
        )
    )


def _assign_blocks(profiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add `block` by hash-partitioning each anchor's rows into enough bands for their load."""
    anchor_loads = profiles.groupBy("anchor").agg(F.sum("load").alias("anchor_load"))
    band = -pmod(xxhash64("profile"), F.ceil(col("anchor_load") / join.tile_cells))
    # Order blocks by anchor load first, so that small groups probe large ones and not the reverse.
    # Band 0 sorts last within an anchor, so all of the anchor's other bands probe it.
    block = struct("anchor_load", "anchor", band.alias("band"))
    return materialize(
        skew_aware_join(profiles, anchor_loads, "anchor").withColumn("block", block)
    )


def _build_postings(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "node", "block", "load", "n_shingles", explode("prefix").alias("column")
    )


def _find_spanning_links(
    profiles: DataFrame, blocks: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Find a subset of links with the same connected components as the full graph.

    The first pass probes only one band per anchor, which connects most of a large cluster. The
    second pass uses each large component as an anchor and skips block pairs within it.
    """
    postings = _build_postings(blocks)
    initial_links = materialize(
        _compute_block_links(blocks, postings, postings.where("block.band = 0"), join)
    )
    labelled = materialize(
        profiles.join(find_link_components(initial_links), "node", "left")
    )
    component_loads = labelled.groupBy("component").agg(F.sum("load").alias("total"))
    large_components = component_loads.where(col("total") > join.tile_cells)
    in_large_component = col("total").isNotNull()
    anchor = when(in_large_component, xxhash64("component")).otherwise(col("anchor"))
    blocks = _assign_blocks(
        skew_aware_join(labelled, large_components, "component", "left").withColumn(
            "anchor", anchor
        ),
        join,
    )

    postings = _build_postings(blocks)
    last_anchors = postings.groupBy("column").agg(
        F.max("block")["anchor"].alias("last_anchor")
    )
    outbound_postings = skew_aware_join(
        _build_postings(blocks.where(in_large_component)), last_anchors, "column"
    ).where(col("block.anchor") != col("last_anchor"))
    probe_postings = _build_postings(blocks.where(~in_large_component)).unionByName(
        outbound_postings.drop("last_anchor")
    )
    return initial_links.union(
        _compute_block_links(blocks, probe_postings, postings, join)
    )


def _compute_block_links(
    blocks: DataFrame, visiting: DataFrame, hosting: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Compute links within each block, and across blocks for rows with matching postings.

    `visiting` holds the probe-side postings, and `hosting` holds the index-side postings.
    """
    tiles = _tiles(blocks, visiting, hosting, join).groupBy("host", "chunk")
    return tiles.applyInArrow(lambda tile: _multiply_tile(tile, join), SUMMARY_SCHEMA)


def _tiles(
    blocks: DataFrame, visiting: DataFrame, hosting: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build tiles from each `host` block's resident rows and one `chunk` of probe rows (step 4)."""
    size = col("n_shingles")
    inverted_index = hosting.groupBy("column", col("block").alias("host")).agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest")
    )
    candidates = materialize(
        visiting.join(inverted_index, "column")
        .where(col("host") > col("block"))
        .where(join.reaches(size, col("smallest")) & join.reaches(col("largest"), size))
        .select("node", "load", "host")
        .distinct()
    )
    chunk_counts = candidates.groupBy("host").agg(
        F.ceil(F.sum("load") / join.tile_cells).alias("n_chunks")
    )
    probe_rows = skew_aware_join(candidates, chunk_counts, "host").select(
        "node", "host", pmod(xxhash64("node"), "n_chunks").alias("chunk")
    )
    block_assignments = blocks.select("node", col("block").alias("host"))
    resident_rows = skew_aware_join(
        block_assignments, chunk_counts, "host", "left"
    ).select(
        "node", "host", explode(sequence(lit(0), coalesce("n_chunks", lit(1)) - 1))
    )
    is_resident = (col("host") == col("block")).alias("is_resident")
    tile_rows = probe_rows.union(resident_rows).join(blocks, "node")
    return tile_rows.select(
        "host", "chunk", is_resident, "node", "n_rows", size, "shared"
    )


def _multiply_tile(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    """Compute a tile's links (step 5). A block's first chunk also self-joins its resident rows."""
    shingle_sets = [
        np.frombuffer(shared, np.int64) for shared in tile["shared"].to_pylist()
    ]
    sizes = tile["n_shingles"].to_numpy()
    is_resident = tile["is_resident"].to_numpy()
    right = np.flatnonzero(is_resident)
    left = np.flatnonzero(~is_resident | (tile["chunk"].to_numpy() == 0))
    if not len(left) or len(shingle_sets) == 1:
        return summarise_links(tile, left[:0], right[:0])
    overlaps = count_overlaps(
        *(Block.of([shingle_sets[row] for row in side]) for side in (left, right))
    )
    is_linked = join.reaches(overlaps, sizes[left, None] + sizes[right] - overlaps)
    left_idx, right_idx = np.nonzero(
        is_linked & (~is_resident[left, None] | (left[:, None] < right))
    )
    return summarise_links(tile, left[left_idx], right[right_idx])
