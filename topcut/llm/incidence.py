"""Sparse blocks of a binary document-shingle incidence matrix, and block multiplication."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from topcut.llm.corpus import lengths_to_offsets

PANEL_COLUMNS = 1024
# Cost of one scatter-add relative to one cell of a dense matrix product.
SCATTER_COST = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit word shingle hashes. Text shorter than a shingle forms one."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    width = min(shingle_size, len(words))
    shingles = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + len(shingles)]
        )
    return _deduplicate_sorted(np.sort(shingles))


@dataclass(frozen=True)
class Block:
    """A block of binary matrix rows in sparse coordinate (COO) format, sorted by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, shingle_sets: Sequence[np.ndarray]) -> "Block":
        columns = np.concatenate(shingle_sets)
        rows = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        order = np.argsort(columns)
        return cls(len(shingle_sets), rows[order], columns[order])

    def restricted_to(self, selected_columns: np.ndarray) -> "Block":
        """Return a block of only `selected_columns` (which must be sorted), reindexed from 0."""
        start = np.searchsorted(self.columns, selected_columns[0])
        end = np.searchsorted(self.columns, selected_columns[-1], "right")
        new_indices = np.searchsorted(selected_columns, self.columns[start:end])
        is_selected = selected_columns[new_indices] == self.columns[start:end]
        return Block(
            self.n_rows, self.rows[start:end][is_selected], new_indices[is_selected]
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.n_rows, self.columns[-1] + 1), np.float32)
        matrix[self.rows, self.columns] = 1
        return matrix


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. the matrix product `left @ right.T`.

    The product is accumulated over panels of the columns common to both blocks. Sparse columns
    scatter-add their outer products; dense columns, typical of near-duplicates, use dense matrix
    multiplication.
    """
    overlaps = np.zeros((left.n_rows, right.n_rows), np.int64)
    common_columns = np.intersect1d(
        _deduplicate_sorted(left.columns),
        _deduplicate_sorted(right.columns),
        assume_unique=True,
    )
    for start in range(0, len(common_columns), PANEL_COLUMNS):
        panel_columns = common_columns[start : start + PANEL_COLUMNS]
        left_panel = left.restricted_to(panel_columns)
        right_panel = right.restricted_to(panel_columns)
        right_counts = np.bincount(right_panel.columns)
        dense_columns = np.flatnonzero(
            np.bincount(left_panel.columns) * right_counts * SCATTER_COST
            > overlaps.size
        )
        if len(dense_columns):
            product = (
                left_panel.restricted_to(dense_columns).dense()
                @ right_panel.restricted_to(dense_columns).dense().T
            )
            overlaps += product.astype(np.int64)
        column_starts = lengths_to_offsets(right_counts)
        right_counts[dense_columns] = 0
        match_counts = right_counts[left_panel.columns]
        offsets = np.repeat(
            column_starts[left_panel.columns] - lengths_to_offsets(match_counts)[:-1],
            match_counts,
        )
        flat_indices = (
            np.repeat(left_panel.rows * right.n_rows, match_counts)
            + right_panel.rows[offsets + np.arange(len(offsets))]
        )
        np.add.at(overlaps.ravel(), flat_indices, 1)
    return overlaps


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
