"""Detect benchmark contamination in training documents using spaced seeds, in native Spark.

A mask such as 11001111 hashes the words at its 1 positions and ignores those at its 0 positions.
The masks are chosen so that every overlap has at least one matching seed, regardless of where words
are substituted. Documents and benchmark items are joined on the seed hash, and each hit is verified
by comparing the surrounding words.

Words are lowercased runs of letters and digits; each Chinese or Japanese character is one word.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    broadcast,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from topcut.sources.scratch import materialize

log = logging.getLogger(__name__)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]+|[\u3040-\u9fff]"
MAX_BROADCAST_SEEDS = 1 << 23

_PADDING = ""


def _get_set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for finding `window` aligned words with at most `substitutions` mismatches.

    Raises `ValueError` if the masks could miss such an overlap.
    """

    masks: tuple[str, ...] = ("11001111", "11101011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if len({len(mask) for mask in self.masks}) != 1:
            raise ValueError("give one or more masks of the same length")
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                all(start + position not in substituted for position in positions)
                for positions in self.hashed_positions
                for start in range(self.margin + 1)
            ):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend past either end of a seed it contains."""
        return self.window - self.span

    @property
    def hashed_positions(self) -> list[list[int]]:
        return list(map(_get_set_bit_positions, self.masks))

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return an item's masks. If `n_words` is below `window`, they apply only at position 0."""
        if n_words >= self.window:
            return self.masks
        if n_words < self.span:
            return ("1" * n_words,)
        # The gaps cover every position, so some mask ignores any single substitution.
        gap_starts = range(0, self.span, 2)
        return tuple(
            ("1" * start + "00").ljust(self.span, "1")[: self.span]
            for start in gap_starts
        )


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    family: SeedFamily = SeedFamily(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find the document spans that overlap a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `text_hash` (to distinguish texts sharing an id), `item_id`, `first_word`
    (zero-based) and `n_words`; overlapping and adjacent windows are merged. Items shorter than the
    window must match in full with at most one substitution, and items shorter than a mask must
    match exactly. The latter can produce false positives, and items without words never match; the
    count of each is logged as a warning. Duplicate rows in either input count once.

    Only seed hashes are broadcast, up to about `max_broadcast_seeds` per batch. Larger benchmarks
    need an extra pass over the documents per additional batch. Only the hits are shuffled.
    """
    item_lengths = _collect_item_lengths(benchmark_df, family) or [family.window]
    masks = sorted(
        {mask for length in item_lengths for mask in family.masks_for(length)}
    )
    item_seeds_df = materialize(
        _generate_item_seeds(benchmark_df, family, item_lengths)
    )
    doc_seeds_df = _generate_seeds(
        documents_df.select(*_document_key_columns(), "text"), family, masks
    ).drop("length")
    n_batches = max(1, ceil(item_seeds_df.count() / max_broadcast_seeds))

    def find_batch_hits(batch_id: int) -> DataFrame:
        batch_seeds_df = (
            item_seeds_df.filter(pmod("seed", n_batches) == batch_id)
            .select("seed")
            .distinct()
        )
        return materialize(
            doc_seeds_df.join(broadcast(batch_seeds_df), "seed", "left_semi")
        )

    hits_df = reduce(DataFrame.union, map(find_batch_hits, range(n_batches)))
    item_contexts_df = item_seeds_df.withColumnRenamed(
        "context", "item_context"
    ).distinct()
    return _merge_windows(
        _verify_candidate_windows(hits_df.join(item_contexts_df, "seed"), family)
    )


def flag_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add `contaminated`, `n_items` (benchmark items matched) and `longest_overlap` (in words).

    Each row is evaluated on its own text, even with duplicate or null ids. Null and empty texts
    are never flagged, and an empty benchmark flags no rows.
    """
    overlap_stats_df = (
        find_overlaps(documents_df, benchmark_df, family)
        .groupBy(struct("doc_id", "text_hash").alias("identity"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("n_words").alias("longest"),
        )
    )
    keyed_df = documents_df.select(
        struct(*_document_key_columns()).alias("identity"), struct("*").alias("row")
    )
    flagged_row = (
        col("row")
        .withField("contaminated", col("longest").isNotNull())
        .withField("n_items", zeroifnull("n_items"))
        .withField("longest_overlap", zeroifnull("longest"))
    )
    joined_df = keyed_df.join(materialize(overlap_stats_df), "identity", "left")
    return joined_df.select(flagged_row.alias("row")).select("row.*")


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    overlaps_df = find_overlaps(documents_df, benchmark_df, family)
    contaminated_keys_df = overlaps_df.select(
        struct("doc_id", "text_hash").alias("identity")
    ).distinct()
    keyed_df = documents_df.select(
        struct(*_document_key_columns()).alias("identity"), struct("*").alias("row")
    )
    return keyed_df.join(
        materialize(contaminated_keys_df), "identity", "left_anti"
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def _tokenize_text() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _capped_word_count(max_words: int) -> Column:
    return least(zeroifnull(array_size(_tokenize_text())), lit(max_words))


def _collect_item_lengths(benchmark_df: DataFrame, family: SeedFamily) -> list[int]:
    """Return the distinct nonzero word counts of benchmark items, capped at the window size."""
    length_counts = dict(
        benchmark_df.groupBy(_capped_word_count(family.window)).count().collect()
    )
    if n_empty := length_counts.pop(0, 0):
        log.warning("%d benchmark items have no words and cannot be searched", n_empty)
    if n_short := sum(
        count for length, count in length_counts.items() if length < family.span
    ):
        log.warning(
            "%d benchmark items under %d words may match by chance",
            n_short,
            family.span,
        )
    return sorted(length_counts)


def _generate_item_seeds(
    benchmark_df: DataFrame, family: SeedFamily, item_lengths: Sequence[int]
) -> DataFrame:
    """Generate seeds for each benchmark item using the masks for its length."""

    def generate_for_masks(masks: tuple[str, ...]) -> DataFrame:
        matching_lengths = [
            length for length in item_lengths if family.masks_for(length) == masks
        ]
        items_df = benchmark_df.select("item_id", "text").filter(
            _capped_word_count(family.window).isin(matching_lengths)
        )
        return _generate_seeds(items_df, family, masks)

    seeds_df = reduce(
        DataFrame.union,
        map(generate_for_masks, dict.fromkeys(map(family.masks_for, item_lengths))),
    )
    return seeds_df.filter((col("length") >= family.window) | (col("at") == 0)).drop(
        "at"
    )


def _generate_seeds(
    texts_df: DataFrame, family: SeedFamily, masks: Sequence[str]
) -> DataFrame:
    """Return one row per mask and word position `at`, with `seed`, `context` and text `length`."""
    key_cols = [name for name in texts_df.columns if name != "text"]
    margin = family.margin
    context_width = family.span + 2 * family.margin
    # Add extra padding because shorter masks can start closer to the end of the text.
    end_margin = margin + family.span - min(map(len, masks))
    left_padding, right_padding = (
        array_repeat(lit(_PADDING), n) for n in (margin, end_margin)
    )
    last_start = size("padded") - context_width
    seed_hashes = [
        xxhash64(
            lit(mask),
            *(
                get("padded", col("at") + (margin + p))
                for p in _get_set_bit_positions(mask)
            ),
        )
        for mask in masks
    ]
    return (
        texts_df.select(
            *key_cols,
            concat(left_padding, _tokenize_text(), right_padding).alias("padded"),
        )
        .withColumn("at", explode(when(last_start >= 0, sequence(lit(0), last_start))))
        .withColumn("seed", explode(array(*seed_hashes)))
        .withColumn("context", F.slice("padded", col("at") + 1, context_width))
        .withColumn("length", size("padded") - (margin + end_margin))
        .drop("padded")
    )


def _verify_candidate_windows(hits_df: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the `start` and `width` of each candidate window within the substitution limit."""

    def mismatch_cost(doc_word: Column, item_word: Column) -> Column:
        is_padding = (doc_word == _PADDING) | (item_word == _PADDING)
        return when(is_padding, family.window).otherwise(
            (doc_word != item_word).cast("int")
        )

    def is_match(offset: Column) -> Column:
        total_cost = aggregate(
            F.slice("costs", offset + 1, "width"), lit(0), lambda acc, x: acc + x
        )
        return total_cost <= max_substitutions

    max_substitutions = (
        when(col("width") == family.window, family.substitutions)
        .when(col("width") >= family.span, min(1, family.substitutions))
        .otherwise(0)
    )
    offsets = sequence(lit(0), size("costs") - col("width"))
    start = col("at") - family.margin + col("offset")
    return (
        hits_df.withColumn("costs", zip_with("context", "item_context", mismatch_cost))
        .withColumn("width", least("length", lit(family.window)))
        .withColumn("offset", explode(F.filter(offsets, is_match)))
        .select("doc_id", "text_hash", "item_id", "width", start.alias("start"))
    )


def _merge_windows(windows_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into spans. Document length bounds the `starts` size."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            gap = F.abs(get("starts", index + step) - start)
            return gap.isNull() | (gap > col("width"))

        return F.filter("starts", is_boundary)

    def make_span(first_start: Column, last_start: Column) -> Column:
        return struct(
            first_start.alias("first_word"),
            (last_start - first_start + col("width")).alias("n_words"),
        )

    key_cols = ["doc_id", "text_hash", "item_id"]
    return (
        windows_df.groupBy(*key_cols, "width")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .select(
            *key_cols,
            inline(zip_with(find_boundaries(-1), find_boundaries(1), make_span)),
        )
    )
