"""Toxicity scoring based on compression distance to two zstandard dictionaries.

One dictionary is trained on windows of toxic text and the other on windows of non-toxic text. A
window's distance is the ratio of its compressed lengths under the two, toxic over non-toxic.
Windows at or below a calibrated threshold are hits, and a document's score rises with hit density.

Most of a toxic document is non-toxic, so dictionaries trained on whole documents are nearly
identical, and the few bytes saved on a toxic term are negligible in a long window. Each window is
therefore a single word, and the toxic dictionary is trained only on discriminative windows.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode_outer,
)

from topcut.llm.corpus import Kernel, make_chunked_udf
from topcut.llm.learning import (
    CLASSES,
    fit_logistic,
    log_softmax,
    sample_training_data,
    deduplicate_by_minhash,
)
from topcut.llm.vocabulary import PreTokenCache
from topcut.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5
MAX_ROWS_PER_CLASS = 8000

# Alphanumeric sequences longer than 32 characters are split into multiple windows.
WINDOW_PATTERN = re.compile(r"[^\W_]{1,32}")
# Pad with spaces so that even short words are long enough for a dictionary match.
WINDOW_TEMPLATE = "    {}    " + "\0" * 8
# Approximate fixed overhead per compressed window, subtracted before comparing lengths.
FRAME_OVERHEAD_BYTES = 12
DICTIONARY_WINDOWS = 3000
DICTIONARY_BYTES = 1 << 17

# A discriminative window must meet three minimums: the number of toxic documents containing it,
# the fraction of toxic documents containing it (support), and the fraction of documents
# containing it that are toxic (purity).
MIN_TOXIC_DOCUMENTS = 3
MIN_TOXIC_SUPPORT = 0.003
MIN_TOXIC_PURITY = 0.75

N_FOLDS = 4
DISTANCE_THRESHOLDS = np.linspace(0.16, 0.76, 21)
PASSAGE_WINDOWS = 256
SECTION_WINDOWS = 768
# Added to the section density's denominator to limit the effect of one hit in a short text.
SMOOTHING_WINDOWS = 30


@dataclass(frozen=True)
class Dictionaries:
    """Serialised zstandard dictionaries for non-toxic and toxic text."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, non_toxic: list[str], toxic: list[str]) -> "Dictionaries":
        """Train both dictionaries. If either list is empty, both are empty and produce no hits."""
        return (
            cls(_train_dictionary(non_toxic), _train_dictionary(toxic))
            if non_toxic and toxic
            else cls(b"", b"")
        )

    def measurer(self) -> Callable[[list[str]], Iterator[np.ndarray]]:
        """Return a function that maps texts to their window distances, preserving order."""
        compress_non_toxic = _make_compressor(self.ordinary)
        compress_toxic = _make_compressor(self.toxic)

        def compute_distances(windows: list[str]) -> list[float]:
            samples = _encode_windows(windows)
            return (
                _compute_compressed_lengths(compress_toxic, samples)
                / _compute_compressed_lengths(compress_non_toxic, samples)
            ).tolist()

        cache = PreTokenCache({}, compute_distances)
        return lambda texts: (
            np.fromiter(distances, float)
            for distances in cache.look_up(list(map(_extract_windows, texts)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the maximum distance for a hit, and logistic regression weights."""

    dictionaries: Dictionaries
    threshold: float
    weights: np.ndarray

    def scorer(self) -> Kernel:
        """Return a function that maps an array of texts to their probabilities of being toxic."""
        compute_distances = self.dictionaries.measurer()

        def score_batch(texts: pa.Array) -> pa.Array:
            distances_by_text = compute_distances(texts.fill_null("").to_pylist())
            features = [
                (*_compute_hit_densities(distances, self.threshold), 1)
                for distances in distances_by_text
            ]
            logits = np.reshape(features, (-1, len(self.weights))) @ self.weights
            return pa.array(np.exp(log_softmax(logits)[:, 1]))

        return score_batch

    def score(self) -> Column:
        return make_chunked_udf(self.scorer, "double")("text")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> ToxicityModel:
    """Fit a model for `labels.toxic` on a bounded sample from `sample_training_data`.

    Near-duplicates are removed, since otherwise every word of a heavily duplicated toxic text
    would appear toxic. Calibration uses out-of-fold dictionaries for each text. Only the candidate
    windows and a few statistics per text are collected to the driver, never the full texts.
    If either class is missing, every text gets the same score, which is low if no label is toxic.
    """
    sample = sample_training_data(documents, labels, "toxic", max_rows_per_class)
    if not all(sample.class_sizes):
        intercepts = np.log(np.add(sample.class_sizes, [0.1, 0.001]))
        return ToxicityModel(
            Dictionaries(b"", b""), 0, np.vstack([np.zeros((2, 2)), intercepts])
        )

    training_data = deduplicate_by_minhash(sample.rows)
    windows, counts = _count_candidate_windows(training_data)
    n_toxic = training_data.filter(col("label") == 1).count()
    n_sampled = np.minimum(sample.class_sizes, max_rows_per_class)
    class_weights = np.divide(sample.class_sizes, n_sampled)

    def train_on_folds(fold_mask: np.ndarray) -> Dictionaries:
        non_toxic_counts, toxic_counts = counts[:, fold_mask].sum(axis=1).T
        purity = toxic_counts / (
            toxic_counts + non_toxic_counts * class_weights[0] / class_weights[1] + 1
        )
        min_count = max(
            MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SUPPORT * n_toxic * fold_mask.mean()
        )
        is_toxic = (toxic_counts >= min_count) & (purity >= MIN_TOXIC_PURITY)
        return Dictionaries.train(
            _select_most_frequent(windows, non_toxic_counts * ~is_toxic),
            _select_most_frequent(windows, toxic_counts * is_toxic),
        )

    out_of_fold_dictionaries = [
        train_on_folds(np.arange(N_FOLDS) != fold) for fold in range(N_FOLDS)
    ]
    targets, densities_by_threshold = _out_of_fold_densities(
        training_data, out_of_fold_dictionaries
    )
    fits = [
        _fit_monotonic_logistic(densities, targets, class_weights[targets])
        for densities in densities_by_threshold
    ]
    best_index = np.argmin([loss for _, loss in fits])
    return ToxicityModel(
        train_on_folds(np.ones(N_FOLDS, bool)),
        DISTANCE_THRESHOLDS[best_index],
        fits[best_index][0],
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed only from the windows of the full text.

    Null or empty text has no hits and gets the lowest score. Rows are scored independently,
    without a shuffle, so null ids and duplicate rows are preserved.
    """
    return documents.withColumn("score", model.score())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, reject_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter to rows with a toxicity score below `reject_from`, without adding columns."""
    return documents.filter(model.score() < reject_from)


def _extract_windows(text: str) -> list[str]:
    return WINDOW_PATTERN.findall(text.lower())


def _encode_windows(windows: list[str]) -> list[bytes]:
    return [WINDOW_TEMPLATE.format(window).encode() for window in windows]


def _train_dictionary(windows: list[str]) -> bytes:
    # Repeat the samples because the trainer needs enough input and retains recurring content.
    samples = _encode_windows(windows) * max(4, 200 // len(windows))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0
    )
    return dictionary.as_bytes()


def _make_compressor(dictionary_data: bytes) -> Callable[[bytes], bytes]:
    """Return a compression function with a thorough match search and minimal frame overhead."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_BTOPT,
        window_log=17,
        hash_log=15,
        chain_log=16,
        search_log=6,
        min_match=6,
        target_length=32,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compute_compressed_lengths(
    compress: Callable[[bytes], bytes], samples: list[bytes]
) -> np.ndarray:
    return np.maximum(
        np.fromiter(map(len, map(compress, samples)), int) - FRAME_OVERHEAD_BYTES, 1
    )


def _compute_hit_densities(
    distances: np.ndarray, threshold: float
) -> tuple[float, float]:
    """Return the square roots of the hit percentages in the densest section and passage.

    Both spans slide over the full text, so a long non-toxic text cannot dilute a toxic part.
    """
    hit_positions = np.flatnonzero(distances <= threshold)
    if not len(hit_positions):
        return 0.0, 0.0
    max_section_hits, max_passage_hits = (
        (
            np.searchsorted(hit_positions, hit_positions + length)
            - np.arange(len(hit_positions))
        ).max()
        for length in (SECTION_WINDOWS, PASSAGE_WINDOWS)
    )
    smoothed_length = min(len(distances), SECTION_WINDOWS) + SMOOTHING_WINDOWS
    return (100 * max_section_hits / smoothed_length) ** 0.5, (
        100 * max_passage_hits / PASSAGE_WINDOWS
    ) ** 0.5


def _count_candidate_windows(training_data: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate dictionary windows and their document frequencies by fold and class."""

    def extract_distinct_windows(texts: pa.Array) -> pa.Array:
        windows_by_text = [
            list(set(_extract_windows(text))) for text in texts.to_pylist()
        ]
        return pa.array(windows_by_text, pa.list_(pa.string()))

    fold_class_index = crc32("text") % N_FOLDS * len(CLASSES) + col("label")
    windows = make_chunked_udf(lambda: extract_distinct_windows, "array<string>")(
        "text"
    )
    window_counts = materialize(
        training_data.select("label", fold_class_index.alias("cell"), "text")
        .select("label", "cell", explode_outer(windows).alias("window"))
        .filter(col("window").isNotNull())
        .groupBy("window")
        .agg(
            count("*").alias("n_texts"),
            (avg("label") >= MIN_TOXIC_PURITY).alias("mostly_toxic"),
            array(*(count_if(col("cell") == i) for i in range(N_FOLDS * len(CLASSES)))),
        )
        .toDF("window", "n_texts", "mostly_toxic", "counts")
    )
    top_toxic, top_non_toxic = (
        window_counts.filter(col("mostly_toxic") == is_toxic)
        .orderBy(desc("n_texts"), "window")
        .limit(2 * DICTIONARY_WINDOWS)
        for is_toxic in (True, False)
    )
    candidates = top_toxic.union(top_non_toxic).toArrow().sort_by("window")
    counts = np.reshape(candidates["counts"].to_pylist(), (-1, N_FOLDS, len(CLASSES)))
    return candidates["window"].to_numpy(), counts


def _select_most_frequent(windows: np.ndarray, counts: np.ndarray) -> list[str]:
    top_indices = np.argsort(-counts, kind="stable")[:DICTIONARY_WINDOWS]
    return windows[top_indices[counts[top_indices] > 0]].tolist()


def _out_of_fold_densities(
    training_data: DataFrame, out_of_fold_dictionaries: list[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and the out-of-fold hit densities at each of `DISTANCE_THRESHOLDS`."""

    def make_kernel() -> Kernel:
        distance_fns = [
            dictionaries.measurer() for dictionaries in out_of_fold_dictionaries
        ]

        def compute_densities(text: str) -> bytes:
            (distances,) = distance_fns[zlib.crc32(text.encode()) % N_FOLDS]([text])
            return np.array(
                [
                    _compute_hit_densities(distances, threshold)
                    for threshold in DISTANCE_THRESHOLDS
                ]
            ).tobytes()

        return lambda texts: pa.array(
            map(compute_densities, texts.to_pylist()), pa.binary()
        )

    labelled_densities = training_data.select(
        "label", make_chunked_udf(make_kernel, "binary")("text")
    )
    targets, packed_densities = zip(*sorted(labelled_densities.collect()))
    densities_by_text = np.frombuffer(b"".join(packed_densities)).reshape(
        len(targets), len(DISTANCE_THRESHOLDS), -1
    )
    return np.array(targets), densities_by_text.swapaxes(0, 1)


def _fit_monotonic_logistic(
    densities: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression constrained so that more hits never lower the score."""
    feature_mask = np.ones(densities.shape[1], bool)
    while True:
        weights, loss = fit_logistic(
            densities * feature_mask, targets, sample_weights, penalty=0.1
        )
        has_negative_effect = weights[:-1, 1] < weights[:-1, 0]
        if not has_negative_effect.any():
            return weights, loss
        feature_mask &= ~has_negative_effect
