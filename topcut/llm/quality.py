"""Document quality scoring with regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the transformed features, with its own covariance
shrunk towards the overall variances (Friedman, "Regularized discriminant analysis", 1989).
"""

import operator
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from topcut.llm.corpus import Kernel, make_chunked_udf
from topcut.llm.learning import CLASSES, log_softmax, sample_training_data

QUALITY_THRESHOLD = 0.3
MAX_ROWS_PER_CLASS = 50_000
SHRINKAGE = 0.03

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "letterless_words",
    "stuttered_words",
    "repeated_words",
    "repeated_lines",
)
SENTENCE_PUNCTUATION = ".,;:'’。、，"
SHORT_WORD_LENGTH = 3
# Added to the denominator of each proportion so that very short texts do not become outliers.
SMOOTHING_COUNT = 5

_SPACE, _LOWER, _UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL = _KINDS = range(6)
_MAX_BMP_CODE_POINT = 0xFFFF
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor and log prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for low-quality and high-quality documents."""

    poor: ClassDensity
    good: ClassDensity

    def scorer(self) -> Kernel:
        """Return a function that maps an array of texts to their probabilities of high quality."""
        char_class_table = _build_character_class_table()

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, char_class_table)
            logits = np.column_stack(
                [self.poor.log_density(features), self.good.log_density(features)]
            )
            return pa.array(np.exp(log_softmax(logits)[:, 1]))

        return score_batch

    def score(self) -> Column:
        return make_chunked_udf(self.scorer, "double")("text")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model for `labels.quality` on a bounded sample from `sample_training_data`.

    Spark sums the features and their products, and only those sums are collected to the driver.
    If either class is missing, the model scores every text as the smoothed proportion of
    high-quality labels, or 0.5 if there are no labels at all.
    """
    sample = sample_training_data(documents, labels, "quality", max_rows_per_class)
    priors = [(size + 1) / (sum(sample.class_sizes) + 2) for size in sample.class_sizes]
    n_features = len(FEATURE_NAMES)
    if not all(sample.class_sizes):
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(n_features), np.eye(n_features), p)
                for p in priors
            )
        )

    def accumulate_moments(batches):
        char_class_table = _build_character_class_table()
        moments = np.zeros((len(CLASSES), n_features + 1, n_features + 1))
        for batch in batches:
            features = np.column_stack(
                [
                    _extract_features(batch["text"], char_class_table),
                    np.ones(len(batch)),
                ]
            )
            for label in CLASSES:
                class_features = features[batch["label"].to_numpy() == label]
                moments[label] += class_features.T @ class_features
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    cell_sums = (
        sample.rows.mapInArrow(accumulate_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.array([value for _, value in sorted(cell_sums.collect())])
    return build_model_from_moments(
        moments.reshape(len(CLASSES), n_features + 1, n_features + 1), priors, shrinkage
    )


def build_model_from_moments(
    moments: np.ndarray, priors: list[float], shrinkage: float
) -> QualityModel:
    """Build a model from per-class sums of the outer products of `[*features, 1]` vectors."""

    def compute_mean_and_covariance(
        product_sums: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        averages = product_sums / product_sums[-1, -1]
        mean = averages[-1, :-1]
        return mean, averages[:-1, :-1] - np.outer(mean, mean)

    shrinkage_target = np.diag(
        np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    )
    return QualityModel(
        *(
            ClassDensity.of(
                mean, (1 - shrinkage) * covariance + shrinkage * shrinkage_target, prior
            )
            for (mean, covariance), prior in zip(
                map(compute_mean_and_covariance, moments), priors
            )
        )
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` between 0 and 1, computed only from each document's full text.

    Null text is scored as an empty string. Rows are scored independently, without a shuffle,
    so null ids and duplicate rows are preserved.
    """
    return documents.withColumn("score", model.score())


def drop_poor(
    documents: DataFrame, model: QualityModel, keep_from: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows with a quality score of at least `keep_from`, without adding columns."""
    return documents.filter(model.score() >= keep_from)


def _build_character_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry is also used for all higher code points.
    """

    def classify_character(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in SENTENCE_PUNCTUATION:
            return _SENTENCE_MARK
        if character.isupper():
            return _UPPER
        category = unicodedata.category(character)[0]
        return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category, _SYMBOL)

    return np.fromiter(
        map(classify_character, map(chr, range(_MAX_BMP_CODE_POINT + 1))), np.uint8
    )


def _extract_features(texts: pa.Array, char_class_table: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, in `FEATURE_NAMES` order.

    Sizes get a log1p transform and proportions get an arcsine square root transform.
    """
    stats = np.array(
        [
            _compute_text_statistics(text.as_py() or "", char_class_table)
            for text in texts
        ]
    )
    sizes, proportions = np.split(stats.reshape(-1, len(FEATURE_NAMES)), [3], axis=1)
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(proportions))])


def _compute_text_statistics(text: str, char_class_table: np.ndarray) -> list[float]:
    char_classes = char_class_table.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    char_counts = np.bincount(char_classes, minlength=len(_KINDS)).tolist()
    is_space = char_classes == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    word_starts = boundaries[::2]
    word_lengths = boundaries[1::2] - boundaries[::2]
    has_letter = np.logical_or.reduceat(
        (char_classes == _LOWER) | (char_classes == _UPPER), word_starts
    )

    words = text.split()
    lines = list(filter(str.strip, text.splitlines()))
    n_non_space = len(char_classes) - char_counts[_SPACE]
    word_feature_counts = (
        np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH),
        np.count_nonzero(~has_letter),
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(set(words)),
    )
    return [
        len(words),
        n_non_space / max(len(words), 1),
        len(words) / max(len(lines), 1),
        *(count / (n_non_space + SMOOTHING_COUNT) for count in char_counts[_UPPER:]),
        *(count / (len(words) + SMOOTHING_COUNT) for count in word_feature_counts),
        (len(lines) - len(set(lines))) / (len(lines) + SMOOTHING_COUNT),
    ]
