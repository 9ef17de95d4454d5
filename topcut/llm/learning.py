"""Shared classifier utilities: training data selection and logistic regression."""

from collections import deque
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    xxhash64,
)

from topcut.llm.corpus import make_chunked_udf, encode_utf8
from topcut.llm.incidence import hash_shingles
from topcut.sources.scratch import materialize

CLASSES = (0, 1)
HOLDOUT_MODULUS = 5

_SKETCH_BANDS = 4
_SKETCH_SHINGLE_WORDS = 5
_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10


def is_held_out() -> Column:
    """Return whether a document is in the evaluation holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


class TrainingSample(NamedTuple):
    """Distinct `rows` of `text` and `label`, with per-class document counts before sampling."""

    rows: DataFrame
    class_sizes: tuple[int, int]


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows_per_class: int
) -> TrainingSample:
    """Sample the texts of up to `max_rows_per_class` ids per class by hash, excluding the holdout.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels or no document. Null
    texts are treated as empty, and duplicates are dropped. Capping the number of ids makes them
    safe to broadcast, which avoids shuffling the corpus texts.
    """
    label = col(label_column).cast("int")
    valid_labels = materialize(
        labels.filter(~is_held_out() & label.isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    class_samples = (
        valid_labels.filter(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for value in CLASSES
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    rows = texts.join(
        broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
    ).select("text", "label")
    return TrainingSample(
        rows.distinct(), tuple(class_sizes.get(value, 0) for value in CLASSES)
    )


def deduplicate_by_minhash(rows: DataFrame) -> DataFrame:
    """Drop near duplicates from a training sample, so variants of a text count roughly once.

    Among rows with the same label and MinHash band key, only the one with the lowest text hash is
    kept. The sample size limit also bounds the window and the broadcast.
    """

    def compute_band_keys(text: bytes) -> list[bytes]:
        shingles = hash_shingles(text, _SKETCH_SHINGLE_WORDS)
        bands = (
            shingles[shingles % _SKETCH_BANDS == band] for band in range(_SKETCH_BANDS)
        )
        return [band[:2].tobytes() for band in bands if len(band)]

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_band_keys, encode_utf8(texts)), pa.list_(pa.binary())
        )

    rows = materialize(rows.withColumn("lot", xxhash64("text")))
    band_key = explode_outer(
        make_chunked_udf(lambda: compute_sketches, "array<binary>")("text")
    )
    duplicates = (
        rows.select("label", "lot", band_key.alias("key"))
        .withColumn("first", F.min("lot").over(Window.partitionBy("label", "key")))
        .filter(col("lot") > col("first"))
    )
    return rows.join(
        broadcast(materialize(duplicates)), ["label", "lot"], "left_anti"
    ).drop("lot")


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit multinomial logistic regression on a bounded sample.

    Return the weights and the L2-regularised loss. The weight matrix has one row per feature,
    followed by a row of intercepts.
    """
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    targets = np.eye(labels.max() + 1)[labels]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(
            (design_matrix @ weights.astype(design_matrix.dtype)).astype(float)
        )
        errors = (np.exp(log_probs) - targets) * sample_weights[:, None]
        gradient = (errors.T.astype(design_matrix.dtype) @ design_matrix).T.astype(
            float
        )
        gradient[:-1] += penalty * weights[:-1]
        cross_entropy = -sample_weights @ (log_probs * targets).sum(axis=1)
        return cross_entropy + penalty / 2 * np.square(weights[:-1]).sum(), gradient

    return _minimise_lbfgs(
        loss_and_gradient, np.zeros((design_matrix.shape[1], targets.shape[1]))
    )


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise a convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(np.vdot(param_delta, step) / np.vdot(param_delta, grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - np.vdot(grad_delta, step) / np.vdot(param_delta, grad_delta))
                * param_delta
            )
        while (trial := loss_and_gradient(params + step))[0] > loss:
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * loss or np.vdot(step, grad_delta) <= 0:
            break
        history.append((step, grad_delta))
        scale = np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    return params, loss
