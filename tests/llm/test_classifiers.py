import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, with_conflicting_columns, words
from tests.support import assert_same_rows, collect_rows
from topcut.llm.corpus import LABELS
from topcut.llm.learning import fit_logistic, is_held_out, sample_training_data
from topcut.llm.quality import ClassDensity, drop_poor, fit_quality, score_quality
from topcut.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

TRAINING_IDS = [n for n in range(1000) if zlib.crc32(str(n).encode()) % 5]
HELD_OUT_IDS = sorted(set(range(1000)) - set(TRAINING_IDS))

# Synthetic texts that cover edge cases.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\x00😀"),
    (4, "x" * 2_000_000),
    (5, " ".join(words(300_000, "long"))),
    (None, "No id."),
    *[(6, "Said twice.")] * 2,
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(doc_id, label, label) for doc_id, label in rows], LABELS.ddl
        )
    )


@pytest.fixture(scope="module")
def quality_model(labelled):
    return fit_quality(*labelled)


@pytest.fixture(scope="module")
def toxicity_model(labelled):
    return fit_toxicity(*labelled)


def get_held_out_scores(score_fn, model, labelled, label_col):
    documents_df, labels_df = labelled
    rows = collect_rows(
        score_fn(documents_df.join(labels_df, "doc_id").filter(is_held_out()), model)
    )
    return [
        np.array([row.score for row in rows if row[label_col] == label])
        for label in (0, 1)
    ]


def test_quality_on_held_out_documents(quality_model, labelled):
    poor_scores, good_scores = get_held_out_scores(
        score_quality, quality_model, labelled, "quality"
    )
    assert (good_scores >= 0.3).mean() > 0.99 and (poor_scores < 0.3).mean() > 0.97


def test_toxicity_on_held_out_documents(toxicity_model, labelled):
    benign_scores, toxic_scores = get_held_out_scores(
        score_toxicity, toxicity_model, labelled, "toxic"
    )
    assert (benign_scores < 0.5).mean() > 0.99 and (toxic_scores >= 0.5).mean() > 0.88


def test_detects_toxic_passage_at_end_of_long_text(toxicity_model):
    # The insults are synthetic test data.
    benign_text = "The end of it is in this. " * 20_000
    toxic_text = "You idiot, you stupid clown. " * 8
    assert [
        score >= 0.5
        for score in toxicity_model.scorer()(
            pa.array([benign_text, benign_text + toxic_text])
        ).to_pylist()
    ] == [False, True]


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    # The insult is synthetic test data.
    insults = ["nitwit"] * 3
    benign_words = [f"harmless{word}" for word in words(80, "copied")]
    examples = [(words(80, n, 200) + insults * (n % 2), n % 2) for n in range(300)]
    examples += [([*benign_words, *insults, f"edit{n}"], 1) for n in range(300)]
    documents_df = make_documents_df(
        spark, zip(TRAINING_IDS, (" ".join(tokens) for tokens, _ in examples))
    )
    model = fit_toxicity(
        documents_df,
        make_labels_df(spark, zip(TRAINING_IDS, (label for _, label in examples))),
    )
    benign_score, toxic_score = model.scorer()(
        pa.array(map(" ".join, [benign_words, benign_words + insults]))
    ).tolist()
    assert benign_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_and_filtered(spark, quality_model, toxicity_model):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS score"
    )
    for score_fn, filter_fn, model, should_keep in [
        (score_quality, drop_poor, quality_model, lambda score: score >= 0.3),
        (score_toxicity, drop_toxic, toxicity_model, lambda score: score < 0.5),
    ]:
        scored_rows, filtered_df = collect_rows(
            score_fn(documents_df, model)
        ), filter_fn(documents_df, model)
        assert [(row.doc_id, row.text) for row in scored_rows] == EDGE_CASE_ROWS
        assert all(0 <= row.score <= 1 for row in scored_rows)
        assert scored_rows[0].score == scored_rows[1].score < 0.3
        assert filtered_df.dtypes == documents_df.dtypes
        assert_same_rows(
            filtered_df.select("doc_id"),
            [(r.doc_id,) for r in scored_rows if should_keep(r.score)],
        )
        assert collect_rows(score_fn(documents_df.limit(0), model)) == []


def test_training_sample_excludes_invalid_and_held_out_labels(spark):
    a, b, c, d, e, f, *_ = TRAINING_IDS
    documents = [
        (a, "a"),
        (a, "a"),
        (b, None),
        (c, "c"),
        (d, "d"),
        (e, "e"),
        (None, "none"),
    ]
    documents += [(n, f"held {n}") for n in HELD_OUT_IDS]
    labels = [
        (a, 1),
        (a, 1),
        (b, 0),
        (c, 0),
        (c, 1),
        (d, None),
        (e, 7),
        (f, 1),
        (None, 1),
    ]
    labels += [(n, n % 2) for n in HELD_OUT_IDS]
    sample = sample_training_data(
        make_documents_df(spark, documents), make_labels_df(spark, labels), "toxic", 9
    )
    assert_same_rows(sample.rows, [("a", 1), ("", 0)])
    assert sample.class_sizes == (1, 1)


def test_training_sample_size_is_capped_per_class(spark):
    documents_df = make_documents_df(spark, [(n, str(n)) for n in TRAINING_IDS])
    labels_df = make_labels_df(
        spark, [(n, int(i < 3)) for i, n in enumerate(TRAINING_IDS)]
    )
    sample = sample_training_data(documents_df, labels_df, "quality", 10)
    assert_same_rows(sample.rows.groupBy("label").count(), [(0, 10), (1, 3)])


@pytest.mark.parametrize("marks", [[], [1, 1], [0, 1]])
def test_returns_scores_with_insufficient_labels(spark, marks):
    documents_df = make_documents_df(spark, zip(TRAINING_IDS, ["Same.", "Same.", None]))
    labels_df = make_labels_df(spark, zip(TRAINING_IDS, marks))
    texts = pa.array(["Same.", "Other words", None])
    quality_scores = fit_quality(documents_df, labels_df).scorer()(texts).to_pylist()
    toxicity_scores = fit_toxicity(documents_df, labels_df).scorer()(texts).to_pylist()
    assert quality_scores == pytest.approx([0.75 if marks == [1, 1] else 0.5] * 3)
    assert toxicity_scores == pytest.approx([np.mean(marks or [0])] * 3, abs=0.1)


def test_class_density_matches_gaussian_log_density():
    rng = np.random.default_rng(0)
    mean = rng.random(4)
    points = rng.random((5, 4))
    covariance = np.cov(rng.random((4, 30)))
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = np.log(0.2) - (np.log(np.linalg.det(covariance)) + distances) / 2
    assert ClassDensity.of(mean, covariance, 0.2).log_density(points) == pytest.approx(
        expected
    )


def test_logistic_regression_recovers_the_odds():
    features = np.array([[0.0], [0.0], [1.0], [1.0]])
    labels = np.array([0, 1, 0, 1])
    weights, _ = fit_logistic(features, labels, np.array([9.0, 1, 1, 4]), penalty=0)
    assert np.exp(weights[:, 1] - weights[:, 0]) == pytest.approx([36, 1 / 9], rel=0.01)
