import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df
from tests.support import collect_rows
from topcut.sources.scratch import materialize


def table(sample, name):
    return pq.read_table(sample.folder / f"{name}.parquet").to_pylist()


def test_each_stage_drops_expected_documents(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    prose_words = " ".join(
        turn["text"] for turn in table(sample, "conversations")
    ).split(" ")
    clean, near_duplicate, contaminated, toxic, duplicate = (
        prose_words[i : i + 300] for i in range(0, 1500, 300)
    )
    # Synthetic documents, including all-caps, toxic and benchmark-contaminated text.
    synthetic_docs = {
        -1: [f"{word.upper()}!!" for word in clean],
        -2: [word if i % 30 else "idiot" for i, word in enumerate(toxic)],
        -3: [*near_duplicate, "again"],
        -4: [*contaminated, table(sample, "benchmark")[0]["text"]],
        -5: near_duplicate,
        -6: clean,
        None: prose_words[2000:12_000],
    }
    rows += [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in synthetic_docs.items()
    ]
    rows += [(-7, " ".join(duplicate)), (-7, " ".join(duplicate)), (-8, None), (-9, "")]

    df = input_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS score", "2 AS decoded"
    )
    retained_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, sample.path))
        doc_ids = [row.doc_id for row in collect_rows(df.select("doc_id"))]
        assert None in doc_ids
        retained_ids_per_stage.append(
            sorted(-doc_id for doc_id in doc_ids if doc_id and doc_id < 0)
        )
    assert retained_ids_per_stage == [
        [2, 3, 4, 5, 6, 7, 7],
        [3, 4, 5, 6, 7, 7],
        [4, 5, 6, 7],
        *[[5, 6, 7]] * 2,
    ]
    tokenized_rows = collect_rows(df)
    assert len(tokenized_rows) > len(rows) / 2
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )
    assert {row.decoded for row in tokenized_rows} == {2}


@pytest.mark.parametrize(
    "name", ["toxicity", "near_duplicates", "decontamination", "byte_bpe"]
)
def test_downstream_stages_keep_null_and_empty_texts(spark, sample, name):
    documents_df = make_documents_df(spark, [(-1, None), (-2, ""), (-3, "")])
    assert (
        len(
            collect_rows(
                dict(corpus_pipeline.STAGES)[name](spark, documents_df, sample.path)
            )
        )
        == 3
    )


def test_empty_tables_produce_empty_output(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(sample.folder / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
