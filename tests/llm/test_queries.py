"""Check query schemas on the sample tables and compare values with independent references."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_rows
from topcut.llm import queries, statements
from topcut.llm.__main__ import main


@pytest.fixture(scope="module")
def texts(sample):
    documents = pq.read_table(sample.folder / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in documents}


def run_query(query, spark, sample, schema_prefix):
    result_df = query(spark, sample.path)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    return collect_rows(result_df)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.jaccard_components, statements.JACCARD_COMPONENTS),
    ],
    ids=["contamination", "jaccard"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(sample.folder / f"{name}.parquet"))
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample.path).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_stratified_shards(spark, sample, texts):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    rows = run_query(
        queries.stratified_shards, spark, sample, f"{schema}, grown_shard int"
    )
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (doc_id, len(content) + 16, zlib.crc32(content), "rows")
            for doc_id, content in contents.items()
        ],
    )
    assert {row[4:7] for row in rows} == {(*divmod(n, 25), None) for n in range(1000)}


def test_token_digests(spark, sample, texts, true_ids):
    def compute_count_and_digests(text):
        token_ids = true_ids(text)
        contents = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(content).hexdigest() for content in contents
        )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = run_query(queries.byte_bpe_round_trip, spark, sample, schema)
    assert_same_rows(
        rows,
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in texts.items()],
    )


def test_token_counts(spark, sample, texts, true_count):
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    counts = {doc_id: true_count(text) for doc_id, text in texts.items()}
    assert_same_rows(
        run_query(queries.token_counts, spark, sample, schema),
        [
            (doc_id, len(texts[doc_id].encode()), count, count > 4096)
            for doc_id, count in counts.items()
        ],
    )


@pytest.mark.parametrize(
    "query, threshold", [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)]
)
def test_classifier_scores(spark, sample, texts, query, threshold):
    rows = run_query(
        query,
        spark,
        sample,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert dict(row[:2] for row in rows) == {
        doc_id: not zlib.crc32(str(doc_id).encode()) % 5 for doc_id in texts
    }
    assert {(row.predicted, row.score >= threshold) for row in rows} == {
        (0, False),
        (1, True),
    }


def test_license_notices_via_cli(spark, sample, texts, target):
    main(["license_notices", "--source", sample.path, "--target", target])
    rows = collect_rows(spark.read.parquet(target))
    assert {row.doc_id: "MIT" in row.families for row in rows} == {
        doc_id: "MIT License" in text for doc_id, text in texts.items()
    }
