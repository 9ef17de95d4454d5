"""Queries that run each operator on a full table with production settings and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from topcut.llm.byte_bpe import ID_BYTES, ByteBpe, encode_and_decode
from topcut.llm.chat import rotate_perspectives
from topcut.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from topcut.llm.decontamination import flag_contamination
from topcut.llm.embedding_dedup import link_embeddings
from topcut.llm.jaccard import JaccardJoin, link_documents
from topcut.llm.learning import is_held_out
from topcut.llm.licenses import fit_licenses, scan_licenses
from topcut.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from topcut.llm.sharding import assign_shards
from topcut.llm.token_counts import TokenCounter, count_tokens
from topcut.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from topcut.llm.vocabulary import resolve_tokenizer_file
from topcut.sources.inputs import read_table, read_tables

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NEAR_DUPLICATE_JOIN = JaccardJoin(shingle_words=3, threshold=0.9)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share a passage with a benchmark item, allowing word substitutions."""
    flagged = flag_contamination(*read_tables(spark, source, DOCUMENTS, BENCHMARK))
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def stratified_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to one of 40 shards, balanced by row count and stratified by source."""
    sharded = assign_shards(read_table(spark, source, DOCUMENTS), N_SHARDS)
    return sharded.select(
        "doc_id",
        (_text_byte_length() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and keep the first per cluster."""
    return link_embeddings(read_table(spark, source, EMBEDDINGS))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """List each document's licence notices and the families confirmed by template matching."""
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    families = sort_array(array_distinct(confirmed["family"]))
    return scan_licenses(read_table(spark, source, DOCUMENTS), fit_licenses()).select(
        "doc_id",
        (size(families) > 0).alias("has_license"),
        families.alias("families"),
        "notices",
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = ByteBpe.from_file(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    return encode_and_decode(
        read_table(spark, source, DOCUMENTS), codec, packed=True
    ).select(
        "doc_id",
        floor(length("token_ids") / ID_BYTES).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 4,096-token context window."""
    counter = TokenCounter.from_file(
        resolve_tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, source, DOCUMENTS), counter).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation once per participant, with a mask of that participant's turns."""
    return rotate_perspectives(read_table(spark, source, CONVERSATIONS))


def jaccard_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.9 over three-word shingles."""
    return link_documents(read_table(spark, source, DOCUMENTS), NEAR_DUPLICATE_JOIN)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a discriminant model fitted on labelled documents."""
    documents, labels = read_tables(spark, source, DOCUMENTS, LABELS)
    return _select_predictions(
        score_quality(documents, fit_quality(documents, labels)), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with compression dictionaries trained on labelled data."""
    documents, labels = read_tables(spark, source, DOCUMENTS, LABELS)
    return _select_predictions(
        score_toxicity(documents, fit_toxicity(documents, labels)), TOXICITY_THRESHOLD
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint")
