"""From raw documents to training tokens: four filters, then byte-level BPE.

Each stage takes a SparkSession, the output of the previous stage, and the source directory
containing `labels` and `benchmark`. Filters leave retained rows unchanged, including any extra
columns, and empty input produces empty output. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from topcut.llm.byte_bpe import ByteBpe, encode_and_decode
from topcut.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from topcut.llm.decontamination import drop_contaminated
from topcut.llm.jaccard import drop_near_duplicates
from topcut.llm.quality import drop_poor, fit_quality
from topcut.llm.queries import RANK_FILE
from topcut.llm.toxicity import drop_toxic, fit_toxicity
from topcut.llm.vocabulary import resolve_tokenizer_file
from topcut.session import build_session
from topcut.sources.inputs import read_table
from topcut.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.3. Null text is scored as empty."""
    return drop_poor(docs, fit_quality(docs, read_table(spark, sf_dir, LABELS)))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of at least 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, LABELS)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Identical rows are deduplicated too. Null and blank texts are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that overlap a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trips` flag for lossless decoding.

    Null text is encoded as an empty string. Existing columns with these names are overwritten.
    """
    tokenizer = ByteBpe.from_file(resolve_tokenizer_file(RANK_FILE))
    nested_df = docs.select(struct("*").dropFields("text").alias("row"), "text")
    output_struct = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("bigint"))
        .withField(
            "round_trips", col("decoded") == coalesce("text", lit("")).cast("binary")
        )
    )
    return (
        encode_and_decode(nested_df, tokenizer)
        .select(output_struct.alias("row"))
        .select("row.*")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument("target", help="new folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.target)
