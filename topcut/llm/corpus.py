"""Corpus table definitions and helpers shared by several operators.

Operators take and return DataFrames. Those that add columns return each input row exactly once
with all its columns, overwriting any input column that has the same name as an added one.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from topcut.sources.scratch import materialize
from topcut.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Target size of each chunk processed in Python, in bytes of text or list elements.
CHUNK_SIZE = 1 << 18

type Kernel = Callable[[pa.Array], pa.Array]


def make_chunked_udf(
    kernel_factory: Callable[[], Kernel], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF over one text or list column, initialising its kernel once per task.

    Spark's batches are passed to the kernel in chunks of about `CHUNK_SIZE`, so its peak memory
    depends on the largest single value rather than the batch size.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, _split_into_chunks(batch))

    return arrow_udf(apply_kernel, return_type)


def _split_into_chunks(values: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // CHUNK_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    return (values.slice(start, end - start) for start, end in pairwise(boundaries))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def with_surrogate_key(documents_df: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add a unique `identity` key in `doc_id` order.

    The key is normally `doc_id` itself. If there are duplicate or null ids, keys are generated and
    materialized, so that results computed on a subset of columns join back to exactly one row.
    """
    wrapped_df = documents_df.select(struct("*").alias("row"))
    id_counts_df = documents_df.groupBy("doc_id").count()
    if id_counts_df.filter((col("count") > 1) | col("doc_id").isNull()).isEmpty():
        return wrapped_df.withColumn("identity", col("row.doc_id"))
    sorted_df = wrapped_df.withColumn(
        "identity", monotonically_increasing_id()
    ).orderBy(asc_nulls_last("row.doc_id"), xxhash64("row.text"), "identity")
    return materialize(sorted_df.withColumn("identity", monotonically_increasing_id()))
