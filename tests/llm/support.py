"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from topcut.llm.corpus import DOCUMENTS

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row identity seed at context length count rank lot stratum digest node key block label "
    "features order part list first_id n_rows longest a.b"
).split()


def words(count: int, seed, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{n}" for n in random.Random(str(seed)).choices(range(vocab_size), k=count)
    ]


def make_documents_df(spark, rows) -> DataFrame:
    """Build documents from (id, text[, source]) tuples, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, None, *(rest or ["web"]), len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return with_conflicting_columns(spark.createDataFrame(full_rows, DOCUMENTS.ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = create_map(lit("extra"), lit(1))
    return df.select(
        "*", *(placeholder.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )


def brute_force_links(items: list, are_linked) -> list[tuple[int, set[int]]]:
    """Return each item's degree and the indices of all items in its connected component."""
    degrees = [0] * len(items)
    components = [{i} for i in range(len(items))]
    for a, b in combinations(range(len(items)), 2):
        if are_linked(items[a], items[b]):
            degrees[a] += 1
            degrees[b] += 1
            if b not in components[a]:
                merged = components[a] | components[b]
                for i in merged:
                    components[i] = merged
    return list(zip(degrees, components))


def get_min_id(rows: list[tuple], indices: set[int]) -> int | None:
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)
