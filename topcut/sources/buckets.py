"""Bucket assignment and partition pruning for tables stored in `bucket=N` directories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from topcut.tables import Table

BUCKET_COLUMN = "bucket"


def with_bucket(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, coalesce(expr(table.bucket), lit(-1)))


def bucket_of(path: str) -> str:
    """Return the bucket number in a path, or an empty string if the path is unbucketed."""
    return path.partition(f"{BUCKET_COLUMN}=")[2]


def paths_for_buckets(paths: list[str], buckets: Iterable[str]) -> list[str]:
    """Return the paths for the given buckets, plus unbucketed paths, which may contain any row."""
    target_buckets = {"", *buckets}
    return [path for path in paths if bucket_of(path) in target_buckets]


def paths_for_rows(table: Table, paths: list[str], df: DataFrame) -> list[str]:
    """Prune `paths` to those that could contain rows of `df`.

    A table has a bounded number of buckets, so collecting them to the driver is safe.
    """
    if not (table.bucket and paths):
        return paths
    buckets = with_bucket(table, df).select(BUCKET_COLUMN).distinct().collect()
    return paths_for_buckets(paths, (str(bucket) for (bucket,) in buckets))
