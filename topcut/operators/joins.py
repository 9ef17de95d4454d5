"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from topcut.session import get_shuffle_partitions
from topcut.sources.scratch import materialize

TILE_ROWS = 512
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the row limit. Expects materialized, narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row per key, typically an aggregate.

    AQE splits a skewed partition only if both join inputs come directly from their own shuffle.
    An aggregate on the join key would prevent that, because the join would reuse its partitioning.
    The rebalance hint avoids this, and lets Spark measure the lookup and broadcast it if small.
    """
    return df.join(
        lookup.hint("rebalance"), key if isinstance(key, str) else list(key), how
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large, sorted table to a small set of `keys`, on all columns of `keys`.

    The keys are materialized first so that Spark knows their size before shuffling the table.
    A range filter on the leading key column is pushed down to the scan for data skipping.
    """
    if df.isEmpty():
        return df
    keys = materialize(keys.distinct())
    in_range = col(keys.columns[0]).between(*min_max_literals(keys, keys.columns[0]))
    return df.filter(in_range).join(keys, keys.columns, "left_semi")


def min_max_literals(df: DataFrame, column: str) -> list[Column]:
    """Return a column's min and max as literals, for Parquet predicate pushdown."""
    # Collect through Arrow so that timestamps keep their time zone.
    bounds = df.agg(F.min(column), F.max(column)).toArrow()
    return [lit(bound[0].as_py()).cast(df.schema[column].dataType) for bound in bounds]


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted many-to-many equi-join, for inherently pairwise results.

    The output can be far larger than the input, which Spark's skew handling does not detect.
    Each key's rows are therefore salted into buckets of about `tile_rows` on each side, and every
    pair of buckets (a tile) is joined separately. Small keys get one bucket and are not replicated.
    """
    keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = (
        keys.groupBy(key)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right"),
        )
        .filter(least("_left", "_right") > 0)
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            skew_aware_join(df, bucket_counts, key)
            .withColumn(
                salt_col, pmod(xxhash64(*df.columns), greatest(salt_col, lit(1)))
            )
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(
                get_shuffle_partitions(df.sparkSession), key, "_left", "_right"
            )
        )

    salted_key = [key, "_left", "_right"]
    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_key
    )
    return joined.drop("_left", "_right")
