"""Window functions that scale to groups of any size, up to a whole table.

A standard window processes each group in a single task. Here rows are range-partitioned first,
which splits large groups, and windows run within each partition. The carry-over between partitions
is computed separately. Only one group can span each partition boundary, so the carry-over has at
most one row per partition regardless of data size, and is safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from topcut.sources.scratch import materialize

_SLICE = "_slice"
_SEQUENCE = "_sequence"
_GROUP = "_group"
_CARRY = "_carry"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows for `with_previous` and `with_sum_before`.

    `order_by` must start with the grouping columns and have no ties. The result is materialized
    because Spark resamples the partition boundaries on every sort.
    """
    metadata_cols = {
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(metadata_cols))


def with_previous(
    sorted_df: DataFrame, group_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's prior row (null for the first row)."""
    values = struct(*columns)
    df = _with_carry_over(sorted_df, group_by, max_by(values, _SEQUENCE), last)
    previous = coalesce(lag(values).over(_slice_window()), _CARRY)
    return df.withColumn("previous", previous).drop(_GROUP, _CARRY)


def with_sum_before(
    sorted_df: DataFrame, group_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add `name`, the exclusive running sum of the integer `value` per group (never null)."""
    df = _with_carry_over(sorted_df, group_by, F.sum(value), F.sum)
    local_sum = F.sum(value).over(_slice_window().rowsBetween(*_PRECEDING_ROWS))
    return df.withColumn(name, zeroifnull(local_sum) + zeroifnull(_CARRY)).drop(
        _GROUP, _CARRY
    )


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `sort_position`, a global 1-based row number. `order_by` must have no ties."""
    counted = with_sum_before(range_partition(df, *order_by), [], lit(1), "_ahead")
    return counted.select(*df.columns, (col("_ahead") + 1).alias("sort_position"))


def with_rank(
    df: DataFrame, score: str, id_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `score_rank`, which is 1 plus the number of rows in the group with a higher score.

    `id_col` must be unique within a group, so that even large ties can be split across partitions.
    """
    sorted_df = range_partition(df, *group_by, desc(score), id_col)
    counted = with_sum_before(sorted_df, group_by, lit(1), "_ahead")
    counted = with_sum_before(counted, [*group_by, score], lit(1), "_tied_ahead")
    rank = col("_ahead") - col("_tied_ahead") + 1
    return counted.select(*df.columns, rank.alias("score_rank"))


def _with_carry_over(
    sorted_df: DataFrame,
    group_by: Sequence[str],
    agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add the group's `agg` combined over all preceding partitions, or null if there are none."""
    # Wrapping the group columns in a struct makes the join null-safe.
    df = sorted_df.withColumn(_GROUP, struct(*group_by) if group_by else lit(True))
    if len(sorted_df.inputFiles()) == 1:
        # The data fit in a single partition, so there is nothing to carry over.
        return df.withColumn(_CARRY, lit(None))
    preceding_partitions = (
        Window.partitionBy(_GROUP).orderBy(_SLICE).rowsBetween(*_PRECEDING_ROWS)
    )
    carry_over = (
        df.groupBy(_SLICE, _GROUP)
        .agg(agg.alias(_CARRY))
        .withColumn(_CARRY, combine(_CARRY).over(preceding_partitions))
        .filter(col(_CARRY).isNotNull())
    )
    return df.join(broadcast(carry_over), [_SLICE, _GROUP], "left")


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE, _GROUP).orderBy(_SEQUENCE)
