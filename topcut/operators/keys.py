"""Deduplication by key and primary key validation."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from topcut.operators.joins import broadcast_if_small, filter_by_keys
from topcut.sources.scratch import materialize

_KEY_VIOLATION_PREFIX = "repeated or null primary key: "


class KeyViolation(ValueError):
    """Raised when a table's rows contain a duplicate or null primary key."""


class KeyOverlap(NamedTuple):
    """Existing `keys` that incoming rows may duplicate, and their distinct `leading` values."""

    keys: DataFrame
    leading: DataFrame


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    return _pick_per_key(df, key, min_by(_non_key_struct(df, key), struct(*order_by)))


def last_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to `order_by`."""
    return _pick_per_key(df, key, max_by(_non_key_struct(df, key), struct(*order_by)))


def _non_key_struct(df: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in key))


def _pick_per_key(df: DataFrame, key: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*key).agg(agg_expr.alias("picked")).select(*key, "picked.*")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with `reason` and `n_rows`."""
    reason = when(_has_null_key(key), "null_key").when(col("n_rows") > 1, "duplicate")
    return (
        df.groupBy(*key)
        .agg(count("*").alias("n_rows"))
        .select(*key, reason.alias("reason"), "n_rows")
        .filter(col("reason").isNotNull())
    )


def with_key_check(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the job on a duplicate or null key.

    Input that is already sorted by the key is validated without an extra shuffle.
    Run the action inside `reporting_key_violations`.
    """
    if not key:
        return df
    is_valid = (col("_n_rows") == 1) & ~_has_null_key(key)
    key_json = to_json(struct(*key), {"ignoreNullFields": "false"})
    return (
        df.withColumn("_n_rows", count("*").over(Window.partitionBy(*key)))
        .filter(
            assert_true(is_valid, concat(lit(_KEY_VIOLATION_PREFIX), key_json)).isNull()
        )
        .drop("_n_rows")
    )


@contextmanager
def reporting_key_violations(table_name: str) -> Iterator[None]:
    """Re-raise a task failure caused by `with_key_check` as a `KeyViolation`."""
    try:
        yield
    except Exception as exc:
        if match := re.search(_KEY_VIOLATION_PREFIX + "{.*}", str(exc)):
            raise KeyViolation(f"{table_name} would get a {match[0]}") from exc
        raise


def find_key_overlap(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> KeyOverlap:
    """Scan `existing` once for candidate keys, reusable against `incoming` or any subset of it.

    `incoming` only needs to contain the leading key column.
    """
    candidate_keys = materialize(
        filter_by_keys(existing.select(*key), incoming.select(key[0]))
    )
    return _build_key_overlap(candidate_keys, key)


def find_shared_keys(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    overlap: KeyOverlap | None = None,
) -> DataFrame:
    """Return the keys in `existing` that also occur in `incoming`.

    Each side is first filtered to the other's leading key values, so only the overlap is shuffled.
    Pass an `overlap` from `find_key_overlap` to avoid rescanning `existing`. See `with_match_flag`
    for `partition_by`.
    """
    if overlap is None:
        candidate_keys = filter_by_keys(existing.select(*key), incoming.select(key[0]))
        if not key[1:]:
            return candidate_keys
        overlap = _build_key_overlap(candidate_keys, key)
    incoming = incoming.join(overlap.leading, key[0], "left_semi")
    if partition_by:
        return (
            with_match_flag(overlap.keys, incoming, key, partition_by)
            .filter("has_match")
            .select(*key)
        )
    return overlap.keys.join(incoming, list(key), "left_semi")


def with_match_flag(
    df: DataFrame, other: DataFrame, key: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Add `has_match`, indicating whether the row's key exists in `other`. Null keys never match.

    `partition_by` is a subset of the key shared by only a few rows, such as a team's key. These
    rows stay co-located and compress well, whereas a join would shuffle them by the full key.
    """
    other_keys = other.select(*key, lit(True).alias("_is_other")).dropna()
    return (
        df.withColumn("_is_other", lit(False))
        .unionByName(other_keys, allowMissingColumns=True)
        .repartition(*partition_by)
        .withColumn("has_match", F.max("_is_other").over(Window.partitionBy(*key)))
        .filter(~col("_is_other"))
        .drop("_is_other")
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`."""
    if existing.isEmpty():
        return df
    return df.join(
        materialize(find_shared_keys(existing, df, key)), list(key), "left_anti"
    )


def _build_key_overlap(keys: DataFrame, key: Sequence[str]) -> KeyOverlap:
    return KeyOverlap(
        keys, broadcast_if_small(materialize(keys.select(key[0]).distinct()))
    )


def _has_null_key(key: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in key))
