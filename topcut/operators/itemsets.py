"""Exact frequent itemset mining over multiple groups at once."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    posexplode,
    size,
    sort_array,
)

from topcut.sources.scratch import IterationCheckpoint, materialize


def find_frequent_itemsets(
    df: DataFrame,
    group_by: Sequence[str],
    basket_key: Sequence[str],
    item: str,
    min_count: Column,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 2, 3 and so on, up to and including the first empty result.

    `df` must have one row per basket and item. An itemset is frequent if at least `min_count`
    baskets in its group contain it; the threshold may depend on the `group_by` columns. Each
    result has those columns, the sorted `items` and the support count `n_baskets`.

    Only extensions of frequent itemsets are counted, so a large basket is never expanded into
    all its subsets. Unlike FP-growth, which sends all baskets with a popular item to one task,
    every step here uses partial aggregation.
    """
    is_frequent = col("n_baskets") >= min_count
    singletons = (
        df.groupBy(*group_by, item)
        .agg(count("*").alias("n_baskets"))
        .filter(is_frequent)
    )
    baskets = materialize(
        df.join(materialize(singletons), [*group_by, item], "left_semi")
        .groupBy(*group_by, *basket_key)
        .agg(sort_array(collect_list(item)).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy(*group_by, "rest")
        .agg(count("*").alias("copies"))
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.select("*", posexplode("rest").alias("slot", "next")).select(
            *group_by,
            "copies",
            concat("items", array("next")).alias("items"),
            F.slice("rest", col("slot") + 2, size("rest")).alias("rest"),
        )

    prefixes = extend_itemsets(baskets.withColumn("items", F.slice("rest", 1, 0)))
    checkpoint = IterationCheckpoint()
    while True:
        candidates = extend_itemsets(prefixes)
        support = candidates.groupBy(*group_by, "items").agg(
            F.sum("copies").alias("n_baskets")
        )
        frequent = materialize(support.filter(is_frequent))
        yield frequent
        if frequent.isEmpty():
            return
        extensible = candidates.filter(size("rest") > 0)
        prefixes = checkpoint.store(
            extensible.join(frequent, [*group_by, "items"], "left_semi")
        )
