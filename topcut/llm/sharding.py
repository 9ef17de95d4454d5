"""Stratified sharding in native Spark that preserves the source distribution in each shard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from topcut.llm.corpus import with_surrogate_key
from topcut.operators.joins import skew_aware_join
from topcut.operators.ordering import range_partition, with_position, with_sum_before


def assign_shards(
    documents: DataFrame, n_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a contiguous zero-based index within the shard.

    Rows are ranked within each stratum by a seeded hash of their id. Row k of n gets the
    fractional rank (k + phase) / n, which spreads every stratum evenly between 0 and 1. All rows
    are then sorted by fractional rank and split into shards whose sizes differ by at most one.
    The phase is a seeded per-stratum offset that keeps small strata from all landing in the
    middle shard.

    Both rankings run on range partitions of a few narrow columns, so no stratum is forced into a
    single task and the text is shuffled only once. The result is independent of the input
    partitioning. Null is treated as its own stratum. Duplicate rows and rows with null ids each
    get their own slot, with ties broken by text. If there are fewer rows than shards, some shards
    are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_rows = with_surrogate_key(documents)
    sort_keys = keyed_rows.select(
        "identity",
        struct(col("row")[stratify_by].alias("value")).alias("stratum"),
        xxhash64(lit(seed), "row.doc_id").alias("lot"),
    )
    partitioned = range_partition(sort_keys, "stratum", "lot", "identity")
    n_rows = max(partitioned.count(), 1)

    ranked = with_sum_before(partitioned, ["stratum"], lit(1), "rank")
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(1 << 30)) / (1 << 30)
    fractional_ranks = skew_aware_join(
        ranked, partitioned.groupBy("stratum").count(), "stratum"
    ).select("identity", ((col("rank") + phase) / col("count")).alias("fraction"))
    assignments = (
        with_position(fractional_ranks, "fraction", "identity")
        .withColumn("scaled", (col("sort_position") - 1) * n_shards)
        .selectExpr(
            "identity",
            f"CAST(scaled DIV {n_rows} AS INT) AS shard",
            f"scaled % {n_rows} DIV {n_shards} AS slot",
        )
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return (
        keyed_rows.join(assignments, "identity")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
