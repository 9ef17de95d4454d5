"""Test that vectors are replicated only as much as needed to use all available cores."""

from pyspark import SparkContext
from pyspark.sql.functions import array, col, cos, format_string, lit, sin

from tests.growth.support import measured
from tests.support import collect_rows
from topcut.operators.spectral import find_most_similar


def test_block_multiplication_limits_vector_replication(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)

    def format_id(offset):
        return format_string("%05d", col("id") + offset)

    # Place points on an arc and exclude each point's predecessor from its candidate neighbors.
    points_df = spark.range(16_000)
    angle = col("id") / 4000
    vector = array(cos(angle), sin(angle))
    vectors_df = points_df.select(format_id(0), vector, lit(0)).toDF(
        "a", "vector", "group"
    )
    with measured(spark, tmp_path) as cost:
        actual = collect_rows(
            find_most_similar(
                vectors_df,
                1,
                points_df.select(format_id(0), format_id(-1)).toDF("a", "b"),
            )
        )
    expected_neighbors = {n: n + 1 for n in range(15_999)} | {15_999: 15_997}
    assert {int(row.a): int(row.b) for row in actual} == expected_neighbors
    assert cost.rows_shuffled < 10 * 16_000
