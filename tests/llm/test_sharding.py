from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.support import assert_no_python_udfs, make_documents_df
from tests.support import assert_same_rows, group_rows_by, collect_rows
from topcut.llm.sharding import assign_shards, write_shards

SOURCE_COUNTS = {"web": 1500, "books": 601, None: 250, "rare": 23}
ROWS = [
    (n, f"text {n}", source)
    for n, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


def collect_and_validate_shards(sharded_df):
    """Return rows by shard, asserting slots are contiguous and sizes differ by at most one."""
    shards = group_rows_by(collect_rows(sharded_df), lambda row: row.shard)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    return shards


def test_shards_preserve_source_distribution(spread_out):
    sharded_df = assign_shards(make_documents_df(spread_out, ROWS), 12)
    assert_no_python_udfs(sharded_df)
    shards = collect_and_validate_shards(sharded_df)
    assert sorted(shards) == list(range(12))
    for rows in shards.values():
        counts = Counter(row.source for row in rows)
        assert all(
            abs(counts[source] - size / 12) < 2
            for source, size in SOURCE_COUNTS.items()
        )


def test_small_sources_are_balanced_across_shards(spark):
    rows = [(n, "", f"host {n}" if n % 2 else "web") for n in range(2000)]
    for shard in collect_and_validate_shards(
        assign_shards(make_documents_df(spark, rows), 5)
    ).values():
        assert 170 < sum(row.source == "web" for row in shard) < 230


def test_assignment_depends_on_seed_not_partitioning(spark):
    def get_assignments(df, seed):
        sharded_df = assign_shards(df, 4, seed=seed)
        return set(collect_rows(sharded_df.select("doc_id", "shard", "slot")))

    documents_df = make_documents_df(spark, ROWS)
    baseline = get_assignments(documents_df.coalesce(1), 1)
    assert baseline == get_assignments(documents_df.repartition(7), 1)
    assert len(baseline & get_assignments(documents_df, 2)) < 20


def test_edge_case_rows_get_unique_slots(spread_out):
    rows = [(1, "same", "a")] * 40 + [
        (1, "other", "a"),
        (None, None, None),
        (2, "x" * 2**21, ""),
    ]
    documents_df = make_documents_df(spread_out, rows).selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(documents_df, 5)
    assert sharded_df.columns == [*documents_df.columns, "slot"]
    assert len(collect_and_validate_shards(sharded_df)) == 5
    assert_same_rows(sharded_df.select("doc_id", "text", "source"), rows)


def test_fewer_rows_than_shards(spark):
    assert (
        len(
            collect_and_validate_shards(
                assign_shards(make_documents_df(spark, ROWS[:3]), 40)
            )
        )
        == 3
    )
    assert assign_shards(make_documents_df(spark, []), 40).count() == 0


def test_shards_are_written_in_slot_order(spread_out, target):
    write_shards(assign_shards(make_documents_df(spread_out, ROWS[:300]), 3), target)
    for shard in range(3):
        files = sorted(Path(target, f"shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(100))
        assert all(row["text"] == f"text {row['doc_id']}" for row in rows)
