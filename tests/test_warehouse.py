from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from topcut.operators.keys import KeyViolation, find_key_overlap
from topcut.sources import scratch
from topcut.sources.inputs import read_table
from topcut.sources.warehouse import Warehouse
from topcut.tables import Table

NUMBERS_TABLE = Table(
    "numbers",
    {"id": "bigint", "word": "string"},
    key=("id",),
    order=("id",),
    bucket="id DIV 10",
)


def make_numbers_df(spark, ids, word="old"):
    return spark.createDataFrame([(word, n) for n in ids], "word string, id int")


def test_drafts_are_not_visible_until_published(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, [1]))
    draft = warehouse.draft(NUMBERS_TABLE, make_numbers_df(spark, [2], "new"))
    assert_same_rows(Warehouse(spark, target).read(NUMBERS_TABLE), [(1, "old")])
    warehouse.publish(draft)
    assert_same_rows(Warehouse(spark, target).read(NUMBERS_TABLE), [(2, "new")])


@pytest.mark.parametrize("ids", [[2, 2], [None]])
def test_key_violation_leaves_table_unchanged(spark, target, ids):
    Warehouse(spark, target).replace(NUMBERS_TABLE, make_numbers_df(spark, [1]))
    with pytest.raises(KeyViolation, match="numbers"):
        Warehouse(spark, target).replace(NUMBERS_TABLE, make_numbers_df(spark, ids))
    assert_same_rows(Warehouse(spark, target).read(NUMBERS_TABLE), [(1, "old")])


def test_append_rejects_existing_key(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, [1]))
    with pytest.raises(KeyViolation):
        warehouse.draft_append(NUMBERS_TABLE, make_numbers_df(spark, [1, 2]))


def test_append_validates_against_precomputed_key_overlap(spark, target):
    warehouse = Warehouse(spark, target)
    existing = warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, [1, 3]))
    overlap = find_key_overlap(
        existing, make_numbers_df(spark, [1, 2]), NUMBERS_TABLE.key
    )
    with pytest.raises(KeyViolation):
        warehouse.draft_append(NUMBERS_TABLE, make_numbers_df(spark, [1, 2]), overlap)
    draft = warehouse.draft_append(NUMBERS_TABLE, make_numbers_df(spark, [2]), overlap)
    assert_same_rows(warehouse.read_draft(draft).select("id"), [(1,), (2,), (3,)])


def test_merge_rewrites_only_affected_files(spread_out, tmp_path):
    warehouse = Warehouse(spread_out, str(tmp_path / "a target ü"))
    files_before = set(
        warehouse.replace(
            NUMBERS_TABLE, make_numbers_df(spread_out, range(80))
        ).inputFiles()
    )
    replaced_keys = make_numbers_df(spread_out, [0, 1, 99]).select("id")
    warehouse.publish(
        warehouse.draft_merge(
            NUMBERS_TABLE, make_numbers_df(spread_out, [1, 99], "new"), replaced_keys
        )
    )
    merged = Warehouse(spread_out, warehouse.target).read(NUMBERS_TABLE)
    assert_same_rows(
        merged, [(1, "new"), (99, "new"), *((n, "old") for n in range(2, 80))]
    )
    assert len(files_before) == 8 and len(files_before - set(merged.inputFiles())) == 1


def test_first_merge_partitions_unpartitioned_table(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace(
        replace(NUMBERS_TABLE, bucket=None), make_numbers_df(spark, [1, 20])
    )
    updates = make_numbers_df(spark, [1], "new")
    warehouse.publish(
        warehouse.draft_merge(NUMBERS_TABLE, updates, updates.select("id"))
    )
    assert_same_rows(warehouse.read(NUMBERS_TABLE), [(1, "new"), (20, "old")])
    assert_same_rows(warehouse.read(NUMBERS_TABLE, near=updates), [(1, "new")])
    assert warehouse.replaced_in(NUMBERS_TABLE) == 1


def test_concurrent_publish_fails_for_second_writer(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.publish(by="faster")
    with pytest.raises(FileExistsError):
        second_writer.publish(by="slower")
    assert Warehouse(spark, target).notes == {"by": "faster"}


def test_warehouse_loads_latest_release(spark, target):
    for number in range(1, 20):
        Warehouse(spark, target).publish(number=number)
        assert Warehouse(spark, target).notes == {"number": number}


def exists(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_iteration_checkpoint_keeps_only_latest_version(spark):
    checkpoint = scratch.IterationCheckpoint()
    first = checkpoint.store(spark.range(2))
    second = checkpoint.store(first.selectExpr("id + 1 AS id"))
    assert_same_rows(second, [(1,), (2,)])
    assert not exists(first)


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        inner_df = scratch.materialize(spark.range(3))
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": "yarn"}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_folder(session) == "hdfs:///shared"


def test_warehouse_target_can_be_read_as_source(spark, target):
    Warehouse(spark, target).replace(NUMBERS_TABLE, make_numbers_df(spark, [1]))
    assert_same_rows(read_table(spark, target, NUMBERS_TABLE), [(1, "old")])
