"""Atomic overwrites, appends and merges for Parquet tables.

Rows are validated and staged in a new directory, `TARGET/TABLE/VERSION`. Each release commits a
small numbered manifest to `TARGET/_releases` that lists the directories of every table. Readers
use the highest-numbered manifest, so multi-table commits are atomic and a failed or interrupted
job has no visible effect. Nothing under the target is ever overwritten or deleted.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topcut.operators.keys import (
    KeyViolation,
    KeyOverlap,
    reporting_key_violations,
    find_shared_keys,
    with_key_check,
)
from topcut.session import run_concurrently
from topcut.sources.buckets import (
    BUCKET_COLUMN,
    bucket_of,
    paths_for_buckets,
    paths_for_rows,
    with_bucket,
)
from topcut.sources.files import Folder, is_version_name, new_version_name
from topcut.sources.scratch import new_scratch_path
from topcut.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTable:
    """A table version that has been written and validated but is not yet visible to readers."""

    table: Table
    paths: list[str]
    replaces_all: bool = True


class Warehouse:
    """The tables under a target directory, as of the latest release when it was opened.

    Without a target, tables are written to a scratch directory scoped to the application.
    Only one writer is supported at a time; a concurrent writer fails when it tries to publish.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.target = (target or new_scratch_path(spark)).rstrip("/")
        self._releases = Folder(spark, f"{self.target}/_releases")
        self.release = self._latest_release()
        self.paths: dict[str, list[str]] = {}
        self.notes: dict[str, Any] = {}
        if self.release:
            manifest = json.loads(
                self._releases.read_text(_release_file_name(self.release))
            )
            self.paths = manifest["tables"]
            self.notes = manifest["notes"]

    def holds(self, table: Table) -> bool:
        return table.name in self.paths

    def replaced_in(self, table: Table) -> int | None:
        """Return the release that last fully overwrote the table, ignoring merges and appends."""
        return self.notes.get("replaced_in", {}).get(table.name)

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a table's published rows, if any, pruned to the buckets of `near` when given."""
        paths = self.paths.get(table.name, [])
        if near is not None:
            paths = paths_for_rows(table, paths, near)
        return self.read_draft(StagedTable(table, paths))

    def read_draft(self, staged: StagedTable) -> DataFrame:
        """Read the rows the table will contain once the staged version is published."""
        if not staged.paths:
            return self.spark.createDataFrame([], staged.table.ddl).limit(0)
        paths = [f"{self.target}/{path}" for path in staged.paths]
        return self.spark.read.schema(staged.table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def draft(self, table: Table, df: DataFrame) -> StagedTable:
        """Stage a full overwrite. Raises `KeyViolation` if `df` violates the primary key."""
        df = table.conform(df)
        if not table.order:
            df = with_key_check(df, table.key)
            if table.bucket:
                df = with_bucket(table, df).hint("rebalance", BUCKET_COLUMN)
        elif table.order == table.key:
            df = with_key_check(df.orderBy(table.sort_order), table.key)
        else:
            df = with_key_check(df, table.key).orderBy(table.sort_order)
        with reporting_key_violations(table.name):
            return StagedTable(table, self._write(table, df))

    def draft_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[StagedTable]:
        """Stage full overwrites of several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.draft, *item) for item in table_dfs.items()]
        )

    def draft_append(
        self, table: Table, df: DataFrame, overlap: KeyOverlap | None = None
    ) -> StagedTable:
        """Stage an append of `df` without rewriting existing files.

        An `overlap` computed over all of `df` lets the primary key check skip a table scan.
        """
        return self._together(
            self.paths.get(table.name, []), self.draft(table, df), overlap
        )

    def draft_merge(
        self, table: Table, df: DataFrame, delete_keys: DataFrame
    ) -> StagedTable:
        """Stage a merge that deletes all existing rows matching `delete_keys` and inserts `df`.

        Only the buckets of `delete_keys` are read and rewritten; an unbucketed table is one bucket.
        """
        tasks = [
            partial(self._paths_without, table, delete_keys),
            partial(self.draft, table, df),
        ]
        return self._together(*run_concurrently(self.spark, tasks))

    def draft_merges(
        self, changes: Mapping[Table, DataFrame], delete_keys: DataFrame
    ) -> list[StagedTable]:
        """Stage merges into several tables concurrently, using the same `delete_keys` for each."""
        merges = [
            partial(self.draft_merge, *change, delete_keys)
            for change in changes.items()
        ]
        return run_concurrently(self.spark, merges)

    def publish(self, *staged_tables: StagedTable, **notes: Any) -> None:
        """Atomically commit the staged tables along with the job progress metadata in `notes`."""
        self._release(self.paths, staged_tables, self.notes | notes)

    def start_over(self, *staged_tables: StagedTable) -> None:
        """Publish only these staged tables, dropping all previous tables and metadata."""
        self._release({}, staged_tables, {"started_over_in": self.release + 1})

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read back the published rows."""
        self.publish(self.draft(table, df))
        return self.read(table)

    def superseded_folders(self) -> list[str]:
        """List the table version directories that the latest release no longer references."""
        manifest_json = json.dumps([self.paths, self.notes])
        return [
            f"{self.target}/{table}/{version}"
            for table in Folder(self.spark, self.target).names()
            for version in Folder(self.spark, f"{self.target}/{table}").names()
            if is_version_name(version) and f"{table}/{version}" not in manifest_json
        ]

    def _release(
        self,
        base_paths: dict[str, list[str]],
        staged_tables: Sequence[StagedTable],
        notes: dict,
    ) -> None:
        release = self.release + 1
        new_paths = {staged.table.name: staged.paths for staged in staged_tables}
        if overwritten := {
            staged.table.name: release
            for staged in staged_tables
            if staged.replaces_all
        }:
            notes["replaced_in"] = notes.get("replaced_in", {}) | overwritten
        manifest_json = json.dumps(
            {"tables": base_paths | new_paths, "notes": notes}, indent=1
        )
        self._releases.add_text(_release_file_name(release), manifest_json)
        self.release, self.paths, self.notes = release, base_paths | new_paths, notes
        log.info("release %d of %s changes %s", release, self.target, list(new_paths))

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        version = f"{table.name}/{new_version_name()}"
        output_path = f"{self.target}/{version}"
        log.info("writing %s", output_path)
        if not table.bucket:
            df.write.parquet(output_path)
            return [version]
        df = with_bucket(table, df).sortWithinPartitions(
            BUCKET_COLUMN, *table.sort_order
        )
        df.write.parquet(output_path, partitionBy=BUCKET_COLUMN)
        names = Folder(self.spark, output_path).names()
        return [f"{version}/{name}" for name in names if bucket_of(name)]

    def _paths_without(self, table: Table, delete_keys: DataFrame) -> list[str]:
        paths = self.paths.get(table.name, [])
        if not (affected_paths := paths_for_rows(table, paths, delete_keys)):
            return paths
        retained = self.read_draft(StagedTable(table, affected_paths)).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        return sorted(set(paths).difference(affected_paths)) + self._write(
            table, table.conform(retained)
        )

    def _together(
        self,
        existing_paths: list[str],
        staged: StagedTable,
        overlap: KeyOverlap | None = None,
    ) -> StagedTable:
        """Combine existing and staged files, checking for primary key conflicts between them.

        Each side has already been validated on its own.
        """
        table = staged.table
        if table.key and (
            candidate_paths := paths_for_buckets(
                existing_paths, map(bucket_of, staged.paths)
            )
        ):
            existing = self.read_draft(StagedTable(table, candidate_paths))
            incoming = self.read_draft(staged)
            if conflict := find_shared_keys(
                existing, incoming, table.key, overlap=overlap
            ).first():
                raise KeyViolation(
                    f"{table.name} already holds the primary key {conflict.asDict()}"
                )
        return StagedTable(table, existing_paths + staged.paths, replaces_all=False)

    def _latest_release(self) -> int:
        """Find the latest release by exponential search.

        Release numbers are contiguous, so no directory listing is needed.
        """
        latest, step = 0, 1
        while step:
            if self._releases.holds(_release_file_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _release_file_name(release: int) -> str:
    return f"{release:010d}.json"
