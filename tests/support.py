"""Test helpers for building source directories and comparing results."""

import math
import os
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from topcut import plain_sql, tables

INPUT_TABLES = {
    table.name: table
    for table in (
        tables.SITE_PAGES,
        tables.CATALOG_PAGES,
        tables.WEB_PAGES,
        tables.SCRAPED_TOURNAMENTS,
        tables.SCRAPED_STANDINGS,
        tables.RULESET_ERAS,
        tables.TOURNAMENTS,
        tables.APPEARANCES,
        tables.SPECIES,
    )
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Source:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, **rows_by_table: list[tuple]) -> "Source":
        """Append a Parquet file to each named table, creating any other missing tables empty."""
        for name, table in INPUT_TABLES.items():
            table_dir = self.folder / f"{name}.parquet"
            if name in rows_by_table or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                schema = pa.schema(
                    {c: ARROW_TYPES[dtype] for c, dtype in table.columns.items()}
                )
                values = rows_by_table.get(name, [])
                rows = [dict(zip(schema.names, row, strict=True)) for row in values]
                file_index = len(list(table_dir.iterdir()))
                pq.write_table(
                    pa.Table.from_pylist(rows, schema),
                    table_dir / f"{file_index}.parquet",
                )
                # The streaming file source processes files in modification-time order.
                os.utime(
                    table_dir / f"{file_index}.parquet",
                    (make_timestamp(file_index).timestamp(),) * 2,
                )
        return self

    def rows(self, table_name: str) -> list[Row]:
        return _arrow_to_rows(pq.read_table(self.folder / f"{table_name}.parquet"))

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in INPUT_TABLES:
                connection.register(
                    name, pq.read_table(self.folder / f"{name}.parquet")
                )
            return connection.sql(query).to_arrow_table()

    def stated(self, name: str) -> list[Row]:
        """Run the named `plain_sql` statement in DuckDB and return its rows."""
        return _arrow_to_rows(self.sql(plain_sql.build_statement(name)))


def make_timestamp(minutes: float) -> datetime:
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_team_rows(event_id, placement, player, members, country="Peru") -> list[tuple]:
    """Build one appearance row per team member."""
    return [(event_id, placement, player, country, member) for member in members]


def make_tournament_row(
    event_id, name="Cup", era="gen_9", date="01 Mar 20", size=8
) -> tuple:
    return (event_id, date, "Peru", name, size, "Ana", era)


def make_tournament_snapshot(
    event_id, minutes, title="Cup", ruleset="New Rules", size="8"
) -> tuple:
    """Build a row for one scraped snapshot of a tournament."""
    return (
        event_id,
        make_timestamp(minutes),
        "01 Mar 20",
        "Peru",
        title,
        size,
        "Ana",
        ruleset,
    )


def collect_rows(df: DataFrame) -> list[Row]:
    return _arrow_to_rows(df.toArrow())


def group_rows_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order: floats within a relative tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            a == b
            or (type(a) is type(b) is float and math.isclose(a, b, rel_tol=tolerance))
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _arrow_to_rows(table: pa.Table) -> list[Row]:
    return [Row(**values) for values in table.to_pylist()]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    if isinstance(rows, DataFrame):
        rows = collect_rows(rows)
    elif isinstance(rows, pa.Table):
        rows = _arrow_to_rows(rows)
    return sorted(map(tuple, rows), key=sort_key)
