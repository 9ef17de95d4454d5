"""Readers for input tables.

A source directory stores each table as `NAME.parquet`, either a single file or a directory. For
batch jobs, the source can also be an upstream job's target, whose published tables are then read.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from topcut.session import apply_job_defaults
from topcut.sources.warehouse import Warehouse
from topcut.tables import Table

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class MissingColumns(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_tables(spark, source, table)[0]


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read input tables in the given order. All published tables come from the same release."""
    apply_job_defaults(spark)
    warehouse = Warehouse(spark, source)
    return [
        (
            warehouse.read(table)
            if warehouse.holds(table)
            else _read_parquet(spark, source, table)
        )
        for table in tables
    ]


def _read_parquet(spark: SparkSession, source: str, table: Table) -> DataFrame:
    path = f"{source}/{table.name}.parquet"
    _require_columns(spark, path, table)
    return spark.read.schema(table.ddl).parquet(path)


def stream_table(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    apply_job_defaults(spark)
    _require_columns(spark, f"{source}/{table.name}.parquet", table)
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(f"{source}/{{{table.name}.parquet}}")


def _require_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if the files lack a declared column, which Spark would silently read as null."""
    try:
        actual_cols = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as exc:
        if exc.getCondition() == _SCHEMA_INFERENCE_ERROR:
            return
        raise
    if missing_cols := table.columns.keys() - actual_cols:
        raise MissingColumns(
            f"{path} lacks the columns {', '.join(sorted(missing_cols))}"
        )


def input_fingerprint(spark: SparkSession, source: str, *tables: Table) -> str:
    """Return a digest that changes when a file in these tables is added, removed or rewritten."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    hash_dfs = [
        df.select(file_hash.alias("stamp"))
        for df in read_tables(spark, source, *tables)
    ]
    return str(
        reduce(DataFrame.union, hash_dfs).distinct().agg(bit_xor("stamp")).first()[0]
    )


def input_generation(spark: SparkSession, source: str, *tables: Table) -> str:
    """Return a token that changes when any of these tables is replaced, but not on a merge."""
    warehouse = Warehouse(spark, source)
    unpublished = [table for table in tables if not warehouse.holds(table)]
    releases = [warehouse.replaced_in(table) for table in tables]
    return f"{warehouse.target} {releases} {unpublished and input_fingerprint(spark, source, *unpublished)}"
