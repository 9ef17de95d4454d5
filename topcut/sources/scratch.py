"""Scratch storage for intermediate results, shared by all executors and safe from executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks as threads in a single JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class _TemporaryFolder:
    """A new, randomly named directory in shared storage. Only these are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.name = f"{parent or get_shared_folder(spark)}/topcut-{uuid4().hex}"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.name)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@cache
def _session_root(spark: SparkSession) -> str:
    folder = _TemporaryFolder(spark)
    folder.remove_at_exit()
    return folder.name


def _current_root(spark: SparkSession) -> str:
    return _scoped_scratch_root.get() or _session_root(spark)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage. Its contents do not outlive the application."""
    return f"{_current_root(spark)}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit, as long-running streams require."""
    folder = _TemporaryFolder(spark)
    token = _scoped_scratch_root.set(folder.name)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, folders_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `df` to shared storage as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a cache it needs no unpersist, and
    downstream plans get column pruning and accurate size statistics for join selection. `reader`
    is the session used to read the data back, and defaults to the session of `df`.
    """
    spark = reader or df.sparkSession
    return _write_and_read_back(df, new_scratch_path(spark), spark, folders_by)


class IterationCheckpoint:
    """A checkpoint for an iteratively updated DataFrame. Each version deletes the previous one."""

    def __init__(self):
        self._latest: _TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous checkpoint.

        `df` may depend on the previous checkpoint, but nothing may read that one afterwards.
        """
        spark = df.sparkSession
        previous, self._latest = self._latest, _TemporaryFolder(
            spark, _current_root(spark)
        )
        checkpointed = _write_and_read_back(df, f"{self._latest.name}/rows", spark)
        if previous:
            previous.remove()
        return checkpointed


def _write_and_read_back(
    df: DataFrame, path: str, reader: SparkSession, folders_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=folders_by)
    return reader.read.schema(df.schema).parquet(path)
