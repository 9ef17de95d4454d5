"""Lightweight file operations on Spark's configured file system."""

import re
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def new_version_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def is_version_name(name: str) -> bool:
    return bool(re.fullmatch(r"\d{8}T\d{6}-[0-9a-f]{12}", name))


class Folder:
    """A directory on a Hadoop-compatible file system. Intended for metadata, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._hadoop.Path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. The destination must not exist."""
        src, dst = (self._hadoop.Path(self._path, child) for child in (name, new_name))
        if self._fs.exists(dst) or not self._fs.rename(src, dst):
            raise OSError(f"could not move {src.toString()} to {dst.toString()}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop.Path(self._path, f"_partial-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            temp_path, self._hadoop.Path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by another job"
            )
