"""Path helpers for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop file system. Supports listing and creation, but not deletion."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme and authority that executors need."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob. Return an empty list if the folder does not exist."""
        file_system, glob = (self / pattern)._resolve()
        return [
            status.getPath().getName() for status in file_system.globStatus(glob) or []
        ]

    def fingerprint(self) -> tuple[str, int, int, int]:
        """Return the qualified path, modification time, file count and size in bytes, for change detection."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return (
            self.qualified(),
            modified_at,
            summary.getFileCount(),
            summary.getLength(),
        )

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty file; fail if it exists."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Create a small text file; fail if it exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()
