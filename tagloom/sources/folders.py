"""Hadoop FileSystem helpers for folder operations that Spark readers do not expose."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Folder:
    """A path accessed through the session's Hadoop file system. The path need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_committed(self) -> bool:
        """Return whether the folder has a success marker from a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_files(self) -> Iterator[str]:
        """Yield relative paths that Spark readers skip because a component starts with ``_`` or ``.``."""
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        root = self._file_system.makeQualified(self._location).toString().rstrip("/")
        while self._glob(f"{pattern}/*"):
            for entry in self._glob(f"{pattern}/[_.]*"):
                *parents, _ = entry.getPath().toString()[len(root) + 1 :].split("/")
                if not any(name.startswith(("_", ".")) for name in parents):
                    files = self._file_system.listFiles(entry.getPath(), True)
                    while files.hasNext():
                        yield files.next().getPath().toString()[len(root) + 1 :]
            pattern += "/*"

    def _glob(self, pattern: str):
        return self._file_system.globStatus(Folder(self.spark, pattern)._location) or []

    def n_bytes(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def uri(self, prefix: str = "") -> str:
        """Return the URI prefix shared by all entries whose relative path starts with ``prefix``."""
        # Hadoop strips a trailing slash or dot, so append a placeholder character to preserve it.
        padded = self / f"{prefix}x"
        qualified = Folder(
            self.spark, self._file_system.makeQualified(padded._location).toString()
        )
        return qualified._location.toUri().toString()[:-1]

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return other.uri().startswith(self.uri())

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: Folder) -> None:
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._file_system,
            self._location,
            target._file_system,
            target._location,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )


class TemporaryFolder(Folder):
    """A new folder that is deleted when its ``with`` block exits, or otherwise at application exit."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
