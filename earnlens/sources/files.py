"""Small-file I/O and directory listings on any Hadoop file system that Spark uses."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from earnlens.errors import ConcurrentWriteError, InvalidFolderError


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class Folder:
    """Hadoop FileSystem operations relative to `path`. PySpark has no public API for these."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._at(name)) if self.exists(name) else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as `data/period=*/*`."""
        if any(wildcard in self.path for wildcard in "*?[]{}\\"):
            raise InvalidFolderError(
                f"{self.path} would be taken for a pattern; choose another name"
            )
        entries = self._system.globStatus(self._at(pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def usage(self) -> StorageUsage:
        if not self.exists():
            return StorageUsage(0, 0)
        summary = self._system.getContentSummary(self._at(""))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise ConcurrentWriteError(
                f"another job has written {self.path}/{new_name}"
            )

    def delete(self, names: Iterable[str]) -> None:
        """Delete paths recursively. Use only on directories that the caller created."""
        for name in names:
            self._system.delete(self._at(name), True)

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")


@contextmanager
def publishing(spark: SparkSession, path: str, kind: str) -> Iterator[str]:
    """Yield a staging directory that replaces `path` when the block succeeds.

    The previous version is kept in the sibling directory `_<name>.editions`. If `path` contains
    anything other than earlier output of the same `kind`, this raises and leaves it unchanged.
    """
    target = Folder(spark, path)
    marker_file = f"_{kind}"
    if not target.exists(marker_file) and target.names():
        raise InvalidFolderError(
            f"{target.path} is in use for something other than {kind}"
        )
    parent_path, _, name = target.path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    staging_dir = f"_{name}.editions/{uuid4().hex}"

    yield f"{parent_path}/{staging_dir}"
    parent.write_text(f"{staging_dir}/{marker_file}")
    if target.exists():
        parent.rename(name, f"{staging_dir}.replaced")
    parent.rename(staging_dir, name)
