"""File utilities for any Hadoop-compatible file system.

New files become visible atomically on every file system. Concurrent writers are only safe where rename is
atomic and fails if the target exists, such as on HDFS. Elsewhere, and on S3 in particular, run one writer
per directory at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._storage = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The directory's normalized, fully qualified URI."""
        return self._storage.makeQualified(self._hadoop_path(self.path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._storage.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.holds(""):
            return []
        entries = self._storage.listStatus(self._hadoop_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._storage.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._storage.mkdirs(self._hadoop_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._storage.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._storage.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, raising `OSError` if the target exists or the rename fails."""
        target = self._hadoop_path(self / new_name)
        self._storage.mkdirs(target.getParent())
        if self.holds(new_name) or not self._storage.rename(
            self._hadoop_path(self / name), target
        ):
            raise OSError(f"Cannot rename {self / name} to {self / new_name}.")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a subdirectory that the caller will create and may later `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory named by this instance's `new_name`. Any other name raises `KeyError`."""
        self._own.remove(name)
        self._storage.delete(self._hadoop_path(self / name), True)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique temporary subdirectory path, and delete only that subdirectory on exit."""
        name = self.new_name("scratch")
        try:
            yield self / name
        finally:
            self.discard(name)
