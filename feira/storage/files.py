"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent``, yield its name, and delete it on exit."""
        name = f"feira-{uuid.uuid4().hex}"
        folder = self._path(f"{parent}/{name}")
        self._system.mkdirs(folder)
        try:
            yield name
        finally:
            self._system.delete(folder, True)

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders that the caller created in this run."""
        self._system.delete(self._path(folder), True)

    def create(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)
