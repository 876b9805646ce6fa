"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or cloud storage.

    An instance can delete only the directories that it created.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def matches_any(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or directory."""
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def children_with(self, directory: str, name: str) -> list[str]:
        """Return the names of the subdirectories containing ``name``, using a single glob call."""
        escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
        matches = self._hadoop.globStatus(self._path(f"{escaped_dir}/*/{name}")) or []
        return [entry.getPath().getParent().getName() for entry in matches]

    def size(self, directory: str) -> int:
        """Return the total size of ``directory`` in bytes."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def read_start(self, path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(length))

    def write_file(self, path: str, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        self._hadoop.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path and delete any unpublished contents on exit."""
        staging_dir = f"{parent}/{uuid4().hex}"
        self._own_folders.add(staging_dir)
        try:
            yield staging_dir
        finally:
            self.remove_if_own(staging_dir)

    def publish(self, staging_dir: str, destination: str) -> None:
        """Rename a staging directory, or a direct subdirectory, to a path that must not exist."""
        if self._own_folders.isdisjoint({staging_dir, staging_dir.rpartition("/")[0]}):
            raise ValueError(f"{staging_dir} was not staged here")
        if self.exists(destination):
            raise FileExistsError(destination)
        target = self._path(destination)
        self._hadoop.mkdirs(target.getParent())
        if not self._hadoop.rename(self._path(staging_dir), target):
            raise OSError(f"Could not rename {staging_dir} to {destination}")
        self._own_folders.add(destination)

    def remove_if_own(self, directory: str) -> None:
        """Delete ``directory`` only if this instance staged or published it."""
        if directory in self._own_folders:
            self._hadoop.delete(self._path(directory), True)
            self._own_folders.remove(directory)
