"""Directory listing and small-file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

LINE_READ_BYTES = 1 << 12


class ManagedDirectory(NamedTuple):
    """A directory created by this process. The library never deletes any other kind of path."""

    path: str
    remove: Callable[[], object]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def resolved(self, path: str) -> str:
        """Resolve an existing path, following mount points."""
        return self._fs.resolvePath(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def walk(self, root: str, path: str) -> Iterator[tuple[str, int, int]]:
        """Yield the ``root``-relative path, size and modification time (ms) of each file at or under ``path``."""
        start_path = f"{root}/{path}"
        stack = (
            [(path, self._fs.getFileStatus(self._path(start_path)))]
            if self.exists(start_path)
            else []
        )
        while stack:
            path, status = stack.pop()
            if status.isFile():
                yield path, status.getLen(), status.getModificationTime()
            else:
                children = self._fs.listStatus(self._path(f"{root}/{path}"))
                stack += (
                    (f"{path}/{child.getPath().getName()}", child) for child in children
                )

    def first_line(self, path: str) -> bytes:
        """Read up to and including the first line feed, or the whole file if there is none."""
        stream = self._fs.open(self._path(path))
        line = bytearray()
        try:
            while not line.endswith(b"\n") and (
                block := stream.readNBytes(LINE_READ_BYTES)
            ):
                line += b"".join(block.partition(b"\n")[:2])
            return bytes(line)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        self.make_folder(new_path.rpartition("/")[0])
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def new_folder(self, parent: str) -> ManagedDirectory:
        """Generate a unique directory path under ``parent``."""
        path = f"{parent}/{uuid.uuid4().hex}"
        return ManagedDirectory(path, lambda: self._fs.delete(self._path(path), True))
