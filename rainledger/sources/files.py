"""Small-file operations on any Hadoop-compatible file system available to the Spark session.

Used for commit records, saved models and directory listings. Table data always goes through Spark's
own readers and writers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, resolved with the session's settings."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._parse(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> SharedPath:
        return self._beside(self._parse(f"{self}/{child}"))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching paths in sorted order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> SharedPath | None:
        """Return the last path in :meth:`matches`, if any, without fetching the others."""
        statuses = self._fs.globStatus(self._path)
        if not statuses:
            return None
        return self._beside(statuses[len(statuses) - 1].getPath())

    def files(self) -> Iterator[tuple[str, int]]:
        """Lazily yield the name and modification time of each file in this directory."""
        listing = self._fs.listStatusIterator(self._path)
        while listing.hasNext():
            if (status := listing.next()).isFile():
                yield status.getPath().getName(), status.getModificationTime()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text. It must not already exist."""
        temp_path = self._beside(self._path.getParent()) / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target}: it exists already")

    def _beside(self, hadoop_path: JavaObject) -> SharedPath:
        """Wrap ``hadoop_path``, reusing this file system because a lookup takes many JVM calls."""
        other = SharedPath.__new__(SharedPath)
        other._parse, other._fs, other._path = self._parse, self._fs, hadoop_path
        return other


class ManagedFolder(SharedPath):
    """A uniquely named directory created and owned by this object, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
