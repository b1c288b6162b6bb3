"""Folder operations and atomic publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession

PENDING_PREFIX = "_pending-"


class Folder:
    """A folder on a local or shared file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._files.makeQualified(self._root).toUri().getPath()

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def find(self, name_pattern: str) -> Iterator[str]:
        """Yield the relative paths of files and folders, at any depth, whose names match a glob."""
        parent_glob = self.path
        for depth in count(1):
            if not self._files.globStatus(self._hadoop_path(f"{parent_glob}/*")):
                return
            for status in self._files.globStatus(
                self._hadoop_path(f"{parent_glob}/{name_pattern}")
            ):
                yield "/".join(status.getPath().toString().split("/")[-depth:])
            parent_glob += "/*"

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child, raising ``OSError`` if the target exists or the rename fails."""
        source = self._hadoop_path(self.child(name))
        target = self._hadoop_path(self.child(new_name))
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"Could not create {self.child(new_name)}; is another job writing there?"
            )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Atomically create ``name`` and return its path.

        ``write`` writes to a hidden staging path, which is then renamed. If ``name`` already exists,
        it is treated as complete: ``write`` is not called and nothing is overwritten.
        """
        if not self.holds(name):
            staging_name = f"{PENDING_PREFIX}{uuid.uuid4().hex}"
            write(self.child(staging_name))
            self.rename(staging_name, name)
        return self.child(name)

    def publish_table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Publish the result of ``compute()`` as Parquet unless it already exists, then read it back."""
        return self.spark.read.parquet(
            self.publish(name, lambda path: compute().write.parquet(path))
        )

    def publish_text(self, name: str, text: str) -> None:
        def write(path: str) -> None:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

        self.publish(name, write)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class RunFolder(Folder):
    """The output folder for a single job run.

    Each output is published once, so a restarted job only computes the missing outputs. Settings are
    recorded first, and a run with different settings is rejected to avoid mixing results.
    """

    SETTINGS = "_settings.json"
    COMPLETE = "_SUCCESS"

    def __init__(self, spark: SparkSession, path: str, settings: Mapping[str, object]):
        super().__init__(spark, path)
        if not self.holds(self.SETTINGS) and any(
            not name.startswith(PENDING_PREFIX) for name in self.names()
        ):
            raise ValueError(
                f"{self.path} holds files that no run wrote; choose a new folder"
            )
        requested_json = json.dumps(settings, sort_keys=True)
        self.publish_text(self.SETTINGS, requested_json)
        stored_json = self.read_text(self.SETTINGS)
        if stored_json != requested_json:
            raise ValueError(
                f"{self.path} belongs to a run with other settings ({stored_json}); choose a new folder"
            )

    def mark_complete(self) -> None:
        self.publish_text(self.COMPLETE, "")
