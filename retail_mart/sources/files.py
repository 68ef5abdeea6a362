"""Minimal folder operations for the warehouse, on any file system that Spark supports."""

import re
import time
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def make(self, name: str = "") -> None:
        if not self._system.mkdirs(self._child(name)):
            raise OSError(f"Cannot create {self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, sorted."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def last_change(self, name: str) -> float:
        """Return the latest modification time of a file or folder tree, in Unix seconds."""
        stack = [self._system.getFileStatus(self._child(name))]
        latest_millis = 0
        while stack:
            status = stack.pop()
            latest_millis = max(latest_millis, status.getModificationTime())
            if status.isDirectory():
                try:
                    stack += self._system.listStatus(status.getPath())
                except Py4JJavaError:
                    # A concurrent writer just moved the folder.
                    return time.time()
        return latest_millis / 1000

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name} first.")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._system.globStatus(
                self._new_path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )
