"""Basic file operations on the file system that Spark is configured to use."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with the given name exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths matching a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename, if any, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self / subdir))

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time, in milliseconds since the epoch."""
        self._fs.setTimes(self._hadoop_path(self / name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        staging_name = self.new_draft()
        stream = self._fs.create(self._hadoop_path(self / staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    @staticmethod
    def new_draft() -> str:
        """Return a unique staging name. Spark's readers skip names that start with ``_``."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Commit staged output by renaming it to ``name``, which must not already exist."""
        target = self._hadoop_path(self / name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self / name} has been written by another job")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self / staging_name), target):
            raise OSError(f"could not publish {self / name}")

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []
