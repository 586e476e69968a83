"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Lists a folder and reads and writes small metadata files in it, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.url: str = self._path.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.holds(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        target_path = self._child(name)
        temp_path = target_path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.url}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by ``remove`` or on Spark shutdown."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/mentionmill-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
