"""Read and write small text files on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder in shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def location(self) -> str:
        """The folder's fully qualified URI."""
        return self._files.makeQualified(self._folder).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden files, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether a file exists."""
        return self._files.exists(self._path(name))

    def read(self, name: str) -> str:
        """Return a file's contents as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. Raises `FileExistsError` instead of overwriting an existing file."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def _path(self, name: str):
        return self._folder.suffix(f"/{name}")
