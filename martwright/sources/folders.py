"""Directory listing and small text file I/O on any file system configured for Spark."""

import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a directory or file exists at the path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark also skips.

        Returns an empty list if the directory does not exist.
        """
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds_directly(self, urls: Iterable[str]) -> bool:
        """Return whether none of ``urls`` is in a subdirectory. All must be at or under the path."""
        depth = self._system.makeQualified(self._path).depth()
        return all(urlsplit(url).path.count("/") <= depth + 1 for url in urls)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of the small text file ``name``."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create the file ``name`` containing ``text``."""
        target = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer.")

    def rename(self, name: str, new_name: str) -> None:
        """Rename the file ``name`` to ``new_name``, which must not already exist."""
        source, target = (
            self._new_path(self._path, filename) for filename in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"{source.toString()} cannot be renamed to {new_name}.")
