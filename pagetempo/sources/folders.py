"""Minimal wrappers around the Hadoop FileSystem API, for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession

# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the default file system."""
        return self._system.makeQualified(self._location).toUri().toString()

    @property
    def full_path(self) -> str:
        """Like `uri`, but without percent-encoding, as Spark's readers expect."""
        return self._system.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted and relative to this folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        ]

    def find_last(self, pattern: str) -> str | None:
        """Return the last matching file name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/pagetempo-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
