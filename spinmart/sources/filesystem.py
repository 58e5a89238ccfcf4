"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(
        self, spark: SparkSession, path: str, within: StoragePath | None = None
    ):
        self._spark = spark
        self._text = path.rstrip("/")
        self._java_class = (
            within._java_class
            if within
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._files = (
            within._files
            if within
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    @cached_property
    def _path(self):
        return self._java_class(self._text or "/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}", within=self)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def escaped_uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths_of(self._files.listStatus(self._path))
        )

    def matches(self, limit: float = float("inf")) -> list[str] | None:
        """Expand this path as a glob pattern. Return None if there are more than ``limit`` matches."""
        statuses = self._files.globStatus(self._path) or []
        return self._paths_of(statuses) if len(statuses) <= limit else None

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths in a FileStatus array, fetched in bulk to avoid one JVM call per path."""
        if not statuses:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"Could not make {self}")

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``. Fail if the target exists, since Hadoop would move the path inside it."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on uniquely named working directories created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode("utf-8"))
