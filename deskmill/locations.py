"""File and directory utilities for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Location:
    """A path resolved through the Hadoop FileSystem API, as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, using a scheme that Arrow's file systems recognize."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def absolute(self) -> str:
        """Return the absolute, unencoded path, omitting the scheme for local files."""
        return self._files.makeQualified(self._path).toString().removeprefix("file:")

    def hidden_sibling(self, suffix: str) -> str:
        """Return the path ``.<name>.<suffix>`` in the same directory. Spark's readers ignore dot-prefixed names."""
        path = self._files.makeQualified(self._path)
        return f"{path.getParent().toString().rstrip('/')}/.{path.getName()}.{suffix}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        entries = (
            self._paths_of(self._files.listStatus(self._path)) if self.exists() else []
        )
        return [path.rpartition("/")[2] for path in entries]

    def _paths_of(self, statuses: JavaArray | None) -> list[str]:
        """Convert file statuses to paths, fetching them from the JVM in a single transfer."""
        if not statuses:
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of the directory's contents."""
        return self._files.getContentSummary(self._path).getLength()

    def count_matches(self) -> int:
        """Count the files and directories that match the path as a glob pattern."""
        return len(self._files.globStatus(self._path) or [])

    def touch(self) -> None:
        """Create an empty file if it doesn't already exist."""
        self._files.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a short string to the file, overwriting any existing content."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        """Return the content of a small file, or an empty string if it doesn't exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.absolute()} to {target.absolute()}.")

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def readable_path(uri: Column | str) -> Column:
    """Convert a file URI from scan metadata to the format returned by ``Location.absolute``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:(//)?", ""
    )
