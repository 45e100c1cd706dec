"""Hadoop FileSystem helpers for listing directories and managing small marker files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def locate(spark: SparkSession, path: str) -> Location:
    """Resolve a path or URI to a :class:`Location` the same way ``spark.read`` would."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return Location(path.rstrip("/"), hadoop_path, fs)


def split_paths(paths: JavaObject) -> list[list[str]]:
    """Split each path in a Java array into components, without a Py4J call per element."""
    joined = (
        getattr(SparkContext._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return [path.split("/") for path in joined.split("\0") if path]


class Location:
    """A file or directory, which may not exist. Create instances with :func:`locate`."""

    def __init__(self, path: str, hadoop_path: JavaObject, files: JavaObject):
        self.path = path
        self._hadoop_path = hadoop_path
        self._files = files

    def __truediv__(self, name: str) -> Location:
        return Location(
            f"{self.path}/{name}", self._hadoop_path.suffix(f"/{name}"), self._files
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def overlaps(self, other: Location) -> bool:
        """Return whether the locations are equal or one is nested under the other."""
        prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def names(self) -> Iterator[str]:
        """Yield the entry names visible to Spark, or nothing if the directory does not exist."""
        if not self.exists():
            return
        entries = self._files.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                yield name

    def all_names(self) -> list[str]:
        """Return the same entries as :meth:`names`, using a constant number of JVM calls."""
        if not self.exists():
            return []
        file_util = getattr(SparkContext._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = split_paths(
            file_util.stat2Paths(self._files.listStatus(self._hadoop_path))
        )
        return [name for *_, name in paths if not name.startswith(_HIDDEN_PREFIXES)]

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def read_text(self) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._hadoop_path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


class NewFolder(Location):
    """A directory created and owned by this object. Only owned directories may be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        folder = parent / self.name
        super().__init__(folder.path, folder._hadoop_path, folder._files)
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)
