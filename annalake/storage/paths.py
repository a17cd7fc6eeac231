"""File listing and small-file I/O on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        path = self._java("org.apache.hadoop.fs.Path")(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def path(self) -> str:
        """The path component of the URI, without the scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this folder."""
        if not (matches := self._fs.globStatus((self / pattern)._path)):
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_uris = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(uri[len(self.uri) + 1 :] for uri in joined_uris.split("\0"))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file; fail if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(SharedPath):
    """A new folder with a random name. These are the only paths that the library ever deletes."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path)

    def move_within(self, source: str, target: str) -> None:
        """Rename `source` to `target`, both relative to this folder."""
        self._fs.mkdirs((self / target)._path.getParent())
        if not self._fs.rename((self / source)._path, (self / target)._path):
            raise OSError(f"Cannot rename {source} to {target} in {self}.")

    def claim(self, target: SharedPath) -> bool:
        """Rename this non-empty folder to `target` unless it exists. Only one concurrent caller gets True."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            return False
        # If the target was created after the check, Hadoop moves this folder into it instead of failing.
        return not (target / self.name).exists()
