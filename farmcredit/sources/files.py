"""Lightweight file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the URI scheme."""
        return self._fs.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _entries(self):
        return self._fs.listStatus(self._root) if self.exists() else []

    def exists(self) -> bool:
        """Return whether a directory or file exists at the path."""
        return self._fs.exists(self._root)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current job."""
        self._fs.delete(self._root, True)

    def contains(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def small_files(self, max_bytes: int) -> list[str]:
        """Return the names of files no larger than ``max_bytes``."""
        return [
            entry.getPath().getName()
            for entry in self._entries()
            if entry.getLen() <= max_bytes and entry.isFile()
        ]

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.partial")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.take_in(temp_path.toString(), name)

    def take_in(self, source_path: str, name: str) -> None:
        """Move a fully written file on the same filesystem into this directory as ``name``."""
        if not self._fs.rename(self._hadoop_path(source_path), self._child(name)):
            raise OSError(f"could not write {name} in {self.location}")
