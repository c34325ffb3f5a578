"""Directory and small-file operations on any file system available to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def make_child(self, name: str) -> Folder:
        self._files.mkdirs(self._entry(name))
        return Folder(self.spark, f"{self.path}/{name}")

    def make_temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self.make_child(f"{prefix}-{uuid4().hex}")
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subdirectory and delete it when the context exits."""
        child = self.make_child(f"{prefix}-{uuid4().hex}")
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry, failing if the destination already exists."""
        if target.has(new_name) or not self._files.rename(
            self._entry(name), target._entry(new_name)
        ):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}/{new_name}")

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new small file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
