"""Directory listing and small text file I/O on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """The sorted entries of a subfolder; none if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._at(name))
        return f"{self.path}/{name}"

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits. Fail if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        path = self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return path

    def draft_name(self) -> str:
        """Return a unique temporary name that is hidden from readers of the directory."""
        return f"_draft-{uuid.uuid4().hex}"

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fail rather than overwrite an existing target."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"Cannot move {name} to {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.move(temp_name, name)
