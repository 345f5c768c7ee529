"""Small-file I/O and directory listings on any Hadoop file system: local, HDFS or object storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        directory = self._resolve(name)
        if not self._fs.exists(directory):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(directory)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        target = self._resolve(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a subdirectory within this directory. The destination must not already exist."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
