"""List folders and manage small control files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the caller created in this run."""
        self._system.delete(self._at(name), True)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._at(name)).toString()

    def entries(self, name: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        ]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"{name.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._at(temp_name), False)) as stream:
            stream.write(content)
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file or folder to its final name. An existing target is never overwritten."""
        if self.exists(name) or not self._system.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
