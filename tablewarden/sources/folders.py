"""Basic file operations used by stores, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _child(self, name: str):
        return self._new_path(self.path, name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._child(name)).isFile()

    def names(self, subdir: str) -> list[str]:
        """List the file and directory names in ``subdir``."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subdir))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by writing and renaming a temporary file. Return False if ``name`` exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(
            temp_path, self._child(name)
        )
