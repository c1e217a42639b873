"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        if not self._fs.exists(self._path):
            raise FileNotFoundError(f"{self._path.toString()} does not exist")
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files(self) -> list[str]:
        """List this file's URI or, for a directory, the URIs of its non-hidden entries sorted by name."""
        if not self._fs.exists(self._path):
            raise FileNotFoundError(f"{self._path.toString()} does not exist")
        if not self.is_folder():
            return [self.uri()]
        return [
            f"{self.uri()}/{name}"
            for name in self.names()
            if not name.startswith(("_", "."))
        ]

    def move_to(self, path: str) -> None:
        """Move this file or directory within the same file system. The target must not exist."""
        target = self._new_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"{self._path.toString()} could not be moved to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())


class TemporaryFolder:
    """Context manager that creates a uniquely named directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def __enter__(self) -> str:
        self._fs.mkdirs(self._folder)
        return self.path

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._folder, True)
