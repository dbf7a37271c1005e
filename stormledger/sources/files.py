"""File system operations not covered by Spark's readers and writers."""

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def is_a_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.getFileStatus(self._root).isFile()

    def size_bytes(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._fs.getContentSummary(self._root).getLength()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def for_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return a PyArrow file system and path for accessing the directory from executors."""
        uri = self._root.toUri()
        if uri.getScheme() == "file":
            return arrow_fs.LocalFileSystem(), uri.getPath()
        return arrow_fs.FileSystem.from_uri(
            uri.toString().replace("s3a://", "s3://", 1)
        )

    def _child(self, name: str):
        return self._new_path(self._root, name)
