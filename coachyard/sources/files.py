"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._path_type(self._path, name))

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._path_type(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")


class TemporaryFolder(Folder):
    """A randomly named folder. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        # Hadoop's deleteOnExit only registers paths that already exist.
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
