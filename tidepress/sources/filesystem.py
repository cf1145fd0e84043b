"""File operations through the Hadoop FileSystem API, so they work on any storage Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on any file system that the session can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports file paths."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def create_file(self, text: str = "") -> None:
        """Create a small text file and any missing parent folders. Fails if the file exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the contents of the small text file at this path."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]
