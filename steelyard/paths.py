"""Path utilities for Hadoop-compatible file systems: HDFS, object stores and local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Excludes hidden and metadata entries (prefixed with "." or "_"), which Spark's readers skip.
DATA_FILE_GLOB = "[^_.]*"


class HadoopPath:
    """A file or folder accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_same_as(self, location: str) -> bool:
        """Return whether `location` resolves to the same fully qualified path."""
        other = HadoopPath(self._spark, location)
        self_path, other_path = (
            path._file_system.makeQualified(path._path) for path in (self, other)
        )
        return self_path.equals(other_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield the sorted entry names matching a glob, or nothing if the folder does not exist."""
        return (status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob without fetching their names."""
        return len(self._matches(pattern))

    def data_names(self) -> Iterator[str]:
        return self.names(DATA_FILE_GLOB)

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or ()

    def parquet_rows(self) -> int:
        """Read the row count from this Parquet file's footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._file_system.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedTempFolder(HadoopPath):
    """A uniquely named folder created by this run. No other path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the folder, or only `entry` if given."""
        self._file_system.delete((self / entry if entry else self)._path, True)
