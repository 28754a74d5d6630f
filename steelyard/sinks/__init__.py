"""Sinks for result tables, designed to keep job reruns idempotent."""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from steelyard.sources.schemas import Table


class TargetError(Exception):
    """Raised when a write would damage existing data in the target."""


class PartitionedTable(Protocol):
    """A result table whose partitions, usually dates, are overwritten in full."""

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only `partitions`. A table that was never written reads as empty."""

    def check(self) -> None:
        """Raise `SourceError` if the stored schema is incompatible with the declared schema."""

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""

    def replace(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""


class Target(Protocol):
    """A storage backend for result tables."""

    spark: SparkSession

    def table(self, table: Table) -> PartitionedTable:
        """Return a handle for reading and writing `table` in this target."""
