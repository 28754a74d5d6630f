"""Source tables stored as Parquet in one folder."""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from steelyard.functions.clock import Period
from steelyard.paths import HadoopPath
from steelyard.sources import Source
from steelyard.sources.schemas import SourceError, Table

# Partition column of date-partitioned tables.
DATE_PARTITION_COLUMN = "report_date"


class FolderSource:
    """Reads `<folder>/<table>.parquet`: a file, a folder of files, or a date-partitioned folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Validate and read the table. A `period` filters rows and prunes any date partitions.

        Spark cannot skip row groups on `timestamp_ntz` filters, so partition large tables by date.
        """
        if period is None:
            return self._open(table).select(*table.typed_columns())
        df = self._open(table, self._date_folders(table, period)).select(
            *table.typed_columns()
        )
        return df.filter(period.holds(col(table.split_by)))

    def read_dates(self, table: Table, dates: Collection[date]) -> DataFrame:
        """Validate the table and read `dates`, pruning any other date partitions."""
        requested = {f"{DATE_PARTITION_COLUMN}={day}" for day in dates}
        existing = self._all_date_folders(table)
        if existing and requested.isdisjoint(existing):
            return table.no_rows(self.spark)
        df = self._open(table, sorted(requested.intersection(existing))).select(
            *table.typed_columns()
        )
        return df.filter(col(table.split_by).cast("date").isin(list(dates)))

    def date_versions(self, table: Table) -> dict[date, int]:
        """Fingerprint each date partition from its file metadata, without opening any files."""
        files_df = self.spark.read.format("binaryFile").load(self.location(table))
        version = bit_xor(xxhash64("path", "length", "modificationTime"))
        return dict(
            files_df.groupBy(col(DATE_PARTITION_COLUMN).cast("date"))
            .agg(version)
            .collect()
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing and future files. Only existing files are validated."""
        location = self.location(table)
        path = HadoopPath(self.spark, location)
        is_empty_dir = (
            path.exists() and not path.is_file() and not any(path.data_names())
        )
        schema = table.ddl if is_empty_dir else self._open(table).schema
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if path.is_file():
            # A file stream requires a folder or a glob, so express the file path as a glob.
            location = re.sub(r"(.)$", r"[\1]", location)
        return reader.parquet(location).select(*table.typed_columns())

    def _date_folders(self, table: Table, period: Period) -> list[str]:
        """Return the partition folders in `period`, to avoid listing files for other dates.

        If none match, fall back to another partition so the schema can still be validated.
        """
        start, end = (
            f"{DATE_PARTITION_COLUMN}={day}"
            for day in (period.first_date, period.end_date)
        )
        existing = self._all_date_folders(table)
        return [name for name in existing if start <= name < end] or existing[-1:]

    def _all_date_folders(self, table: Table) -> list[str]:
        return list(
            HadoopPath(self.spark, self.location(table)).names(
                f"{DATE_PARTITION_COLUMN}=*"
            )
        )

    def _open(self, table: Table, folders: Sequence[str] = ()) -> DataFrame:
        # Infer the schema: with the declared one, a missing column would silently read as nulls.
        location = self.location(table)
        reader = (
            self.spark.read.option("basePath", location) if folders else self.spark.read
        )
        try:
            df = reader.parquet(
                *[f"{location}/{name}" for name in folders] or [location]
            )
        except AnalysisException as error:
            raise SourceError(
                f"table {table.name} cannot be read: {error.getMessage()}"
            ) from error
        table.check(df.schema)
        return df


def is_date_partitioned(source: Source, table: Table) -> bool:
    """Return whether `source` is a `FolderSource` in which `table` is partitioned by date."""
    if not isinstance(source, FolderSource):
        return False
    return (
        HadoopPath(source.spark, source.location(table)).count(
            f"{DATE_PARTITION_COLUMN}=*"
        )
        > 0
    )
