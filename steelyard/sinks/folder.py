"""Result tables stored as partitioned Parquet in one folder. Assumes a single writer per table."""

import secrets
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, row_number

from steelyard.paths import DATA_FILE_GLOB, OwnedTempFolder, HadoopPath
from steelyard.sinks import TargetError
from steelyard.sources.folder import DATE_PARTITION_COLUMN
from steelyard.sources.schemas import Table

# Spark's readers skip names that start with an underscore.
_PENDING = "_pending"
_READY = "ready"
_APPLIED = "applied"


class FolderTable:
    """A Parquet table with one folder per partition.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Disable
    it to avoid the shuffle when the input is already grouped by partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, rebalance: bool = True
    ):
        self.spark = spark
        self.table = table
        self.path = HadoopPath(spark, f"{folder}/{table.name}.parquet")
        self._rebalance = rebalance
        if table.hourly:
            self._partition = "hour"
            self._stored_ddl = f"{table.ddl}, hour string"
        elif table.is_time(table.split_by):
            self._partition = DATE_PARTITION_COLUMN
            self._stored_ddl = f"{table.ddl}, {DATE_PARTITION_COLUMN} date"
        else:
            self._partition = table.split_by
            self._stored_ddl = table.ddl

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only `partitions`. A table that was never written reads as empty."""
        folders = self._folders(self.partitions() if partitions is None else partitions)
        if not folders:
            return self.table.no_rows(self.spark)
        reader = self.spark.read.schema(self._stored_ddl).option(
            "basePath", str(self.path)
        )
        return reader.parquet(*folders).select(*self.table.columns)

    def check(self) -> None:
        """Validate the latest partition's schema, raising `SourceError` on a mismatch."""
        if latest_folders := self._folders(self.partitions()[-1:]):
            reader = self.spark.read.option("basePath", str(self.path))
            self.table.check(reader.parquet(*latest_folders).schema)

    def partitions(self) -> list[str]:
        """List the values of the existing partitions."""
        prefix = f"{self._partition}="
        return [name.removeprefix(prefix) for name in self.path.names(f"{prefix}*")]

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing files."""
        self.recover()
        # Use a random attempt ID. Appends share one attempt folder by default, so this write would
        # otherwise also commit the completed task output of an earlier job that was killed.
        options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
        self._writer(df).options(**options).mode("append").parquet(str(self.path))

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate `df` by `key` and append only new keys, making the write idempotent.

        Rows with the same key must be exact duplicates, and the leading key column must not be
        null. Only the partitions and the range of that column covered by `df` are read, so rows
        with increasing IDs are checked without scanning the existing data.
        """
        self.recover()
        leading_key = col(key[0])
        # Deduplicate in the sort order the join requires, so a single-column key is shuffled and
        # sorted only once and no task holds a hash table in addition to that sort.
        row_num = row_number().over(
            Window.partitionBy(*key, "_keyless").orderBy(leading_key)
        )
        new_df = df.withColumn("_keyless", leading_key.isNull())
        new_df = new_df.withColumn("_copy_no", row_num).filter("_copy_no = 1")
        if self.partitions():
            # As strings, the bounds round-trip regardless of their type or the session time zone.
            bound_exprs = [
                agg_fn(leading_key).cast("string") for agg_fn in (F.min, F.max)
            ]
            partitions, *bounds = df.agg(
                collect_set(self.table.partition()), *bound_exprs
            ).first()
            min_key, max_key = (
                lit(bound).cast(self.table.columns[key[0]]) for bound in bounds
            )
            existing_df = self.read(partitions).filter(
                leading_key.between(min_key, max_key)
            )
            # With a single numeric join key, Spark radix-sorts existing keys, using more memory.
            conditions = [
                new_df[key[0]] == existing_df[key[0]],
                new_df["_keyless"] == existing_df[key[0]].isNull(),
            ]
            conditions += [
                new_df[name].eqNullSafe(existing_df[name]) for name in key[1:]
            ]
            new_df = new_df.join(existing_df, conditions, "anti")
        self.append(new_df.select(*df.columns))

    def replace(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        self.recover()
        self._overwrite(df, partitions)

    def revise(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their existing rows.

        An interrupted overwrite can lose a partition, which here is also the input. The new rows
        are therefore staged first, so that `recover` can complete the write.
        """
        self.recover()
        revised_df = transform(self.read(partitions)).select(
            *self.table.typed_columns()
        )
        if not self._folders(partitions):
            self._overwrite(revised_df, partitions)
            return
        staging_dir = OwnedTempFolder(self.spark, str(self.path / _PENDING), "revision")
        try:
            revised_df.write.parquet(str(staging_dir / "rows"))
            (staging_dir / "partitions").create("\n".join(map(str, partitions)))
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / _READY).create()
        self._apply(staging_dir, partitions)
        staging_dir.remove(_READY)
        staging_dir.remove()

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df` by `key`. Keys must be non-null and must not move between partitions."""
        self.revise(
            self.table.partitions_of(df),
            lambda existing_df: existing_df.join(df, list(key), "anti").unionByName(df),
        )

    def recover(self) -> None:
        """Apply any staged revision left by an interrupted run. Called before every write."""
        pending_dir = self.path / _PENDING
        for staging_dir in (pending_dir / name for name in pending_dir.names()):
            if (staging_dir / _READY).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                partition_rows = self.spark.read.text(
                    str(staging_dir / "partitions")
                ).collect()
                self._apply(staging_dir, [row.value for row in partition_rows])
                (staging_dir / _APPLIED).create()

    def _apply(self, staging_dir: HadoopPath, partitions: Collection) -> None:
        staged_df = self.spark.read.schema(self.table.ddl).parquet(
            str(staging_dir / "rows")
        )
        self._overwrite(staged_df, partitions)

    def _overwrite(self, df: DataFrame, partitions: Collection) -> None:
        folders = [
            HadoopPath(self.spark, folder) for folder in self._folders(partitions)
        ]
        old_files = [next(folder.data_names(), None) for folder in folders]
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(str(self.path))
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for folder, old_file in zip(folders, old_files):
            if old_file and (folder / old_file).exists():
                empty_df = self.table.no_rows(self.spark).drop(self._partition)
                empty_df.write.mode("overwrite").parquet(str(folder))

    def _folders(self, partitions: Collection) -> list[str]:
        pattern = f"{self._partition}={{{','.join(map(str, partitions))}}}"
        return (
            [f"{self.path}/{name}" for name in self.path.names(pattern)]
            if partitions
            else []
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Once partition folders exist, Spark ignores data files in the table root.
        num_unpartitioned = self.path.count(DATA_FILE_GLOB) - self.path.count(
            f"{self._partition}=*"
        )
        if self.path.is_file() or num_unpartitioned:
            raise TargetError(
                f"{self.path} holds data that is not split by {self._partition}"
            )
        df = df.select(*self.table.typed_columns())
        df = df.withColumn(self._partition, self.table.partition())
        if self._rebalance:
            df = df.hint("rebalance", self._partition)
        if self.table.sorted_by:
            df = df.sortWithinPartitions(self._partition, *self.table.sorted_by)
        return df.write.partitionBy(self._partition)


class FolderTarget:
    """Stores each table as `<folder>/<table>.parquet`, so that the folder can serve as a source."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, table: Table, rebalance: bool = True) -> FolderTable:
        return FolderTable(self.spark, self.folder, table, rebalance)
