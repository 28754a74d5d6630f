"""Store intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from steelyard.paths import OwnedTempFolder
from steelyard.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_work_scope: ContextVar[OwnedTempFolder | None] = ContextVar(
    "work_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    configured = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured:
        return configured
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty work folder under the shared folder and return its path."""
    parent = _current_work_scope.get() or f"{shared_folder(spark)}/steelyard"
    return str(OwnedTempFolder(spark, str(parent), label))


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders created within the context.

    DataFrames that read from them must be written or collected before the context exits.
    """
    folder = OwnedTempFolder(spark, shared_folder(spark), "steelyard")
    token = _current_work_scope.set(folder)
    try:
        yield
    finally:
        _current_work_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read the result back.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the table only if it is small and shuffles it otherwise.
    """
    return _stored(rows, create_work_folder(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate work folders."""
    folder = create_work_folder(spark, label)
    with work_scope(spark):
        return _stored(build(), folder)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
