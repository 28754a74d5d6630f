"""Named queries that run each job and metric against a folder of Parquet source tables.

A named query is a function taking `(spark, data_dir)` in its topic's `queries` module. Queries that
persist output write to `target_dir`, which defaults to a new folder under `spark.checkpoint.dir`.

Queries expressible in plain SQL have a DuckDB reference query of the same name in the same folder.
The reference SQL favours clarity over speed, and the tests compare results against it. DuckDB uses
floating-point division, so exact percentages are written as `100000 * part // whole * 0.001`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from steelyard.sinks.folder import FolderTarget
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES, WEIGHINGS
from steelyard.workspace import create_work_folder

Query = Callable[[SparkSession, str], DataFrame]

# Named queries never read the system clock. They use this run time unless one is passed in.
DEFAULT_RUN_TIME = datetime(2021, 4, 15, 12)


def get_named_queries() -> dict[str, Query]:
    """Return the queries from all topic packages, keyed by name."""
    topics = [topic.name for topic in pkgutil.iter_modules(__path__)]
    return {
        name: query
        for module in (import_module(f"{__name__}.{topic}.queries") for topic in topics)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for `query`, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text() if path.exists() else None


def read_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderSource(spark, data_dir).read(WEIGHINGS)


def read_carcasses(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderSource(spark, data_dir).read(CARCASSES)


def create_folder_target(
    spark: SparkSession, target_dir: str | None = None
) -> FolderTarget:
    return FolderTarget(spark, target_dir or create_work_folder(spark, "target"))
