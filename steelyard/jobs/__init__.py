"""Idempotent batch jobs that read validated sources and write their results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The output rows of a scheduled load and, if it is incomplete, what is missing."""

    rows: DataFrame
    shortfall: str = ""
