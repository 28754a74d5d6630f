"""Queries on the tare of the reported scales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import Period
from steelyard.operators import sampling, tare
from steelyard.plans import DEFAULT_RUN_TIME, create_folder_target, read_weighings
from steelyard.plant import TARE_LOOKBACK
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import WEIGHINGS


def tare_sample(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the five readings that a tare poll would sample, without writing them."""
    df = FolderSource(spark, data_dir).read(
        WEIGHINGS, Period.trailing(run_time, TARE_LOOKBACK)
    )
    return sampling.tare_sample(df, run_time)


def tare_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five readings per scale and date."""
    return sampling.audit_sample(read_weighings(spark, data_dir))


def tare_panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each scale's tare to a regular 30-minute time series."""
    return tare.tare_panel_series(read_weighings(spark, data_dir))


def tare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their scale's daily median tare."""
    return tare.tare_outliers(read_weighings(spark, data_dir))


def tare_trailing_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with its scale's readings over a trailing 30-minute window."""
    return tare.tare_trailing_deviation(read_weighings(spark, data_dir))
