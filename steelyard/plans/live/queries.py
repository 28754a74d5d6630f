"""Streaming queries that process all available input and return their target table.

Rerunning a query with the same `target_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from steelyard.plans import create_folder_target
from steelyard.sources.folder import FolderSource
from steelyard.streaming.catalog import STREAMS


def stream_mode_share(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily mode shares."""
    return _run_available_now("mode_share", spark, data_dir, target_dir)


def stream_tare_sample(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the balanced tare sample for each half hour."""
    return _run_available_now("tare_sample", spark, data_dir, target_dir)


def stream_scale_agreement(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily twin-scale agreement per element."""
    return _run_available_now("agreement", spark, data_dir, target_dir)


def stream_code_missing_rate(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the missing-code rate over a 30-minute sliding window."""
    return _run_available_now("code_missing", spark, data_dir, target_dir)


def stream_unpartnered_weighings(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the open alerts for weighings with no match on the other twin scale."""
    return _run_available_now("unpartnered", spark, data_dir, target_dir)


def stream_scale_activity_sessions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scale's activity sessions and idle times."""
    return _run_available_now("activity", spark, data_dir, target_dir)


def stream_scale_status(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scale's latest weighing and tare."""
    return _run_available_now("status", spark, data_dir, target_dir)


def _run_available_now(
    name: str, spark: SparkSession, data_dir: str, target_dir: str | None
) -> DataFrame:
    return STREAMS[name].drain(
        FolderSource(spark, data_dir), create_folder_target(spark, target_dir)
    )
