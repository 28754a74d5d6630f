"""Queries on agreement between the twin scales, and between the twins and the other scales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import day_before
from steelyard.jobs import backfill
from steelyard.operators import comparison
from steelyard.plans import DEFAULT_RUN_TIME, create_folder_target, read_weighings
from steelyard.sources.folder import FolderSource


def scale_agreement_backfill(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the agreement table for all dates."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    return _cast_ok_to_bigint(backfill.backfill_agreement(source, target))


def twin_nearest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each first-twin weighing to the nearest second-twin weighing within one minute."""
    return comparison.match_nearest_twin_weighings(read_weighings(spark, data_dir))


def agreement_limits_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and spread between the twin scales by weight band."""
    return comparison.agreement_limits_by_weight(read_weighings(spark, data_dir))


def all_scale_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pairwise agreement between scales to help identify an outlier scale."""
    return comparison.scale_pair_agreement(read_weighings(spark, data_dir))


def twin_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual drift between the twin scales using an hourly control chart."""
    return comparison.detect_twin_drift(read_weighings(spark, data_dir))


def _cast_ok_to_bigint(df: DataFrame) -> DataFrame:
    return df.withColumn("ok", df["ok"].cast("bigint"))
