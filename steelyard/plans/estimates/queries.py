"""Queries that trade a small, known error for a single pass without a wide shuffle."""

from pyspark.sql import DataFrame, SparkSession

from steelyard.jobs import backfill
from steelyard.operators import estimates
from steelyard.plans import create_folder_target, read_weighings
from steelyard.sources.folder import FolderSource


def approx_distinct_elements(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct elements per scale by date and week."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    return estimates.estimate_distinct_elements(
        backfill.backfill_element_sketches(source, target)
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily weight and tare percentiles per scale."""
    return estimates.reading_quantiles(read_weighings(spark, data_dir))


def approx_overused_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: element ids that account for over 1% of a scale's weighings."""
    return estimates.find_frequent_elements(read_weighings(spark, data_dir))


def approx_scale_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of elements shared by each pair of scales."""
    return estimates.estimate_scale_overlap(read_weighings(spark, data_dir))
