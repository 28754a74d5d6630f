"""Queries on the matrix codes that identify exported carcasses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import Period, day_before
from steelyard.jobs import backfill
from steelyard.operators import codes, traceability
from steelyard.plans import (
    DEFAULT_RUN_TIME,
    read_carcasses,
    create_folder_target,
    read_weighings,
)
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES


def code_missing_history(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the previous day's missing codes from the history table only, without writing output."""
    day = day_before(run_time)
    records = FolderSource(spark, data_dir).read(CARCASSES, Period.of_days(day))
    return codes.code_missing_history(records, day)


def code_missing_backfill(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the missing-code table for all dates."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    return backfill.backfill_code_missing(source, target)


def code_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise records by date and code read quality."""
    return codes.code_read_quality(read_carcasses(spark, data_dir))


def code_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code reader outages: five or more consecutive records without a code."""
    return codes.find_code_outages(read_carcasses(spark, data_dir))


def code_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long elements exported without a code took to receive one."""
    return codes.find_code_recoveries(read_carcasses(spark, data_dir))


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes assigned to more than one element."""
    return traceability.shared_codes(read_carcasses(spark, data_dir))


def code_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group elements that are indistinguishable because of shared codes."""
    return traceability.find_identity_groups(read_carcasses(spark, data_dir))


def element_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's route, weights and code."""
    return traceability.element_trace(
        read_weighings(spark, data_dir), read_carcasses(spark, data_dir)
    )


def carcass_weight_at_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carcass record with its latest twin-scale weight as of export time."""
    carcasses = read_carcasses(spark, data_dir)
    weighings = read_weighings(spark, data_dir)
    return traceability.weight_at_export(carcasses, weighings)
