"""Data quality and reconciliation queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import audits
from steelyard.plans import read_carcasses, read_weighings
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES, TARE_BOARD, WEIGHINGS


def source_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts per date and column for both history tables."""
    weighings = audits.profile_completeness(
        read_weighings(spark, data_dir), WEIGHINGS.name
    )
    carcasses = audits.profile_completeness(
        read_carcasses(spark, data_dir), CARCASSES.name
    )
    return weighings.unionByName(carcasses)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving weighings that missed their scheduled poll or report."""
    return audits.find_late_arrivals(read_weighings(spark, data_dir))


def tare_board_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tare board readings that do not match the weighing history."""
    source = FolderSource(spark, data_dir)
    return audits.find_tare_board_faults(
        source.read(TARE_BOARD), source.read(WEIGHINGS)
    )


def weighed_exported_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements that are missing from either history table or were never assigned a code."""
    weighings = read_weighings(spark, data_dir)
    carcasses = read_carcasses(spark, data_dir)
    return audits.reconcile_weighed_and_exported(weighings, carcasses)
