"""Queries that join the maintenance log with the weighings."""

from pyspark.sql import DataFrame, SparkSession

from steelyard.jobs.service import list_exposed_items
from steelyard.operators.service import summarise_service_events
from steelyard.plans import create_folder_target
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import SERVICE_EVENTS, WEIGHINGS


def fault_exposed_items(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the items that were weighed while their scale had a logged fault."""
    return list_exposed_items(
        FolderSource(spark, data_dir), create_folder_target(spark, target_dir)
    )


def service_event_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scale's modes and tare before, during and after each fault or visit."""
    source = FolderSource(spark, data_dir)
    return summarise_service_events(source.read(WEIGHINGS), source.read(SERVICE_EVENTS))
