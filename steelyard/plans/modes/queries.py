"""Queries on scale operating modes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import Period, day_before
from steelyard.jobs import backfill
from steelyard.operators import modes, sequences
from steelyard.plans import DEFAULT_RUN_TIME, create_folder_target, read_weighings
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import WEIGHINGS


def mode_share(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return yesterday's mode shares, sorted by scale and mode, without writing them."""
    report_date = day_before(run_time)
    weighings_df = FolderSource(spark, data_dir).read(
        WEIGHINGS, Period.of_days(report_date)
    )
    return modes.mode_share(weighings_df, report_date).orderBy("scale_no", "mode_code")


def mode_share_backfill(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the mode-share table for all dates."""
    return backfill.backfill_mode_share(
        FolderSource(spark, data_dir), create_folder_target(spark, target_dir)
    )


def mode_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mode shares per scale, with all subtotals."""
    return modes.mode_share_rollup(read_weighings(spark, data_dir))


def mode_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each scale's daily mode distribution from the preceding week."""
    return modes.mode_mix_shift(read_weighings(spark, data_dir))


def mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode transitions between consecutive weighings on each scale."""
    return sequences.mode_transitions(read_weighings(spark, data_dir))


def off_mode_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive weighings outside the regular mode."""
    return sequences.off_mode_episodes(read_weighings(spark, data_dir))
