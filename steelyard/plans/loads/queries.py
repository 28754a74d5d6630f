"""Queries that run a job from its initial state and return the persisted output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from steelyard.functions.clock import DAY, Period, day_before, timestamp_literal
from steelyard.jobs import (
    audit_trail,
    backfill,
    corrections,
    register,
    runner,
)
from steelyard.plans import DEFAULT_RUN_TIME, read_carcasses, create_folder_target
from steelyard.sinks.tables import AGREEMENT, MODE_SHARE
from steelyard.sources.database import Database, DatabaseNotConfiguredError
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import TARE_BOARD, WEIGHING_CHANGES, WEIGHINGS


def scheduled_run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (DEFAULT_RUN_TIME - 3 * DAY, DEFAULT_RUN_TIME),
    target_dir: str | None = None,
) -> DataFrame:
    """Run all scheduled jobs at each run time and return the run log."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    for run_time in run_times:
        runner.run_jobs(source, target, run_time)
    run_log_df = runner.get_latest_attempts(target.table(runner.RUN_RECORD).read())
    return run_log_df.select("run_time", "target_name", "rows_produced", "run_status")


def missed_days_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (DEFAULT_RUN_TIME - 13 * DAY, DEFAULT_RUN_TIME),
    target_dir: str | None = None,
) -> DataFrame:
    """Backfill missed dates in the daily tables at each run time and return the completed dates."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    for run_time in run_times:
        backfill.catch_up(source, target, run_time)
    return target.table(backfill.COMPLETED_DATES).read()


def weighing_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a copy of the history and return each row with its merge action."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark)
    weighings_table = target.table(WEIGHINGS)
    weighings_table.append(source.read(WEIGHINGS).distinct())
    actions_df = corrections.merge_changes(source, target).select(
        "weighing_id", "action"
    )
    return (
        weighings_table.read()
        .join(actions_df, "weighing_id", "left")
        .select(
            *WEIGHINGS.columns, coalesce("action", lit("kept")).alias("merge_action")
        )
    )


def mode_share_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill mode shares, restate them with corrections, and return the changed values."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark)
    backfill.backfill_mode_share(source, target)
    return corrections.restate_mode_share(source, target)


def agreement_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twin-scale agreement, restate it with corrections, and return the changed dates."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark)
    backfill.backfill_agreement(source, target)
    return corrections.restate_agreement(source, target)


def carcass_register_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Load records created before yesterday into the carcass register, then upsert the rest."""
    records_df = read_carcasses(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    is_old = col("dt_created") < timestamp_literal(
        Period.of_days(day_before(run_time)).start
    )
    register.update_register(records_df.filter(is_old), target)
    return register.update_register(records_df.filter(~is_old), target)


def weighing_audit_trail(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Load weighings and older changes into the audit trail, then apply the past week's changes."""
    source = FolderSource(spark, data_dir)
    target = create_folder_target(spark, target_dir)
    changes_df = source.read(WEIGHING_CHANGES)
    is_old = col("dt_created") < timestamp_literal(run_time - 7 * DAY)
    audit_trail.update_versions(
        source.read(WEIGHINGS), changes_df.filter(is_old), target
    )
    return audit_trail.update_versions(
        WEIGHINGS.no_rows(spark), changes_df.filter(~is_old), target
    )
