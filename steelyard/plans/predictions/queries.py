"""Queries that fit a model. Predictive models train on the weeks before the run time's week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import DAY, Period
from steelyard.models.calibration import fit_twin_calibration
from steelyard.models.code_risk import predict_code_risk
from steelyard.models.final_weight import predict_final_weight
from steelyard.models.mode_imputation import impute_modes
from steelyard.models.operating_states import cluster_scale_hours
from steelyard.models.tare_levels import segment_tare_levels
from steelyard.models.volume import forecast_hourly_volume
from steelyard.plans import DEFAULT_RUN_TIME, read_carcasses, read_weighings


def twin_calibration_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly linear regression of the second twin scale's weight on the first's."""
    return fit_twin_calibration(read_weighings(spark, data_dir))


def tare_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each scale's readings into periods of stable tare."""
    return segment_tare_levels(read_weighings(spark, data_dir))


def scale_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scale-hours into four operating states."""
    return cluster_scale_hours(read_weighings(spark, data_dir))


def final_weight_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict each new item's weight on the first twin scale from upstream scales, with actuals."""
    return predict_final_weight(
        read_weighings(spark, data_dir), _get_week_start(run_time)
    )


def missing_code_risk_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each new item's risk of being exported without a code, and the actual outcome."""
    weighings_df = read_weighings(spark, data_dir)
    carcasses_df = read_carcasses(spark, data_dir)
    return predict_code_risk(weighings_df, carcasses_df, _get_week_start(run_time))


def mode_imputation_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict the most likely mode for new weighings and those with a missing mode."""
    return impute_modes(read_weighings(spark, data_dir), _get_week_start(run_time))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return forecast and actual weighing counts per scale and hour of the week."""
    return forecast_hourly_volume(
        read_weighings(spark, data_dir), _get_week_start(run_time)
    )


def _get_week_start(run_time: datetime) -> datetime:
    return Period.of_days(run_time.date() - run_time.weekday() * DAY).start
