"""Queries on the production line as a whole."""

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import line, scorecard, sequences, sessions
from steelyard.plans import read_carcasses, read_weighings


def plant_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agreement, mode, tare and missing-code metrics in one row per date."""
    return scorecard.daily_scorecard(
        read_weighings(spark, data_dir), read_carcasses(spark, data_dir)
    )


def scale_transit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transit times and weight loss between consecutive scales."""
    return line.transit_and_loss(read_weighings(spark, data_dir))


def scale_bypass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items each scale missed that were weighed both upstream and downstream."""
    return line.bypass_rates(read_weighings(spark, data_dir))


def scale_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 minutes in a scale's readings while the line was running."""
    return line.find_dropouts(read_weighings(spark, data_dir))


def implausible_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weights inconsistent with the item's weights on other scales, e.g. doubled readings."""
    return line.implausible_weights(read_weighings(spark, data_dir))


def frozen_weight_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of weighings in which a scale was stuck at the same weight."""
    return sequences.frozen_weight_runs(read_weighings(spark, data_dir))


def reweigh_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often items were reweighed and whether that produced a regular reading."""
    return sessions.reweigh_rates(read_weighings(spark, data_dir))
