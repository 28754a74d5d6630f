"""Forecast the hourly number of weighings per scale for the coming week."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    median,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from steelyard.functions.clock import (
    HOUR,
    timestamp_literal,
    interval,
    time_bucket_index,
)
from steelyard.functions.readings import on_scales
from steelyard.plant import REPORTED_SCALES
from steelyard.workspace import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def forecast_hourly_volume(
    weighings: DataFrame, start: datetime, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Return forecast and actual hourly counts for the week beginning at midnight `start`.

    An hour of the week is forecast as zero if it was idle in most earlier weeks. Otherwise it gets
    the historical median for that hour of day, times the weekday's median ratio to those medians.
    Pooling days reduces noise, and medians are robust to holidays and breakdowns.
    """
    # Hours are indexed relative to `start`, so historical hours are negative.
    hour_offset = time_bucket_index(col("dt_created"), HOUR) - time_bucket_index(
        timestamp_literal(start), HOUR
    )
    hourly_counts = materialize(
        weighings.filter(on_scales(scales))
        .filter(col("dt_created") < timestamp_literal(start + HOURS_PER_WEEK * HOUR))
        .groupBy("scale_no", hour_offset.alias("hour"))
        .agg(count_distinct("weighing_id").alias("weighings")),
        "hourly-counts",
    )
    hour_of_day_window = Window.partitionBy("scale_no", "day_hour")
    history = (
        _with_calendar_features(hourly_counts.filter(col("hour") < 0))
        .withColumn("typical", median("weighings").over(hour_of_day_window))
        .withColumn(
            "weekday_factor",
            median(col("weighings") / col("typical")).over(
                Window.partitionBy("scale_no", "weekday")
            ),
        )
    )
    weekly_profile = history.groupBy("scale_no", col("week_hour").alias("hour")).agg(
        count("*").alias("weeks_worked"),
        F.max(col("typical") * col("weekday_factor")).alias("expected"),
    )
    forecast_hours = (
        history.groupBy("scale_no")
        .agg(F.min("hour").alias("first_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
    )
    weeks_observed = floor((col("hour") - col("first_hour")) / HOURS_PER_WEEK)
    forecast = when(
        2 * col("weeks_worked") >= weeks_observed, col("expected")
    ).otherwise(0.0)
    return (
        forecast_hours.join(weekly_profile, ["scale_no", "hour"], "left")
        .join(hourly_counts, ["scale_no", "hour"], "left")
        .select(
            "scale_no",
            (timestamp_literal(start) + interval(HOUR) * col("hour")).alias(
                "hour_start"
            ),
            zeroifnull("weighings").alias("actual_count"),
            forecast.alias("forecast_count"),
        )
    )


def _with_calendar_features(hourly_counts: DataFrame) -> DataFrame:
    week_hour = pmod("hour", lit(HOURS_PER_WEEK))
    return hourly_counts.withColumns(
        {
            "week_hour": week_hour,
            "weekday": floor(week_hour / HOURS_PER_DAY),
            "day_hour": pmod("hour", lit(HOURS_PER_DAY)),
        }
    )
