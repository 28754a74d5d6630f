"""Gap-based sessionization of weighings.

Rows are pre-aggregated into cells: time buckets as wide as the session gap. A session boundary
cannot fall inside a cell, so sessions can be built by merging cells. This bounds the number of
cells per key and day, regardless of the row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, min_by

from steelyard.functions.clock import (
    MINUTE,
    interval,
    millis_between,
    time_bucket_index,
)
from steelyard.functions.ratios import percent
from steelyard.functions.readings import is_regular, time_ordered_struct

LINE_STOP_GAP = timedelta(minutes=10)


def reweigh_rates(weighings: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Compute reweigh rates and visit outcomes per date and scale.

    A visit is a session of one element on one scale. It is `rescued` if its first weighing was not
    regular but a later one was, and `failed` if none was regular.
    """
    keys = ["element_id", "scale_no"]
    cells = _cells(
        weighings.filter(col("element_id").isNotNull()),
        keys,
        gap,
        F.min(time_ordered_struct(is_regular().alias("regular"))).alias("opening"),
        bool_or(is_regular()).alias("any_regular"),
        F.min("weighing_id").alias("lowest_id"),
        F.max("weighing_id").alias("highest_id"),
    )
    visits = _sessionize(
        cells,
        keys,
        gap,
        min_by("opening.regular", "started_at").alias("opened_regular"),
        bool_or("any_regular").alias("any_regular"),
        # Different min and max ids imply multiple weighings, so no deduplication is needed.
        (F.min("lowest_id") < F.max("highest_id")).alias("reweighed"),
    )
    return (
        visits.groupBy(col("started_at").cast("date").alias("report_date"), "scale_no")
        .agg(
            count("*").alias("visits"),
            count_if("reweighed").alias("reweighed"),
            count_if(col("any_regular") & ~col("opened_regular")).alias("rescued"),
            count_if(~col("any_regular")).alias("failed"),
        )
        .withColumn("percent_reweighed", percent(col("reweighed"), col("visits")))
    )


def activity_cells(weighings: DataFrame, gap: timedelta = LINE_STOP_GAP) -> DataFrame:
    """Count weighings per scale and time bucket. Accepts batch or streaming input."""
    return _cells(
        weighings,
        ["scale_no"],
        gap,
        count("*").alias("weighing_count"),
        count_if(is_regular()).alias("mode_3_count"),
    )


def activity_sessions(
    cells: DataFrame, gap: timedelta = LINE_STOP_GAP, further: Sequence[Column] = ()
) -> DataFrame:
    """Merge `activity_cells` output into sessions per scale, with the idle time before each."""
    idle_ms = millis_between(col("previous_end"), col("started_at"))
    return _sessionize(
        cells,
        ["scale_no"],
        gap,
        F.sum("weighing_count").alias("weighing_count"),
        F.sum("mode_3_count").alias("mode_3_count"),
        min_by(idle_ms, "started_at").alias("idle_before_ms"),
        *further,
    )


def _cells(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    return df.groupBy(
        *keys, time_bucket_index(col("dt_created"), gap).alias("cell")
    ).agg(
        F.min("dt_created").alias("started_at"),
        F.max("dt_created").alias("ended_at"),
        *aggs,
    )


def _sessionize(
    cells: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("cell")
    is_new_session = col("started_at") - col("previous_end") > interval(gap)
    return (
        cells.withColumn("previous_end", lag("ended_at").over(window))
        .withColumn("session", count_if(is_new_session).over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggs,
        )
        .drop("session")
    )
