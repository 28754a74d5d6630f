"""Sequence patterns in each scale's weighings, ordered by time and id. Duplicates count once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from steelyard.functions.ratios import percent_of_group
from steelyard.functions.readings import is_regular, on_scales, time_ordered_struct
from steelyard.operators.ordering import Ordering, max_fold, least
from steelyard.operators.skew import estimate_row_count
from steelyard.plant import REPORTED_SCALES
from steelyard.workspace import materialize

_POSITION_COLUMNS = ("scale_no", "dt_created", "weighing_id")


def mode_transitions(weighings: DataFrame) -> DataFrame:
    """Count mode transitions between consecutive weighings per scale, including self-transitions."""
    readings = weighings.select(*_POSITION_COLUMNS, "mode_code")
    return (
        _fit_scale_ordering(readings)
        .running(
            readings, before={"previous": max_fold(time_ordered_struct("mode_code"))}
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            "scale_no",
            col("previous.mode_code").alias("from_mode"),
            col("mode_code").alias("to_mode"),
        )
        .agg(count("*").alias("transition_count"))
        .withColumn(
            "percentage", percent_of_group("transition_count", "scale_no", "from_mode")
        )
    )


def off_mode_episodes(
    weighings: DataFrame,
    min_weighings: int = 3,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Find runs of consecutive non-regular weighings per scale, with their recovery times.

    Weighings belong to the same episode if they share the same next regular weighing.
    """
    readings = weighings.filter(on_scales(scales)).select(
        *_POSITION_COLUMNS, "element_id", "mode_code"
    )
    return (
        _fit_scale_ordering(readings)
        .running(
            readings,
            after={"recovery": least(when(is_regular(), time_ordered_struct()))},
        )
        .filter(~is_regular())
        .groupBy("scale_no", "recovery")
        .agg(
            F.min(time_ordered_struct())["weighing_id"].alias("first_weighing_id"),
            *_run_time_aggs(),
            *_run_size_aggs()
        )
        .filter(col("weighing_count") >= min_weighings)
        .withColumn("recovered_at", col("recovery.dt_created"))
        .drop("recovery")
    )


def frozen_weight_runs(weighings: DataFrame, min_elements: int = 4) -> DataFrame:
    """Find runs of identical regular weights per scale that span at least `min_elements` elements."""
    if min_elements < 2:
        raise ValueError("a frozen run needs at least two elements")
    weight = col("netto_weight")
    readings = weighings.filter(is_regular() & weight.isNotNull()).select(
        *_POSITION_COLUMNS, "element_id", weight
    )
    ordering = _fit_scale_ordering(readings)
    with_neighbours = ordering.running(
        readings,
        before={"previous": max_fold(time_ordered_struct(weight))},
        after={"next": least(time_ordered_struct(weight))},
    )
    matches_previous = weight.eqNullSafe(col("previous.netto_weight"))
    # Most weights differ from both neighbours, so drop them before looking up each run's start.
    repeated = with_neighbours.filter(
        matches_previous | (weight == col("next.netto_weight"))
    ).select(
        *readings.columns, when(~matches_previous, time_ordered_struct()).alias("opens")
    )
    run_start = coalesce("opens", "opened")
    return (
        ordering.running(
            materialize(repeated, "repeating-weights"),
            before={"opened": max_fold(col("opens"))},
        )
        .groupBy("scale_no", run_start["weighing_id"].alias("first_weighing_id"))
        .agg(*_run_time_aggs(), F.max(weight).alias("netto_weight"), *_run_size_aggs())
        .filter(col("element_count") >= min_elements)
    )


def _fit_scale_ordering(df: DataFrame) -> Ordering:
    return Ordering.fit(
        df, ["scale_no"], ["dt_created", "weighing_id"], estimate_row_count(df)
    )


def _run_time_aggs() -> list[Column]:
    return [
        F.min("dt_created").alias("started_at"),
        F.max("dt_created").alias("ended_at"),
    ]


def _run_size_aggs() -> list[Column]:
    return [
        count("*").alias("weighing_count"),
        count_distinct("element_id").alias("element_count"),
    ]
