"""Range joins between the service log and the weighings.

An event is a time interval on one scale. Intervals are collected into an array for each scale and
date they overlap, so the range join becomes an equi-join against one row per join key.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from steelyard.functions.clock import DAY, MICROSECOND, interval, report_date
from steelyard.functions.ratios import percent
from steelyard.functions.readings import has_regular_weight, is_finite, is_regular
from steelyard.operators.joins import summary_join
from steelyard.operators.quantiles import count_values, quantile, rank_values


def exposed_items(weighings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per element and scale with a regular reading during a logged fault.

    `reported_weight` is the element's maximum reading on that scale, and `sound_weight` is the
    maximum outside fault intervals.
    """
    faults = events.filter(isnotnull("fault_kind")).select(
        "scale_no", "event_id", *_interval_bounds(col("started_at"), _event_end())
    )
    readings = _join_intervals(weighings.filter(has_regular_weight()), faults, "left")
    first_fault_id = array_min("stretches.event_id")
    weight = col("netto_weight")
    exposed_weighing_id = when(isnotnull(first_fault_id), col("weighing_id"))
    return (
        readings.groupBy("element_id", "scale_no")
        .agg(
            count_distinct(exposed_weighing_id).alias("exposed_count"),
            F.min(first_fault_id).alias("first_event_id"),
            F.max(weight).alias("reported_weight"),
            F.max(when(isnull(first_fault_id), weight)).alias("sound_weight"),
        )
        .filter(col("exposed_count") > 0)
    )


def summarise_service_events(
    weighings: DataFrame, events: DataFrame, margin: timedelta = DAY
) -> DataFrame:
    """Compute the regular-mode share and exact median tare before, during and after each event."""
    start = col("started_at")
    end = _event_end()
    epsilon = interval(MICROSECOND)
    padding = interval(margin)
    phase_bounds = {
        "before": _interval_bounds(start - padding, start - epsilon),
        "during": _interval_bounds(start, end),
        "after": _interval_bounds(end + epsilon, end + padding),
    }
    phase_structs = [
        struct(lit(name).alias("phase_name"), *bounds)
        for name, bounds in phase_bounds.items()
    ]
    exploded_phases = inline(array(*phase_structs))
    phases = events.distinct().select(
        "event_id", "scale_no", "fault_kind", exploded_phases
    )

    keys = ["event_id", "phase_name"]
    tare = when(is_regular() & is_finite(col("tarra")), col("tarra"))
    phase_readings = (
        _join_intervals(weighings, phases.drop("fault_kind"), "inner")
        .select("*", inline("stretches"))
        .select(*keys, "weighing_id", is_regular().alias("regular"), tare.alias("tare"))
        .distinct()
    )
    counts = count_values(
        phase_readings, keys, "tare", count_if("regular").alias("regular")
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("weighing_count"),
        percent(F.sum("regular"), F.sum("occurrences")).alias("percent_mode_3"),
    )
    ranked = rank_values(counts.filter(isnotnull("tare")), keys, "tare")
    medians = ranked.groupBy(*keys).agg(quantile("tare", "0.5").alias("median_tarra"))
    return (
        phases.select(*keys, "scale_no", "fault_kind")
        .join(totals, keys, "left")
        .join(medians, keys, "left")
        .fillna(0, ["weighing_count"])
    )


def _event_end() -> Column:
    """Return the event's end time, falling back to its start if the end is null or earlier."""
    return greatest("started_at", "ended_at")


def _interval_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    return start.alias("first"), end.alias("last")


def _join_intervals(weighings: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
    """Add a `stretches` array of the scale's intervals that contain each weighing (inclusive)."""
    dates = explode(sequence(col("first").cast("date"), col("last").cast("date")))
    intervals_by_date = (
        intervals.select(
            "scale_no", struct("*").alias("stretch"), dates.alias("report_date")
        )
        .groupBy("scale_no", "report_date")
        .agg(collect_list("stretch").alias("stretches"))
    )
    matching_intervals = F.filter(
        "stretches", lambda x: col("dt_created").between(x.first, x.last)
    )
    with_date = weighings.select("*", report_date())
    joined = summary_join(
        with_date, intervals_by_date, ["scale_no", "report_date"], how
    )
    return joined.withColumn("stretches", matching_intervals)
