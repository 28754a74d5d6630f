"""Tare statistics per scale over time, computed from all readings rather than a sample."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    last,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from steelyard.functions.clock import (
    DAY,
    HALF_HOUR,
    MICROSECOND,
    hour_start,
    interval,
    report_date,
    time_bucket_index,
    slot_start,
)
from steelyard.functions.readings import is_finite, time_ordered_struct
from steelyard.operators.joins import summary_join
from steelyard.operators.ordering import Fold, Ordering, max_fold, least, sum_fold
from steelyard.operators.quantiles import count_values, median, rank_values
from steelyard.operators.sampling import tare_candidates
from steelyard.plant import REPORTED_SCALES, TARE_LOOKBACK
from steelyard.workspace import materialize

# Scaling factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
Z_SCORE_FACTOR = 0.6745
Z_SCORE_LIMIT = 3.5


def tare_readings(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Return regular weighings with a finite tare, without deduplicating."""
    return tare_candidates(weighings, scales).filter(is_finite(col("tarra")))


def tare_panel_series(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Resample tares to a gap-free half-hourly series for each date on which a scale has readings.

    `last_tarra` is forward-filled: the scale's latest reading as of the slot's end, however old.
    """
    slots = (
        tare_readings(weighings, scales)
        .distinct()
        .groupBy(
            "scale_no", slot_start(col("dt_created"), HALF_HOUR).alias("slot_start")
        )
        .agg(
            struct(
                F.count("*").alias("count"),
                F.min("tarra").alias("min"),
                F.max("tarra").alias("max"),
                avg("tarra").alias("mean"),
                F.max(time_ordered_struct("tarra"))["tarra"].alias("last"),
            ).alias("slot")
        )
    )
    midnight = col("day").cast("timestamp_ntz")
    slot_starts = [midnight + interval(n * HALF_HOUR) for n in range(DAY // HALF_HOUR)]
    fill_window = Window.partitionBy("scale_no").orderBy("slot_start")
    return (
        slots.groupBy("scale_no", col("slot_start").cast("date").alias("day"))
        .agg(
            map_from_entries(collect_list(struct("slot_start", "slot"))).alias("slots")
        )
        .withColumn("slot_start", explode(array(*slot_starts)))
        .select("scale_no", "slot_start", col("slots")[col("slot_start")].alias("slot"))
        .select(
            "scale_no",
            "slot_start",
            zeroifnull("slot.count").alias("reading_count"),
            *[
                col("slot")[stat].alias(f"{stat}_tarra")
                for stat in ("min", "max", "mean")
            ],
            last("slot.last", ignorenulls=True).over(fill_window).alias("last_tarra"),
        )
    )


def tare_outliers(
    weighings: DataFrame,
    threshold: float = Z_SCORE_LIMIT,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Return readings whose absolute modified z-score per scale and date exceeds `threshold`.

    The median and the median absolute deviation (`mad`) are exact. Both are computed from a single
    frequency table of tare values.
    """
    keys = ["scale_no", "report_date"]
    readings = tare_readings(weighings, scales).select(
        "weighing_id", "scale_no", report_date(), "tarra"
    )
    counts = count_values(readings.distinct(), keys, "tarra")
    medians = (
        rank_values(counts, keys, "tarra")
        .groupBy(*keys)
        .agg(median("tarra").alias("median_tarra"))
    )
    deviation = col("tarra") - col("median_tarra")
    abs_deviations = (
        summary_join(counts, medians, keys)
        .groupBy(*keys, "median_tarra", F.abs(deviation).alias("distance"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    mad_stats = (
        rank_values(materialize(abs_deviations, "tare-distances"), keys, "distance")
        .groupBy(*keys, "median_tarra")
        .agg(median("distance").alias("mad"))
    )
    return (
        summary_join(readings, mad_stats, keys)
        .withColumn("score", try_divide(Z_SCORE_FACTOR * deviation, col("mad")))
        .filter(F.abs("score") > threshold)
        .select(*readings.columns, "median_tarra", "mad", "score")
        .distinct()
    )


def hourly_median_tare(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Compute the exact median tare per scale and clock hour."""
    keys = ["scale_no", "hour_start"]
    readings = (
        tare_readings(weighings, scales)
        .distinct()
        .select("scale_no", hour_start(), "tarra")
    )
    return (
        rank_values(count_values(readings, keys, "tarra"), keys, "tarra")
        .groupBy(*keys)
        .agg(median("tarra").alias("median_tarra"))
    )


def tare_trailing_deviation(
    weighings: DataFrame,
    lookback: timedelta = TARE_LOOKBACK,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Compare each reading with its scale's readings in the trailing `lookback` window.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is bucketed
    into slots of length `lookback`, so a window is a prefix of the current slot plus a suffix of
    the previous one, and both are running aggregates. Each reading is exploded into three events:
    one queries its own window, one enters other readings' windows, and one exits them a slot later.
    """
    query_role, enter_role, exit_role = range(3)
    role, tare = col("role"), col("tarra")

    def build_stat_folds(value: Column, prefix: str) -> dict[str, Fold]:
        return {
            f"{prefix}_count": sum_fold(value.isNotNull().cast("int")),
            f"{prefix}_sum": sum_fold(value),
            f"{prefix}_min": least(value),
            f"{prefix}_max": max_fold(value),
        }

    slot_micros = lookback // MICROSECOND
    events = (
        tare_readings(weighings, scales)
        .withColumn("micros", time_bucket_index(col("dt_created"), MICROSECOND))
        .withColumn("role", explode(lit([query_role, enter_role, exit_role])))
        .withColumn(
            "slot", expr(f"micros div {slot_micros}") + (role == exit_role).cast("int")
        )
        .withColumn("turn", 3 * pmod("micros", slot_micros) + role)
    )
    running_stats = Ordering.fit(
        events, keys=["scale_no", "slot"], by=["turn", "weighing_id"]
    ).running(
        events,
        before=build_stat_folds(when(role == enter_role, tare), "entered"),
        after=build_stat_folds(when(role == exit_role, tare), "staying"),
    )
    count = zeroifnull("entered_count") + zeroifnull("staying_count")
    total = zeroifnull("entered_sum") + zeroifnull("staying_sum")
    low = F.least("entered_min", "staying_min")
    high = greatest("entered_max", "staying_max")
    return running_stats.filter(role == query_role).select(
        "weighing_id",
        "scale_no",
        "tarra",
        count.alias("trail_count"),
        try_divide(total, count).alias("trail_mean"),
        low.alias("trail_min"),
        high.alias("trail_max"),
        (~tare.between(low, high)).alias("outside_range"),
    )
