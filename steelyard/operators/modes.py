"""Distribution of each scale's weighings by operating mode. Null counts as a separate mode."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
)

from steelyard.functions.clock import Period, report_date, week_start
from steelyard.functions.ratios import percent_of_group
from steelyard.functions.readings import on_scales
from steelyard.plant import REPORTED_SCALES


def mode_share(
    weighings: DataFrame, day: date, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Compute the mode shares for a single date."""
    return daily_mode_share(
        weighings.filter(Period.of_days(day).holds(col("dt_created"))), scales
    )


def daily_mode_share(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Count rows per date, scale and mode, with their percentage of the scale's daily total."""
    return with_percentages(mode_counts(weighings, scales))


def mode_counts(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Count rows per date, scale and mode in a batch or streaming DataFrame."""
    return (
        weighings.filter(on_scales(scales))
        .groupBy(report_date(), "scale_no", "mode_code")
        .agg(count("*").alias("total_day"))
    )


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add each mode's `percentage` of the scale's daily total to the output of `mode_counts`."""
    return counts.withColumn(
        "percentage", percent_of_group("total_day", "report_date", "scale_no")
    )


def mode_share_rollup(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Compute mode shares per week and scale, with subtotals for each and a grand total.

    The four grouping sets are expanded from the daily counts, not from the raw weighings.
    """
    by_week = grouping("week_start") == 0
    by_scale = grouping("scale_no") == 0
    level = (
        when(by_week & by_scale, "week_scale")
        .when(by_week, "week")
        .when(by_scale, "scale")
        .otherwise("all")
    )
    grouping_sets = [["week_start", "scale_no"], ["week_start"], ["scale_no"], []]
    group_cols = ["level_name", "week_start", "scale_no"]
    return (
        mode_counts(weighings, scales)
        .select(week_start(col("report_date")), "scale_no", "mode_code", "total_day")
        .groupingSets(
            [[*keys, "mode_code"] for keys in grouping_sets],
            *grouping_sets[0],
            "mode_code"
        )
        .agg(level.alias("level_name"), F.sum("total_day").alias("weighing_count"))
        .select(*group_cols, "mode_code", "weighing_count")
        .withColumn("percentage", percent_of_group("weighing_count", *group_cols))
    )


def mode_mix_shift(
    weighings: DataFrame,
    scales: Sequence[int] = REPORTED_SCALES,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each scale's daily mode distribution with that of the preceding `baseline_days`.

    `shift_points` is the total variation distance in percentage points: 0 for identical
    distributions, 100 for disjoint ones, and null if there is no baseline.
    """
    day_offset = col("age")
    row_count = col("total_day")
    # Each daily count contributes to its own date and to the baselines of subsequent dates.
    counts = (
        mode_counts(weighings, scales)
        .withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(
            "scale_no",
            date_add("report_date", day_offset).alias("report_date"),
            "mode_code",
        )
        .agg(
            F.sum(when(day_offset == 0, row_count).otherwise(0)).alias("on_day"),
            F.sum(when(day_offset > 0, row_count).otherwise(0)).alias("in_baseline"),
        )
    )
    scale_day_window = Window.partitionBy("scale_no", "report_date")
    day_share = try_divide("on_day", F.sum("on_day").over(scale_day_window))
    baseline_share = try_divide(
        "in_baseline", F.sum("in_baseline").over(scale_day_window)
    )
    shift = 50 * F.sum("gap")
    return (
        counts.withColumn("gap", F.abs(day_share - baseline_share))
        .groupBy("scale_no", "report_date")
        .agg(
            F.sum("on_day").alias("day_rows"),
            F.sum("in_baseline").alias("baseline_rows"),
            when(shift > 100, 100.0).otherwise(shift).alias("shift_points"),
        )
        .filter(col("day_rows") > 0)
    )
