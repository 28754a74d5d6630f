"""Cross-scale metrics for the production line. A `route` lists the scales in line order."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from steelyard.functions.clock import HALF_HOUR, interval, millis_between, report_date
from steelyard.functions.ratios import percent
from steelyard.functions.readings import (
    has_regular_weight,
    is_tagged,
    on_scale,
    on_scales,
    time_ordered_struct,
)
from steelyard.operators.quantiles import count_values, quantile, rank_values
from steelyard.operators.sessions import activity_cells, activity_sessions
from steelyard.plant import REPORTED_SCALES


def transit_and_loss(
    weighings: DataFrame, route: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Compute exact transit time quantiles and weight loss per date and route leg.

    Uses each element's earliest regular weighing on each scale.
    """
    first_weighings = (
        weighings.filter(on_scales(route) & has_regular_weight())
        .groupBy("element_id")
        .agg(
            *[
                F.min(when(on_scale(scale), time_ordered_struct("netto_weight"))).alias(
                    f"at_{scale}"
                )
                for scale in route
            ]
        )
    )
    legs = [
        struct(
            lit(from_scale).alias("from_scale"),
            lit(to_scale).alias("to_scale"),
            col(f"at_{from_scale}").alias("start"),
            col(f"at_{to_scale}").alias("end"),
        )
        for from_scale, to_scale in pairwise(route)
    ]
    start_time = col("start.dt_created")
    end_time = col("end.dt_created")
    transits = (
        first_weighings.select(inline(array(*legs)))
        .filter(end_time >= start_time)
        .withColumns(
            {
                "report_date": start_time.cast("date"),
                "travel": millis_between(start_time, end_time),
            }
        )
    )
    group_cols = ["report_date", "from_scale", "to_scale"]
    counts = count_values(
        transits,
        group_cols,
        "travel",
        F.sum("start.netto_weight").alias("weight_in"),
        F.sum("end.netto_weight").alias("weight_out"),
    )
    weight_in = col("weight_in")
    weight_out = col("weight_out")
    return (
        rank_values(counts, group_cols, "travel")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("element_count"),
            quantile("travel", "0.5").alias("median_ms"),
            quantile("travel", "0.95").alias("p95_ms"),
            F.sum(weight_in).cast("decimal(20,2)").alias("weight_in"),
            F.sum(weight_out).cast("decimal(20,2)").alias("weight_out"),
        )
        .withColumn("percent_loss", percent(weight_in - weight_out, weight_in, 18))
    )


def bypass_rates(
    weighings: DataFrame, route: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Count the items that `passed` each intermediate scale and those it `missed`, per date.

    An item must have passed a scale if both an upstream and a downstream scale weighed it, in any
    mode. Items are attributed to the date of their first weighing on the route.
    """
    scales = lit(list(route))
    route_position = array_position(scales, col("scale_no")).cast("int")
    missed_count = count_if(bit_get("visited", "place") == 0)
    return (
        weighings.filter(on_scales(route) & is_tagged())
        .withColumn("place", route_position)
        .groupBy("element_id")
        .agg(
            F.min("dt_created").alias("dt_created"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            bit_or(expr("shiftleft(1L, place)")).alias("visited"),
        )
        .filter(col("last") - col("first") > 1)
        .withColumn("place", explode(sequence(col("first") + 1, col("last") - 1)))
        .groupBy(report_date(), element_at(scales, col("place")).alias("scale_no"))
        .agg(
            count("*").alias("passed"),
            missed_count.alias("missed"),
            percent(missed_count, count("*")).alias("percent_missed"),
        )
    )


def find_dropouts(
    weighings: DataFrame,
    route: Sequence[int] = REPORTED_SCALES,
    min_duration: timedelta = HALF_HOUR,
) -> DataFrame:
    """Find intervals of at least `min_duration` in which a scale was inactive while the line ran.

    The line is running while a majority of the route's scales are within their `activity_sessions`,
    which distinguishes a scale outage from a line stop. A dropout is bounded by a weighing on its
    scale or by the line starting or stopping. Only session boundaries are sorted, not weighings.
    """
    scales = lit(list(route))
    session_bounds = create_map(lit(1), "started_at", lit(-1), "ended_at")
    time_window = Window.orderBy("moment")
    running_intervals = (
        activity_sessions(activity_cells(weighings.filter(on_scales(route))))
        .withColumn("place", array_position(scales, col("scale_no")).cast("int") - 1)
        .select(
            expr("shiftleft(1L, place) AS bit"),
            explode(session_bounds).alias("sign", "moment"),
        )
        .groupBy("moment")
        .agg(
            F.sum(col("sign") * col("bit")).alias("change"),
            bit_or("bit").alias("weighed"),
        )
        .withColumn("working", F.sum("change").over(time_window))
        .withColumn("until", lead("moment").over(time_window))
        .filter(2 * bit_count("working") > len(route))
    )
    scale_window = Window.partitionBy("scale_no").orderBy("moment")
    is_contiguous = lag("until").over(scale_window).eqNullSafe(col("moment"))
    return (
        running_intervals.select("*", posexplode(scales).alias("place", "scale_no"))
        .filter(bit_get("working", "place") == 0)
        .withColumn("opens", ~is_contiguous | (bit_get("weighed", "place") == 1))
        .withColumn("dropout", count_if("opens").over(scale_window))
        .groupBy("scale_no", "dropout")
        .agg(F.min("moment").alias("started_at"), F.max("until").alias("ended_at"))
        .filter(col("ended_at") - col("started_at") >= interval(min_duration))
        .withColumn("silent_ms", millis_between(col("started_at"), col("ended_at")))
        .drop("dropout")
    )


def implausible_weights(
    weighings: DataFrame,
    route: Sequence[int] = REPORTED_SCALES,
    tolerance: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Find daily item weights that differ from `usual_weight` by more than a relative `tolerance`.

    `usual_weight` is the lower median across three or more scales. Agreement uses an item's
    maximum reading, so one doubled reading breaks a match; this identifies the scale responsible.
    """
    item_window = Window.partitionBy("report_date", "element_id")
    weight = col("weight")
    median_weight = col("usual_weight")
    outlier_type = (
        when(weight <= 0, "not_positive")
        .when(weight < median_weight * lit(1 - tolerance), "too_light")
        .when(weight > median_weight * lit(1 + tolerance), "too_heavy")
    )
    return (
        weighings.filter(on_scales(route) & has_regular_weight() & is_tagged())
        .groupBy(report_date(), "element_id", "scale_no")
        .agg(F.max("netto_weight").alias("weight"))
        .withColumn("weights", sort_array(collect_list(weight).over(item_window)))
        .withColumn(
            "usual_weight", get("weights", ((size("weights") - 1) / 2).cast("int"))
        )
        .withColumn("finding", outlier_type)
        .filter((size("weights") >= 3) & (median_weight > 0) & isnotnull("finding"))
        .drop("weights")
    )
