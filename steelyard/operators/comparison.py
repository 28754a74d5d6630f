"""Detailed scale comparisons for investigating the daily agreement metric."""

from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from steelyard.functions.clock import (
    MINUTE,
    hour_start,
    interval,
    millis_between,
    report_date,
)
from steelyard.functions.ratios import percent, quotient
from steelyard.functions.readings import (
    has_regular_weight,
    on_scale,
    on_twin_scales,
    max_weight_on_scale,
    within_tolerance,
)
from steelyard.operators.joins import as_of_join
from steelyard.operators.quantiles import count_values, quantile, rank_values
from steelyard.plant import TWIN_SCALES, TwinScales


def compare_twin_weights(
    weighings: DataFrame, period: Column, twins: TwinScales = TWIN_SCALES
) -> DataFrame:
    """Return both twin scale weights and their `diff` per element and `period`, if both exist."""
    return (
        weighings.where(on_twin_scales(twins) & has_regular_weight())
        .groupBy("element_id", period)
        .agg(
            max_weight_on_scale(twins.first).alias("first_weight"),
            max_weight_on_scale(twins.second).alias("second_weight"),
        )
        .withColumn("diff", col("first_weight") - col("second_weight"))
        .where(col("diff").isNotNull())
    )


def match_nearest_twin_weighings(
    weighings: DataFrame, twins: TwinScales = TWIN_SCALES, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Match each first-twin weighing to the same element's second-twin weighing nearest in time.

    A match must be within `max_gap` in either direction. Ties are broken by the lowest id.
    """
    twin_weighings = weighings.where(
        on_twin_scales(twins) & has_regular_weight()
    ).select("weighing_id", "element_id", "scale_no", "dt_created", "netto_weight")

    def build_candidate(side: str, partner_id: Column) -> Column:
        timestamp = col(f"{side}.dt_created")
        weight = col(f"{side}.netto_weight")
        distance = F.abs(timestamp - col("dt_created"))
        candidate = struct(
            distance.alias("distance"), partner_id.alias("id"), timestamp, weight
        )
        return when(distance <= interval(max_gap), candidate)

    # The join picks the greatest of tied earlier weighings, so invert the ids to get the lowest.
    neighbours = as_of_join(
        twin_weighings,
        keys=["element_id"],
        is_event=on_scale(twins.second),
        earlier=[bitwise_not("weighing_id").alias("inverted_id"), "netto_weight"],
        later=["weighing_id", "netto_weight"],
    )
    nearest = least(
        build_candidate("earlier", bitwise_not("earlier.inverted_id")),
        build_candidate("later", col("later.weighing_id")),
    )
    difference = col("netto_weight") - col("partner.netto_weight")
    return neighbours.withColumn("partner", nearest).select(
        "weighing_id",
        "element_id",
        col("partner.id").alias("partner_id"),
        millis_between(col("dt_created"), col("partner.dt_created")).alias("gap_ms"),
        difference.alias("diff"),
        within_tolerance(difference, twins).alias("agrees"),
    )


def agreement_limits_by_weight(
    weighings: DataFrame, twins: TwinScales = TWIN_SCALES, band_width: int = 10
) -> DataFrame:
    """Compute the twin scales' bias and exact 95% limits of agreement per item weight band."""
    weight_sum = col("first_weight") + col("second_weight")
    band = (floor(weight_sum / (2 * band_width)) * band_width).cast("int")
    items = compare_twin_weights(weighings, report_date(), twins).withColumn(
        "band_start", band
    )
    difference = col("diff")
    occurrences = col("occurrences")
    matched_count = when(within_tolerance(difference, twins), occurrences).otherwise(0)
    return (
        rank_values(count_values(items, ["band_start"], "diff"), ["band_start"], "diff")
        .groupBy("band_start")
        .agg(
            F.sum(occurrences).alias("item_count"),
            F.sum(matched_count).alias("matched"),
            quotient(F.sum(difference * occurrences), F.sum(occurrences), 11).alias(
                "mean_diff"
            ),
            quantile("diff", "0.025").alias("lower_limit"),
            quantile("diff", "0.5").alias("median_diff"),
            quantile("diff", "0.975").alias("upper_limit"),
        )
    )


def scale_pair_agreement(
    weighings: DataFrame, twins: TwinScales = TWIN_SCALES
) -> DataFrame:
    """Compute daily agreement per scale pair on shared elements, using the twin scale tolerance."""
    element_weights = (
        weighings.where(has_regular_weight())
        .groupBy(report_date(), "element_id", "scale_no")
        .agg(F.max("netto_weight").alias("weight"))
        .groupBy("report_date", "element_id")
        .agg(sort_array(collect_list(struct("scale_no", "weight"))).alias("scales"))
    )
    difference = col("a.weight") - col("b.weight")
    matched_count = count_if(within_tolerance(difference, twins))
    return (
        explode_scale_pairs(element_weights)
        .withColumns({"scale_a": col("a.scale_no"), "scale_b": col("b.scale_no")})
        .groupBy("report_date", "scale_a", "scale_b")
        .agg(
            count("*").alias("compared"),
            matched_count.alias("matched"),
            percent(matched_count, count("*")).alias("percent_matched"),
            quotient(F.sum(difference), count("*"), 11).alias("mean_diff"),
        )
    )


def explode_scale_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted `scales` array into one row per pair of entries, as columns `a` and `b`.

    The array has one entry per scale, so its length does not grow with data volume.
    """
    remaining_scales = F.slice("scales", col("index") + 2, size("scales"))
    return (
        df.select("*", posexplode("scales").alias("index", "a"))
        .withColumn("b", explode(remaining_scales))
        .drop("scales", "index")
    )


def detect_twin_drift(
    weighings: DataFrame,
    twins: TwinScales = TWIN_SCALES,
    slack: Decimal = Decimal("0.5"),
    threshold: Decimal = Decimal(5),
) -> DataFrame:
    """Detect drift with a two-sided CUSUM of the twin scales' hourly median difference.

    Each hour contributes its median's deviation beyond `slack`. A sum above `threshold` raises
    an alarm and resets both sums.
    """
    items = compare_twin_weights(weighings, hour_start(), twins)
    hourly_medians = (
        rank_values(count_values(items, ["hour_start"], "diff"), ["hour_start"], "diff")
        .groupBy("hour_start")
        .agg(
            F.sum("occurrences").alias("item_count"),
            quantile("diff", "0.5").alias("median_diff"),
        )
    )

    def compute_cusum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        high_sum = low_sum = zero = Decimal("0.00")
        for batch in batches:
            results = []
            for difference in batch["median_diff"]:
                high_sum = max(high_sum + difference - slack, zero)
                low_sum = max(low_sum - difference - slack, zero)
                alarm = max(high_sum, low_sum) > threshold
                results.append((high_sum, low_sum, alarm))
                if alarm:
                    high_sum = low_sum = zero
            yield batch.join(
                pd.DataFrame(results, batch.index, ["high_sum", "low_sum", "alarm"])
            )

    # Resets make the CUSUM sequential. It streams over only one row per hour (8,760 per year).
    return (
        hourly_medians.repartition(1)
        .sortWithinPartitions("hour_start")
        .mapInPandas(
            compute_cusum,
            f"{hourly_medians.schema.toDDL()}, high_sum decimal(12,2), low_sum decimal(12,2), alarm boolean",
        )
    )
