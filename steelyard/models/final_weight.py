"""Predict an item's weight on the first twin scale from its upstream readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from steelyard.functions.clock import timestamp_literal
from steelyard.functions.readings import on_scale, on_scales, max_weight_on_scale
from steelyard.operators.quantiles import count_values, quantile, rank_values
from steelyard.plant import DETOUR_SCALE, INTAKE_SCALE, REPORTED_SCALES, TWIN_SCALES
from steelyard.workspace import materialize

MAIN_SCALES = REPORTED_SCALES[: REPORTED_SCALES.index(TWIN_SCALES.first)]
UPSTREAM_SCALES = (INTAKE_SCALE, *MAIN_SCALES, DETOUR_SCALE)

# Prior yield and relative spread, assumed in the absence of training data.
PRIOR_YIELD = (1.0, 0.5)
MIN_SPREAD = 0.001

# Bin width used to discretise yields.
YIELD_STEP = 0.0001


def predict_final_weight(weighings: DataFrame, train_before: datetime) -> DataFrame:
    """Train on elements that reached the first twin before `train_before` and predict the rest.

    Each upstream scale has a *yield*, the ratio of the final weight to its reading, which is
    fitted separately for items that took the detour. Each reading therefore gives an estimate.
    The prediction is a precision-weighted mean of these estimates that downweights outliers,
    so a single bad reading does not distort the result.
    """
    examples = materialize(_build_examples(weighings, train_before), "weight-examples")
    yields = _fit_yields(examples.filter("is_training"))

    def estimate_weight(scale: int, detour: bool) -> Column:
        yield_ratio, spread = yields.get((scale, detour), PRIOR_YIELD)
        weight = col(f"weight_{scale}")
        estimate = struct(
            (weight * yield_ratio).alias("value"), lit(spread).alias("spread")
        )
        return when((weight > 0) & (col("detour") == detour), estimate)

    estimates = [
        estimate_weight(scale, detour)
        for scale in UPSTREAM_SCALES
        for detour in (False, True)
    ]
    last_reading = coalesce(*[f"weight_{scale}" for scale in reversed(MAIN_SCALES)])
    return (
        examples.filter(~col("is_training"))
        .withColumn("estimates", array_compact(array(*estimates)))
        .withColumn("centre", _weighted_median(col("estimates")))
        .select(
            "element_id",
            "actual_weight",
            coalesce(_robust_mean(col("estimates"), col("centre")), last_reading).alias(
                "predicted_weight"
            ),
        )
    )


def _build_examples(weighings: DataFrame, train_before: datetime) -> DataFrame:
    arrived_at = F.min(when(on_scale(TWIN_SCALES.first), col("dt_created")))
    return (
        weighings.filter(
            isnotnull("element_id") & on_scales((*UPSTREAM_SCALES, TWIN_SCALES.first))
        )
        .groupBy("element_id")
        .agg(
            max_weight_on_scale(TWIN_SCALES.first).alias("actual_weight"),
            (arrived_at < timestamp_literal(train_before)).alias("is_training"),
            bool_or(on_scale(DETOUR_SCALE)).alias("detour"),
            *[
                max_weight_on_scale(scale).cast("double").alias(f"weight_{scale}")
                for scale in UPSTREAM_SCALES
            ],
        )
        .dropna(subset=["actual_weight"])
        .dropna(how="all", subset=[f"weight_{scale}" for scale in MAIN_SCALES])
    )


def _fit_yields(training: DataFrame) -> dict[tuple[int, bool], tuple[float, float]]:
    """Estimate the median yield and relative interquartile range per scale and detour flag."""
    readings = [
        struct(lit(scale).alias("scale_no"), col(f"weight_{scale}").alias("weight"))
        for scale in UPSTREAM_SCALES
    ]
    binned_yields = (
        training.select("detour", "actual_weight", inline(array(*readings)))
        .filter((col("weight") > 0) & (col("actual_weight") > 0))
        .withColumn("share", ceil(col("actual_weight") / col("weight") / YIELD_STEP))
    )
    # Exact quartiles keep the model deterministic regardless of row order or partitioning.
    group_cols = ["scale_no", "detour"]
    quartiles = (
        rank_values(
            count_values(binned_yields, group_cols, "share"), group_cols, "share"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences"),
            *[quantile("share", q) for q in ("0.25", "0.5", "0.75")],
        )
    )
    return {
        (scale, detour): _shrink_to_prior(
            median * YIELD_STEP, (q3 - q1) / median, num_examples
        )
        for scale, detour, num_examples, q1, median, q3 in quartiles.collect()
    }


def _shrink_to_prior(
    yield_ratio: float, spread: float, num_examples: int
) -> tuple[float, float]:
    """Shrink the estimates towards the prior, whose weight decays quickly with `num_examples`."""
    prior_weight, (prior_ratio, prior_spread) = 1 / (1 + num_examples) ** 2, PRIOR_YIELD
    spread += prior_weight * (prior_spread - spread)
    return yield_ratio + prior_weight * (prior_ratio - yield_ratio), max(
        spread, MIN_SPREAD
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _weighted_median(estimates: Column) -> Column:
    def with_distance(candidate: Column) -> Column:
        distances = transform(
            estimates, lambda e: F.abs(e.value - candidate.value) / e.spread**2
        )
        return struct(_sum(distances).alias("distance"), candidate.value.alias("value"))

    return array_min(transform(estimates, with_distance)).value


def _robust_mean(estimates: Column, centre: Column) -> Column:
    weights = transform(
        estimates, lambda e: 1 / (e.spread**2 + (e.value / centre - 1) ** 2) ** 2
    )
    weighted_values = zip_with(estimates, weights, lambda e, weight: e.value * weight)
    return try_divide(_sum(weighted_values), _sum(weights))
