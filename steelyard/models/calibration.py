"""Weekly linear calibration between the twin scales, fitted with Huber regression."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, percentile_approx, when

from steelyard.functions.clock import report_date, week_start
from steelyard.operators.comparison import compare_twin_weights
from steelyard.plant import TWIN_SCALES, TwinScales
from steelyard.workspace import materialize

# Multipliers for the outliers' contribution to the Hessian. 1 gives an iteratively reweighted
# least squares step, which never increases the loss; values near 0 approach a full Newton step.
DAMPING_FACTORS = tuple(10.0**-exponent for exponent in range(13))

# A week has converged when an iteration's relative loss improvement is below this tolerance.
PRECISION = 1e-12

_LINE_SCHEMA = (
    "week_start date, item_count bigint, centre double, level double, slope double"
)


def fit_twin_calibration(
    weighings: DataFrame, twins: TwinScales = TWIN_SCALES, delta: float = 1.0
) -> DataFrame:
    """Fit a weekly Huber regression of the second twin scale's weight on the first's.

    The loss is quadratic for residuals up to `delta` and linear beyond, so outliers have little
    effect on the fit. A week needs at least three distinct weights. All weeks are fitted together:
    each iteration evaluates several candidate steps per week and keeps the best.
    """
    spark = weighings.sparkSession
    points = materialize(
        compare_twin_weights(weighings, report_date(), twins)
        .groupBy(
            week_start(col("report_date")),
            col("first_weight").cast("double").alias("x"),
            col("second_weight").cast("double").alias("y"),
        )
        .agg(count("*").alias("items")),
        "calibration-points",
    )
    # Parameterise each line by its value at the median weight to keep the sums well conditioned.
    initial_lines = (
        points.groupBy("week_start", "x")
        .agg(F.sum("items").alias("items"))
        .groupBy("week_start")
        .agg(
            F.sum("items").alias("item_count"),
            percentile_approx("x", 0.5, 100).alias("centre"),
            count("*").alias("weights"),
        )
        .where(col("weights") >= 3)
        .select("week_start", "item_count", "centre", col("centre").alias("level"))
        .withColumn("slope", lit(1.0))
    )

    best = unconverged = _select_best_lines(points, initial_lines.toArrow(), delta)
    while not unconverged.empty:
        steps = pd.concat(
            [_newton_step(unconverged, damping) for damping in DAMPING_FACTORS]
        ).reset_index()
        # Deduplicate to avoid double counting: without outliers, all factors give the same line.
        candidates = pa.Table.from_pandas(
            steps.dropna().drop_duplicates(), preserve_index=False
        )
        updated = _select_best_lines(points, candidates, delta)
        improvement = (unconverged.loss - updated.loss).reindex(updated.index)
        best.loc[updated.index[improvement > 0]] = updated[improvement > 0]
        unconverged = updated[improvement > PRECISION * (1 + updated.loss)]

    fitted = best[["item_count", "slope"]].assign(
        intercept=best.level - best.slope * best.centre, total_loss=best.loss
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(fitted.reset_index()),
        "week_start date, item_count bigint, slope double, intercept double, total_loss double",
    )


def _select_best_lines(
    points: DataFrame, candidates: pa.Table, delta: float
) -> pd.DataFrame:
    """Return each week's lowest-loss candidate line, with its gradient and Hessian terms."""
    x = col("x") - col("centre")
    residual = col("y") - col("level") - col("slope") * x
    abs_residual = F.abs(residual)
    inlier_weight = when(abs_residual <= delta, 1.0).otherwise(0.0)
    outlier_weight = when(abs_residual > delta, delta / abs_residual).otherwise(0.0)
    loss = when(abs_residual <= delta, abs_residual * abs_residual / 2).otherwise(
        delta * (abs_residual - delta / 2)
    )

    def sum_moments(prefix: str, value: Column, num_moments: int) -> list[Column]:
        terms = (value, value * x, value * x * x)[:num_moments]
        return [
            F.sum(col("items") * term).alias(f"{prefix}{n}")
            for n, term in enumerate(terms)
        ]

    # Safe to broadcast: there are at most `len(DAMPING_FACTORS)` candidates per calendar week.
    evaluated = (
        points.join(
            broadcast(points.sparkSession.createDataFrame(candidates, _LINE_SCHEMA)),
            "week_start",
        )
        .groupBy(*candidates.column_names)
        .agg(
            F.sum(col("items") * loss).alias("loss"),
            *sum_moments("pull", (inlier_weight + outlier_weight) * residual, 2),
            *sum_moments("inlier", inlier_weight, 3),
            *sum_moments("outlier", outlier_weight, 3),
        )
    )
    sorted_by_loss = evaluated.toArrow().to_pandas().sort_values("loss")
    return sorted_by_loss.drop_duplicates("week_start").set_index("week_start")


def _newton_step(lines: pd.DataFrame, damping: float) -> pd.DataFrame:
    """Apply one damped Newton step to each week's line, giving NaN where the step is undefined."""
    total_weight, first_moment, second_moment = (
        lines[f"inlier{n}"] + damping * lines[f"outlier{n}"] for n in range(3)
    )
    mean = first_moment / total_weight
    sum_squares = second_moment - first_moment * mean
    slope_step = (lines.pull1 - mean * lines.pull0) / sum_squares.where(sum_squares > 0)
    return lines[["item_count", "centre"]].assign(
        level=lines.level + lines.pull0 / total_weight - mean * slope_step,
        slope=lines.slope + slope_step,
    )
