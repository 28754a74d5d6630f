"""Minimum covariance determinant (MCD) estimation for many cohorts, using DataFrame operations.

The MCD estimate is the mean and covariance of the half of a cohort with the smallest covariance
determinant, which makes it robust to outliers in the other half. Concentration steps (C-steps) find
that half (Rousseeuw and Van Driessen, 1999): select the nearest points, re-estimate, and repeat.

No step sorts or collects a cohort's points. They are aggregated map-side into narrow distance bins,
which are selected in order of increasing distance, with a fractional weight for the last bin.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    median,
    row_number,
    sqrt,
)

from steelyard.operators.joins import size_aware_join
from steelyard.workspace import materialize

# Bins per unit of log squared distance, and the offset added before taking the log.
BINS_PER_LOG_UNIT = 8
CORE = 0.01

# Stop iterating when no log determinant changes by more than this.
CONVERGENCE_TOLERANCE = 0.02

# Fraction of normally distributed points included in the final reweighted estimate.
REWEIGHTING_QUANTILE = 0.975

# Estimates are wide rows, so limit how many are broadcast.
MAX_BROADCAST_ESTIMATES = 100_000


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _cube_root_of_chi_square(dof).inv_cdf(probability) ** 3


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty (1931) normal approximation of (chi-square / dof) ** (1/3)."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


class RobustScatter:
    """MCD estimator for DataFrames with a non-null `cohort` column and a `point` array column.

    `min_stddevs` gives one standard deviation per dimension to regularize every covariance. Without
    it, a dimension that is constant in half of a cohort would reject all remaining points. A cohort
    with at most d + 1 points in d dimensions has no outliers.
    """

    def __init__(self, min_stddevs: Sequence[float], max_steps: int = 8):
        self._least_spreads = min_stddevs
        self._max_steps = max_steps
        self._axes = range(len(min_stddevs))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        point = [col("point")[i] for i in self._axes]
        self._moments = {
            "n": lit(1.0),
            **{f"sum_{i}": point[i] for i in self._axes},
            **{f"sum_{i}_{j}": point[i] * point[j] for i, j in self._cells},
        }
        self._sums = [F.sum(value).alias(name) for name, value in self._moments.items()]

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each cohort's `mean_i`, covariance Cholesky `factor_i_j` and `log_determinant`."""
        points = points.select("cohort", "point")
        estimates = materialize(self._starts(points), "estimates")
        points_by_start = points.withColumn("start", explode(lit(["mean", "median"])))
        not_converged = (
            F.abs(col("log_determinant") - col("before")) > CONVERGENCE_TOLERANCE
        )
        for _ in range(self._max_steps):
            estimates = materialize(
                self._concentrated(points_by_start, estimates), "estimates"
            )
            if not estimates.filter(not_converged).count():
                break

        rank_window = Window.partitionBy("cohort").orderBy("log_determinant", "start")
        best = estimates.withColumn("place", row_number().over(rank_window)).filter(
            "place = 1"
        )
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.distances(points, materialize(best, "best")).filter(
            col("distance") <= cutoff
        )
        sums = inliers.groupBy("cohort").agg(*self._sums)
        return materialize(self._estimated(sums, REWEIGHTING_QUANTILE), "estimates")

    def distances(
        self,
        points: DataFrame,
        estimates: DataFrame,
        join_keys: Sequence[str] = ("cohort",),
    ) -> DataFrame:
        """Join `points` to their estimates and add the squared Mahalanobis `distance`.

        The distance is null if the point or its estimate is missing.
        """
        df = size_aware_join(
            points, estimates, join_keys, "left", MAX_BROADCAST_ESTIMATES
        )
        for i in self._axes:
            prior_terms = "".join(f" - factor_{i}_{j} * white_{j}" for j in range(i))
            whitened = expr(f"(point[{i}] - mean_{i}{prior_terms}) / factor_{i}_{i}")
            df = df.withColumn(f"white_{i}", whitened)
        sum_of_squares = " + ".join(f"white_{i} * white_{i}" for i in self._axes)
        return df.withColumn("distance", expr(sum_of_squares))

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: an empirical one, and a diagonal one around the medians."""
        cohorts = points.groupBy("cohort")
        mean_init = self._estimated(
            cohorts.agg(lit("mean").alias("start"), *self._sums), None
        )
        median_init = cohorts.agg(
            lit("median").alias("start"),
            *[
                median(F.round(col("point")[i], 2)).alias(f"mean_{i}")
                for i in self._axes
            ],
            *[
                lit(self._least_spreads[i] if i == j else 0.0).alias(f"factor_{i}_{j}")
                for i, j in self._cells
            ],
            lit(math.inf).alias("log_determinant"),
        )
        return mean_init.unionByName(median_init)

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        keys = ["cohort", "start"]
        distance_bin = floor(BINS_PER_LOG_UNIT * log(col("distance") + CORE)).alias(
            "ring"
        )
        bins = (
            self.distances(points, estimates, keys)
            .groupBy(*keys, distance_bin)
            .agg(F.max("log_determinant").alias("before"), *self._sums)
        )
        cohort_window = Window.partitionBy(*keys)
        support_size = floor((F.sum("n").over(cohort_window) + len(self._axes) + 1) / 2)
        preceding_count = F.sum("n").over(cohort_window.orderBy("ring")) - col("n")
        bin_weight = least(lit(1.0), (support_size - preceding_count) / col("n"))
        sums = [expr(f"sum(taken * {name}) AS {name}") for name in self._moments]
        support = (
            bins.withColumn("taken", bin_weight).filter(col("taken") > 0).groupBy(*keys)
        )
        return self._estimated(support.agg(F.max("before").alias("before"), *sums), 0.5)

    def _estimated(self, sums: DataFrame, support_fraction: float | None) -> DataFrame:
        """Compute means and Cholesky factors from `sums` over each cohort's `support_fraction`."""
        correction = self._consistency(support_fraction) if support_fraction else 1.0

        def build_residual_sql(i: int, j: int) -> str:
            covariance = f"{correction}D * (sum_{i}_{j} / n - mean_{i} * mean_{j})"
            return covariance + "".join(
                f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
            )

        df = sums.selectExpr("*", *[f"sum_{i} / n AS mean_{i}" for i in self._axes])
        for j, min_stddev in enumerate(self._least_spreads):
            pivot = f"factor_{j}_{j}"
            df = df.withColumn(
                pivot, sqrt(expr(build_residual_sql(j, j)) + min_stddev**2)
            )
            lower = {
                f"factor_{i}_{j}": build_residual_sql(i, j) for i in self._axes[j + 1 :]
            }
            df = df.withColumns(
                {name: expr(f"({x}) / {pivot}") for name, x in lower.items()}
            )
        log_determinant = 2 * sum(log(f"factor_{i}_{i}") for i in self._axes)
        return df.withColumn("log_determinant", log_determinant).drop(*self._moments)

    def _consistency(self, support_fraction: float) -> float:
        """Return the covariance correction for normal data truncated to `support_fraction`."""
        cutoff = chi_square_quantile(support_fraction, len(self._axes))
        dof = len(self._axes) + 2
        return support_fraction / _cube_root_of_chi_square(dof).cdf(
            (cutoff / dof) ** (1 / 3)
        )
