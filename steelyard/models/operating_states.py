"""Identify the scales' typical operating states by clustering their hourly mode distributions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    sqrt,
    zeroifnull,
    zip_with,
)

from steelyard.functions.clock import hour_start
from steelyard.functions.readings import on_scales
from steelyard.plant import REPORTED_SCALES
from steelyard.workspace import materialize

# K-means can converge to a poor local optimum, so it is run with several seeds.
NUM_INITIALISATIONS = 3


def cluster_scale_hours(
    weighings: DataFrame, num_clusters: int = 4, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Return the k-means cluster and the distance to its centroid for each scale and hour.

    An hour's feature vector is its fraction of rows per mode. All hours are weighted equally.
    """
    mode = coalesce(col("mode_code").cast("string"), lit("missing")).alias("mode")
    hourly_counts = (
        weighings.filter(on_scales(scales))
        .groupBy("scale_no", hour_start(), mode)
        .count()
    )
    pivoted = (
        materialize(hourly_counts, "hourly-modes")
        .groupBy("scale_no", "hour_start")
        .pivot("mode")
        .sum("count")
    )
    mode_counts = [zeroifnull(name) for name in pivoted.columns[2:]]
    total = sum(mode_counts, lit(0).cast("bigint"))
    shares = array(*[count / total for count in mode_counts]).cast("array<double>")
    base_cols = ["scale_no", "hour_start", "weighing_count"]
    points = materialize(
        pivoted.withColumn("weighing_count", total).select(
            *base_cols, shares.alias("shares")
        ),
        "mode-mixes",
    ).withColumn("features", array_to_vector("shares"))
    if not mode_counts:
        return points.select(*base_cols).withColumns(
            {"cluster_no": lit(0), "centre_distance": lit(0.0)}
        )

    kmeans = KMeans(
        k=num_clusters, initSteps=5, maxIter=300, tol=0.0, predictionCol="cluster_no"
    )
    model = min(
        (kmeans.setSeed(seed).fit(points) for seed in range(NUM_INITIALISATIONS)),
        key=_model_sort_key,
    )
    centroids = array(*[lit(centroid.tolist()) for centroid in model.clusterCenters()])
    squared_diffs = zip_with(
        "shares", centroids[col("cluster_no")], lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(points).select(
        *base_cols, "cluster_no", distance.alias("centre_distance")
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest sum of squared distances."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
