"""Approximate aggregates that use fixed-size sketches to avoid shuffling every element."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
)

from steelyard.functions.clock import report_date
from steelyard.functions.readings import is_finite, is_regular
from steelyard.operators.comparison import explode_scale_pairs
from steelyard.workspace import materialize

# Distinct-count sketches hold 2**14 entries, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# Parallelism of the first stage of merging a scale's sketches.
MERGE_BUCKETS = 512

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_element_sketches(weighings: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of element ids per scale and date."""
    return (
        _with_merge_bucket(weighings)
        .groupBy("scale_no", report_date(), "lane")
        .agg(hll_sketch_agg("element_id", SKETCH_BITS).alias("sketch"))
        .groupBy("scale_no", "report_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_elements(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct element counts per scale from daily sketches."""
    window = (
        Window.partitionBy("scale_no")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    week_sketch = aggregate(
        "week", col("sketch"), lambda left, right: hll_union(left, right)
    )
    return sketches.withColumn("week", collect_list("sketch").over(window)).select(
        "scale_no",
        "report_date",
        hll_sketch_estimate("sketch").alias("day_elements"),
        hll_sketch_estimate(week_sketch).alias("week_elements"),
    )


def reading_quantiles(weighings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of regular net weights and tares per scale and date."""
    measures = [
        struct(lit(name).alias("measure_name"), col(name).cast("double").alias("value"))
        for name in ("netto_weight", "tarra")
    ]
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        weighings.filter(is_regular())
        .select("scale_no", report_date(), inline(array(*measures)))
        .filter(is_finite(col("value")))
        .groupBy("scale_no", "report_date", "measure_name")
        .agg(
            count("*").alias("value_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_elements(weighings: DataFrame, support: float = 0.01) -> DataFrame:
    """Find elements whose share of a scale's rows exceeds `support`, using a frequent-items sketch.

    There are no false negatives, and elements below half of `support` are never returned.
    """
    threshold = 0.75 * support
    # The sketch error is at most 3.5 / max_tracked of the rows, under a tenth of `support` here.
    top_k = int(2 / support)
    max_tracked = int(40 / support)
    return (
        _with_merge_bucket(weighings)
        .groupBy("scale_no", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(element_id, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("scale_no")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("scale_rows"),
        )
        .withColumn("frequent", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select("scale_no", inline("frequent"), "scale_rows")
        .withColumnsRenamed({"item": "element_id", "count": "estimated_rows"})
        .filter(col("estimated_rows") > threshold * col("scale_rows"))
    )


def estimate_scale_overlap(weighings: DataFrame) -> DataFrame:
    """Estimate element union and intersection sizes for each scale pair using theta sketches."""
    sketches = materialize(
        _with_merge_bucket(weighings)
        .groupBy("scale_no", "lane")
        .agg(theta_sketch_agg("element_id", SKETCH_BITS).alias("sketch"))
        .groupBy("scale_no")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch")),
        "scale-sketches",
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        explode_scale_pairs(
            sketches.agg(sort_array(collect_list("scale_no")).alias("scales"))
        )
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .select(
            col("a").alias("scale_a"),
            col("b").alias("scale_b"),
            union_size.alias("on_either"),
            least(intersection_size, union_size).alias("on_both"),
        )
    )


def _with_merge_bucket(weighings: DataFrame) -> DataFrame:
    """Drop rows with a null element id and add a merge bucket (`lane`) based on the partition id.

    Every input partition yields a sketch per scale. Merging them by bucket first keeps one task
    from having to read them all.
    """
    bucket = pmod(spark_partition_id(), MERGE_BUCKETS)
    return weighings.filter(col("element_id").isNotNull()).withColumn("lane", bucket)
