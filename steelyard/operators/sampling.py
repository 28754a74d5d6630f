"""Sampling of tare readings for the dashboard and for audits."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from steelyard.functions.clock import (
    MICROSECOND,
    Period,
    interval,
    report_date,
    time_bucket_index,
    slot_start,
)
from steelyard.functions.readings import is_regular, on_scales
from steelyard.plant import REPORTED_SCALES, TARE_LOOKBACK, TARE_SAMPLE_SIZE

READING_COLUMNS = ("weighing_id", "scale_no", "tarra", "dt_created")


def tare_candidates(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Return the readings eligible for sampling: regular weighings, including null tares."""
    return weighings.filter(is_regular() & on_scales(scales)).select(*READING_COLUMNS)


def tare_sample(
    weighings: DataFrame,
    run_time: datetime,
    lookback: timedelta = TARE_LOOKBACK,
    size: int = TARE_SAMPLE_SIZE,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Return one poll's `balanced_sample` from the `lookback` window ending at `run_time`."""
    recent = weighings.filter(
        Period.trailing(run_time, lookback).holds(col("dt_created"))
    )
    return balanced_sample(tare_candidates(recent, scales).distinct(), [], size)


def first_n_per_scale(
    candidates: DataFrame, keys: Sequence[str | Column], size: int = TARE_SAMPLE_SIZE
) -> DataFrame:
    """Keep the `size` distinct readings with the lowest ids per `keys` group and scale.

    Spark applies the limit before the shuffle. Each input partition is ranked separately so that
    a reading's duplicates are not all shuffled to one task, which can leave a few extra rows.
    """
    window = Window.partitionBy("task", *keys, "scale_no").orderBy("weighing_id")
    ranked = candidates.withColumn("task", spark_partition_id())
    ranked = ranked.withColumn("turn", dense_rank().over(window))
    return ranked.filter(col("turn") <= size).drop("task", "turn").distinct()


def balanced_sample(
    candidates: DataFrame, keys: Sequence[str], size: int = TARE_SAMPLE_SIZE
) -> DataFrame:
    """Sample round-robin across scales within each `keys` group, lowest weighing id first.

    Returns the first `size` readings, numbered by `sample_position`.
    `candidates` must already be deduplicated.
    """
    rank = row_number().over(
        Window.partitionBy(*keys, "scale_no").orderBy("weighing_id")
    )
    interleaved = sort_array(collect_list(struct("turn", "scale_no", "reading")))
    return (
        candidates.withColumns({"turn": rank, "reading": struct(*READING_COLUMNS)})
        # A scale contributes at most `size` rows. Spark applies this limit before the shuffle.
        .filter(col("turn") <= size)
        .groupBy(*keys)
        .agg(
            posexplode(F.slice(interleaved["reading"], 1, size)).alias(
                "index", "reading"
            )
        )
        .select(*keys, (col("index") + 1).alias("sample_position"), "reading.*")
    )


def replay_polls(
    weighings: DataFrame,
    every: timedelta = timedelta(minutes=15),
    lookback: timedelta = TARE_LOOKBACK,
    size: int = TARE_SAMPLE_SIZE,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Replay `tare_sample` over the full history at clock-aligned intervals of `every`.

    Lookback windows overlap; `appended` flags the earliest poll that samples each reading.
    """
    timestamp = col("dt_created")
    poll_times = [
        slot_start(timestamp, every) + interval(n * every)
        for n in range(lookback // every + 2)
    ]
    # Readings that share both bucket indexes are eligible for the same polls.
    poll_buckets = [
        time_bucket_index(timestamp + interval(offset), every)
        for offset in (-MICROSECOND, lookback)
    ]
    candidates = (
        first_n_per_scale(tare_candidates(weighings, scales), poll_buckets, size)
        .withColumn("poll_time", explode(array(*poll_times)))
        .filter(col("poll_time").between(timestamp, timestamp + interval(lookback)))
    )
    first_poll = F.min("poll_time").over(Window.partitionBy("weighing_id"))
    return balanced_sample(candidates, ["poll_time"], size).withColumn(
        "appended", col("poll_time") == first_poll
    )


def audit_sample(
    weighings: DataFrame,
    size: int = TARE_SAMPLE_SIZE,
    seed: int = 0,
    scales: Sequence[int] = REPORTED_SCALES,
) -> DataFrame:
    """Draw a uniform random sample of `size` readings per scale and date.

    Selects the lowest hashes of `seed` and weighing id, so the sample is independent of row order
    and deterministic across task retries.
    """
    group_cols = ["scale_no", "report_date"]
    candidates = (
        tare_candidates(weighings, scales)
        .select("weighing_id", "scale_no", report_date(), "tarra")
        .distinct()
    )
    window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), "weighing_id"), "weighing_id"
    )
    sampled = candidates.withColumn("lot", row_number().over(window)).filter(
        col("lot") <= size
    )
    candidate_counts = candidates.groupBy(*group_cols).agg(
        count("*").alias("candidate_count")
    )
    return sampled.join(candidate_counts, group_cols).select(
        *candidates.columns, "candidate_count"
    )
