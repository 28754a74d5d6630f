"""Data quality checks on individual sources and reconciliation between them."""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from steelyard.functions.clock import (
    interval,
    millis_between,
    report_date,
    time_bucket_index,
)
from steelyard.functions.codes import lacks_code
from steelyard.functions.ratios import percent
from steelyard.functions.readings import on_twin_scales
from steelyard.operators.joins import lookup_join
from steelyard.operators.ordering import Ordering, max_fold
from steelyard.operators.skew import num_grouping_partitions, estimate_row_count
from steelyard.plant import TARE_LOOKBACK, TWIN_SCALES, TwinScales

# Fault types for a tare board row, in descending order of severity.
BOARD_FAULTS = ("no_source", "scale_differs", "time_differs", "tarra_differs")


def profile_completeness(df: DataFrame, source_name: str) -> DataFrame:
    """Compute row, null and exact distinct counts per date and column of a history table.

    Values are pre-aggregated per batch, so memory use stays low and a frequent value is shuffled
    only once per batch. The number of shuffle partitions scales with the size of the table.
    """
    source_cols = [name for name in df.columns if name != "dt_created"]
    value_cols = [f"value_{index}" for index in range(len(source_cols))]
    projected = df.select(report_date(), *source_cols).toDF("report_date", *value_cols)
    counts_schema = (
        f"column_no bigint, times bigint, {projected.schema.toNullable().toDDL()}"
    )
    group_cols = ["column_no", *projected.columns]
    is_null = reduce(and_, map(isnull, value_cols))
    column_name = lit([name.lower() for name in source_cols])[
        col("column_no").cast("int")
    ]
    return (
        projected.mapInArrow(_count_batch_values, counts_schema)
        .repartition(
            num_grouping_partitions(estimate_row_count(df) or df.count()), *group_cols
        )
        .groupBy(*group_cols)
        .agg(F.sum("times").alias("times"))
        .groupBy("report_date", column_name.alias("column_name"))
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(when(is_null, col("times")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
        .select(lit(source_name).alias("source_name"), "*")
        .withColumn("percent_null", percent(col("null_count"), col("row_count")))
    )


def _count_batch_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's value counts per date and column, with the other columns set to null."""
    for batch in batches:
        date_col, *value_cols = batch.column_names
        for index, value_col in enumerate(value_cols):
            grouped = pa.table(batch).group_by([date_col, value_col], use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            columns = {
                "column_no": pa.repeat(index, len(counts)),
                "times": counts["count_all"],
            }
            columns |= {
                field.name: pa.nulls(len(counts), field.type) for field in batch.schema
            }
            yield from pa.table(
                columns | {date_col: counts[date_col], value_col: counts[value_col]}
            ).to_batches()


def find_late_arrivals(
    weighings: DataFrame, poll_lookback: timedelta = TARE_LOOKBACK
) -> DataFrame:
    """Count late weighings that missed the tare poll or the midnight cutoff, per date and scale.

    IDs increase in arrival order. A weighing's lateness is its lag behind the *high watermark*,
    the maximum event time among the weighings received so far.
    """
    events = weighings.select("weighing_id", "scale_no", "dt_created")
    event_time = col("dt_created")
    watermark = greatest("dt_created", "latest_so_far")
    return (
        Ordering.fit(
            events, keys=[], by=["weighing_id"], size=estimate_row_count(events)
        )
        .running(events, before={"latest_so_far": max_fold(event_time)})
        .groupBy(report_date(), "scale_no")
        .agg(
            count("*").alias("weighing_count"),
            count_if(watermark - event_time > interval(poll_lookback)).alias(
                "missed_poll"
            ),
            count_if(watermark.cast("date") > event_time.cast("date")).alias(
                "missed_day"
            ),
            F.max(millis_between(event_time, watermark)).alias("max_late_ms"),
        )
    )


def find_tare_board_faults(board: DataFrame, weighings: DataFrame) -> DataFrame:
    """Return tare board weighings that differ from the history or are missing from it."""
    source_rows = (
        weighings.select(*board.columns)
        .dropDuplicates(["weighing_id"])
        .join(board.select("weighing_id").distinct(), "weighing_id", "semi")
        .select(
            "weighing_id", struct("scale_no", "tarra", "dt_created").alias("source")
        )
    )
    second = timedelta(seconds=1)
    fault_conditions = (
        col("source").isNull(),
        col("scale_no") != col("source.scale_no"),
        time_bucket_index(col("dt_created"), second)
        != time_bucket_index(col("source.dt_created"), second),
        ~col("tarra").eqNullSafe(col("source.tarra")),
    )
    fault_index = coalesce(
        *[when(condition, index) for index, condition in enumerate(fault_conditions)]
    )
    return (
        lookup_join(board, source_rows, ["weighing_id"], "left")
        .groupBy("weighing_id")
        .agg(
            get(lit(list(BOARD_FAULTS)), F.min(fault_index)).alias("finding"),
            count("*").alias("board_rows"),
            count(fault_index).alias("faulty_rows"),
        )
        .filter(col("faulty_rows") > 0)
    )


def reconcile_weighed_and_exported(
    weighings: DataFrame, carcasses: DataFrame, twins: TwinScales = TWIN_SCALES
) -> DataFrame:
    """Find elements weighed on the twin scales but not exported, or vice versa, or never coded."""
    weighed = weighings.filter(on_twin_scales(twins)).select("element_id", "dt_created")
    exported = carcasses.select(
        "element_id", "dt_created", lacks_code().alias("lacks_code")
    )
    finding = (
        when(col("export_rows") == 0, "not_exported")
        .when(col("weighing_rows") == 0, "not_weighed")
        .when(col("never_coded"), "never_coded")
    )
    return (
        weighed.unionByName(exported, allowMissingColumns=True)
        .filter(col("element_id").isNotNull())
        .groupBy("element_id")
        .agg(
            (count("*") - count("lacks_code")).alias("weighing_rows"),
            count("lacks_code").alias("export_rows"),
            bool_and("lacks_code").alias("never_coded"),
            F.min("dt_created").alias("first_seen"),
        )
        .withColumn("finding", finding)
        .select("element_id", "finding", "weighing_rows", "export_rows", "first_seen")
        .filter(col("finding").isNotNull())
    )
