"""Metrics for missing and misread matrix codes. Records without an element ID are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    struct,
    when,
)

from steelyard.functions.clock import Period, millis_between, report_date
from steelyard.functions.codes import code_class, lacks_code
from steelyard.functions.ratios import percent_of_group, whole_percent
from steelyard.operators.joins import as_of_join, lookup_join
from steelyard.workspace import materialize

# Flag value the live system uses for carcasses without a code.
LIVE_MISSING_FLAG = 0

# Fields of the report line, in output order.
REPORT_FIELDS = (
    "missing_live",
    "total_hist",
    "missing_hist",
    "percent_missing",
    "report_date",
)


def filter_identified(carcasses: DataFrame) -> DataFrame:
    return carcasses.filter(col("element_id").isNotNull())


def code_missing_live(live_export: DataFrame, day: date) -> DataFrame:
    """Return the live system's count of carcasses without a code, or no rows if it has no count.

    If it reports several counts, the maximum is used.
    """
    return (
        live_export.filter(col("matrix_karkas") == LIVE_MISSING_FLAG)
        .agg(lit(day).alias("report_date"), F.max("aantal").alias("missing_live"))
        .filter(col("missing_live").isNotNull())
    )


def code_missing_by(carcasses: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute the record count, missing-code count and integer percentage missing per group."""
    total_count = count("element_id")
    missing_count = count(when(lacks_code(), col("element_id")))
    return carcasses.groupBy(*group_cols).agg(
        total_count.alias("total_hist"),
        missing_count.alias("missing_hist"),
        whole_percent(missing_count, total_count).alias("percent_missing"),
    )


def code_missing_history(carcasses: DataFrame, day: date) -> DataFrame:
    """Return missing-code metrics for `day`, with zero counts and a null percentage if empty."""
    records = carcasses.filter(Period.of_days(day).holds(col("dt_created")))
    return code_missing_by(records).select(lit(day).alias("report_date"), "*")


def code_report(live_export: DataFrame, carcasses: DataFrame, day: date) -> DataFrame:
    """Combine live and historical metrics into one row, or no rows if there is no live count."""
    metrics = code_missing_live(live_export, day).unionByName(
        code_missing_history(carcasses, day), allowMissingColumns=True
    )
    string_cols = [col(name).cast("string") for name in REPORT_FIELDS]
    report_line = array_join(array(*string_cols), " | ", null_replacement="null")
    return (
        metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])
        .filter(col("missing_live").isNotNull())
        .withColumns(
            {
                "report_line": report_line,
                "is_complete": forall(array(*string_cols), isnotnull),
            }
        )
    )


def daily_code_missing(
    carcasses: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute `code_missing_history` for each `report_date` in `calendar`, including empty dates.

    By default the calendar spans the earliest to the latest date in the records.
    """
    counts = code_missing_by(carcasses, report_date())
    if calendar is None:
        counts = materialize(counts, "daily-codes")
        dates = sequence(F.min("report_date"), F.max("report_date"))
        calendar = counts.agg(explode(dates).alias("report_date"))
    return calendar.join(counts, "report_date", "left").fillna(
        0, ["total_hist", "missing_hist"]
    )


def code_read_quality(carcasses: DataFrame) -> DataFrame:
    """Compute record count, daily percentage and maximum code length per date and `code_class`."""
    code = col("matrix_karkas")
    return (
        filter_identified(carcasses)
        .groupBy(report_date(), code_class(code).alias("code_class"))
        .agg(
            count("*").alias("record_count"), F.max(length(code)).alias("longest_code")
        )
        .withColumn("percentage", percent_of_group("record_count", "report_date"))
        .select(
            "report_date", "code_class", "record_count", "percentage", "longest_code"
        )
    )


def find_code_outages(carcasses: DataFrame, min_records: int = 5) -> DataFrame:
    """Find runs of consecutive records without a code, and the time the reader recovered.

    Records are grouped into outages by the timestamp of the next coded record. A record with the
    same timestamp as a coded one is excluded.
    """
    records = filter_identified(carcasses)
    uncoded = records.filter(lacks_code()).groupBy("dt_created", "element_id").count()
    coded = records.filter(~lacks_code()).select("dt_created")
    combined = materialize(uncoded, "uncoded").unionByName(
        coded, allowMissingColumns=True
    )
    return (
        as_of_join(combined, keys=[], is_event=isnull("count"), earlier=[], later=[])
        .filter(~col("earlier.dt_created").eqNullSafe(col("dt_created")))
        .groupBy(col("later.dt_created").alias("recovered_at"))
        .agg(
            F.min("dt_created").alias("started_at"),
            F.max("dt_created").alias("ended_at"),
            F.sum("count").alias("record_count"),
            count_distinct("element_id").alias("element_count"),
        )
        .filter(col("record_count") >= min_records)
        .select(
            "started_at", "ended_at", "record_count", "element_count", "recovered_at"
        )
    )


def find_code_recoveries(carcasses: DataFrame) -> DataFrame:
    """Return each element ever exported without a code, with its first subsequent code, if any."""
    records = filter_identified(carcasses)
    first_missing = (
        records.filter(lacks_code())
        .groupBy("element_id")
        .agg(F.min("dt_created").alias("missing_at"))
    )
    is_recovery = ~lacks_code() & (col("dt_created") > col("missing_at"))
    return (
        lookup_join(records, first_missing, ["element_id"])
        .groupBy("element_id", "missing_at")
        .agg(
            F.min(when(is_recovery, struct("dt_created", "matrix_karkas"))).alias(
                "recovery"
            )
        )
        .select(
            "element_id",
            "missing_at",
            col("recovery.dt_created").alias("recovered_at"),
            col("recovery.matrix_karkas").alias("recovered_code"),
            millis_between(col("missing_at"), col("recovery.dt_created")).alias(
                "delay_ms"
            ),
        )
    )
