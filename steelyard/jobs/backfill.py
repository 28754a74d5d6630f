"""Backfill multiple dates of the daily tables in one pass. A `period` must cover whole days."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from steelyard.functions.clock import (
    DAY,
    Period,
    day_before,
    timestamp_literal,
    report_date,
)
from steelyard.jobs.partners import agreement_of
from steelyard.operators.agreement import daily_agreement
from steelyard.operators.codes import daily_code_missing
from steelyard.operators.estimates import daily_element_sketches
from steelyard.operators.modes import daily_mode_share
from steelyard.sinks import Target
from steelyard.sinks.folder import FolderTarget
from steelyard.sinks.tables import AGREEMENT, CODE_MISSING, MODE_SHARE
from steelyard.sources import Source
from steelyard.sources.schemas import CARCASSES, WEIGHINGS, Table

log = logging.getLogger(__name__)

ELEMENT_SKETCHES = Table(
    "element_sketches", {"scale_no": "int", "report_date": "date", "sketch": "binary"}
)

# Checkpoint table of the dates loaded by `catch_up`, with control totals for each date.
COMPLETED_DATES = Table(
    "done_dates",
    {
        "report_date": "date",
        "loaded_at": "timestamp_ntz",
        "mode_share_rows": "bigint",
        "total_weighings": "bigint",
        "total_hist": "bigint",
        "missing_hist": "bigint",
    },
)


def backfill_agreement(
    source: Source, target: Target, period: Period | None = None
) -> DataFrame:
    """Rebuild the twin-scale agreement for the full history or a given period."""
    weighings = source.read(WEIGHINGS, period)
    result = (
        agreement_of(source, target, period) if period else daily_agreement(weighings)
    )
    return _overwrite_dates(target, AGREEMENT, result, period or weighings)


def backfill_mode_share(
    source: Source, target: Target, period: Period | None = None
) -> DataFrame:
    """Rebuild the mode shares for the full history or a given period."""
    weighings = source.read(WEIGHINGS, period)
    return _overwrite_dates(
        target, MODE_SHARE, daily_mode_share(weighings), period or weighings
    )


def backfill_code_missing(
    source: Source, target: Target, period: Period | None = None
) -> DataFrame:
    """Rebuild missing-code metrics from the first to the last record, including empty dates."""
    carcasses = source.read(CARCASSES, period)
    calendar = (
        _build_calendar(target, _get_dates_within_history(source, CARCASSES, period))
        if period
        else None
    )
    result = daily_code_missing(carcasses, calendar)
    return _overwrite_dates(target, CODE_MISSING, result, period or carcasses)


def backfill_element_sketches(
    source: Source, target: FolderTarget, period: Period | None = None
) -> DataFrame:
    """Rebuild the daily sketches used to estimate distinct element counts over any dates."""
    weighings = source.read(WEIGHINGS, period)
    sketches = daily_element_sketches(weighings)
    return _overwrite_dates(target, ELEMENT_SKETCHES, sketches, period or weighings)


def catch_up(source: Source, target: Target, run_time: datetime) -> DataFrame:
    """Load mode shares and missing-code metrics for each pending date before `run_time`.

    A date is checkpointed only after its rows are written, overwriting any partial output from an
    interrupted run, so no date is skipped or duplicated. Return the checkpoint table.
    """
    checkpoint = target.table(COMPLETED_DATES)
    completed = {
        row.report_date for row in checkpoint.read().select("report_date").collect()
    }
    pending = _get_pending_dates(source, completed, day_before(run_time))
    log.info("%d dates are due at %s", len(pending), run_time)
    if not pending:
        return checkpoint.read()

    def read_pending_rows(table: Table) -> DataFrame:
        return source.read(table, Period.of_days(pending[0], pending[-1])).filter(
            report_date().isin(pending)
        )

    shares_table = target.table(MODE_SHARE)
    codes_table = target.table(CODE_MISSING)
    shares_table.replace(daily_mode_share(read_pending_rows(WEIGHINGS)), pending)
    codes_table.replace(
        daily_code_missing(
            read_pending_rows(CARCASSES), _build_calendar(target, pending)
        ),
        pending,
    )

    share_totals = (
        shares_table.read(pending)
        .groupBy("report_date")
        .agg(
            count("*").alias("mode_share_rows"),
            F.sum("total_day").alias("total_weighings"),
        )
    )
    totals = (
        codes_table.read(pending).join(share_totals, "report_date", "left").fillna(0)
    )
    checkpoint.replace(totals.withColumn("loaded_at", timestamp_literal(run_time)))
    return checkpoint.read()


def _get_pending_dates(source: Source, completed: set[date], last: date) -> list[date]:
    """Return dates not in `completed`, from the earliest in either history table through `last`."""
    # Only rows before the first completed date can move the start date, so read only those.
    prior_period = Period.of_days(date.min, min(completed) - DAY) if completed else None
    weighings = source.read(WEIGHINGS, prior_period)
    carcasses = source.read(CARCASSES, prior_period)
    dates = weighings.select(report_date()).union(carcasses.select(report_date()))
    first = dates.agg(F.min("report_date")).first()[0] or min(completed, default=None)
    return sorted(set(Period.of_days(first, last).dates()) - completed) if first else []


def _build_calendar(target: Target, dates: list[date]) -> DataFrame:
    date_col = explode(lit(dates).cast("array<date>"))
    return target.spark.range(0, 1, 1, 1).select(date_col.alias("report_date"))


def _get_date_range(df: DataFrame) -> list[date]:
    """Return all dates from the earliest to the latest report date in `df`, inclusive."""
    first, last = df.agg(F.min(report_date()), F.max(report_date())).first()
    return Period.of_days(first, last).dates() if first else []


def _get_dates_within_history(
    source: Source, table: Table, period: Period
) -> list[date]:
    """Clip the dates of `period` to the table's date range. One row beyond each bound is enough."""
    outer_periods = Period(datetime.min, period.start), Period(
        period.end, datetime.max - DAY
    )
    before, after = (
        source.read(table, outer_period).limit(1) for outer_period in outer_periods
    )
    history_dates = _get_date_range(
        source.read(table, period).union(before).union(after)
    )
    return sorted(set(history_dates).intersection(period.dates()))


def _overwrite_dates(
    target: Target, table: Table, result: DataFrame, scope: Period | DataFrame
) -> DataFrame:
    """Overwrite every partition in the date range of `scope`, including dates with no data."""
    target_table = target.table(table)
    if isinstance(scope, Period):
        target_table.replace(result, scope.dates())
    else:
        target_table.replace(
            result, [] if target_table.read().isEmpty() else _get_date_range(scope)
        )
    return target_table.read()
