"""Date and time arithmetic in the plant's local time.

Plant timestamps are timezone-naive. Spark's `date_trunc`, `timestampdiff` and `unix_micros` use
the session time zone and give wrong results around DST transitions, so these helpers use intervals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, trunc

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(ts: datetime) -> Column:
    """Return `ts` as a `timestamp_ntz` literal."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return `duration` as an interval literal."""
    return expr(f"interval {duration // MICROSECOND} microseconds")


def intervals_between(start: Column, end: Column, step: timedelta) -> Column:
    """Return the signed number of `step` intervals from `start` to `end`, truncated toward zero."""
    return call_function("div", end - start, interval(step))


def millis_between(start: Column, end: Column) -> Column:
    return intervals_between(start, end, MILLISECOND)


def time_bucket_index(ts: Column, duration: timedelta) -> Column:
    """Return the index of the time bucket containing `ts`. Buckets are numbered consecutively."""
    return intervals_between(timestamp_literal(datetime.min), ts, duration)


def slot_start(ts: Column, duration: timedelta) -> Column:
    """Floor `ts` to the start of its time bucket, such as the hour or half hour."""
    return timestamp_literal(datetime.min) + interval(duration) * time_bucket_index(
        ts, duration
    )


def report_date() -> Column:
    """Return the date of `dt_created`, the grouping key for all daily metrics."""
    return col("dt_created").cast("date").alias("report_date")


def hour_start() -> Column:
    """Truncate `dt_created` to the hour."""
    return slot_start(col("dt_created"), HOUR).alias("hour_start")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week").alias("week_start")


def day_before(run_time: datetime) -> date:
    """Return the date before `run_time`, which is the report date for daily jobs."""
    return run_time.date() - DAY


@dataclass(frozen=True)
class Period:
    """A half-open time range, `[start, end)`."""

    start: datetime
    end: datetime

    @classmethod
    def of_days(cls, first: date, last: date | None = None) -> Period:
        """Create a period covering one full day, or all days from `first` to `last` inclusive."""
        return cls(
            datetime.combine(first, time()),
            datetime.combine(last or first, time()) + DAY,
        )

    @classmethod
    def trailing(cls, ts: datetime, duration: timedelta) -> Period:
        """Create a lookback window of `duration` ending at `ts`, with both bounds inclusive."""
        return cls(ts - duration, ts + MICROSECOND)

    @property
    def first_date(self) -> date:
        return self.start.date()

    @property
    def end_date(self) -> date:
        """The exclusive end date: the first date entirely after the period."""
        return (self.end - MICROSECOND).date() + DAY

    def dates(self) -> list[date]:
        """Return the dates that overlap the period."""
        return [
            self.first_date + n * DAY
            for n in range((self.end_date - self.first_date).days)
        ]

    def holds(self, ts: Column) -> Column:
        """Build a range predicate on `ts`. Unlike a date difference, it supports pushdown."""
        return (ts >= timestamp_literal(self.start)) & (
            ts < timestamp_literal(self.end)
        )
