"""Tests that compare column expressions against exact Python arithmetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, lit

from steelyard.functions import clock
from steelyard.functions.ratios import percent, quotient, whole_percent
from tests.comparing import collect_sorted_rows
from tests.tables import at


def evaluate(spark, *columns) -> tuple:
    return collect_sorted_rows(
        spark.range(1).select(*[c.alias(f"c{n}") for n, c in enumerate(columns)])
    )[0]


def test_ratios_round_half_away_from_zero(spark):
    rng = random.Random(1)
    just_below_midpoint = (201 * 10**14 - 1, 2 * 10**18)
    cases = [
        (201, 20000),
        (-201, 20000),
        (1, -200),
        (2, 3),
        (0, 5),
        just_below_midpoint,
    ]
    cases += [
        (rng.randint(-999, 999), rng.choice([8, 200, 800, 7, 1600])) for _ in range(200)
    ]
    part, whole = col("part"), col("whole")
    ratios = spark.createDataFrame(cases, "part bigint, whole bigint").select(
        part,
        whole,
        quotient(part, whole),
        percent(part, whole),
        whole_percent(part, whole),
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for numerator, denominator, *results in ratios.collect():
            exact_ratio = Decimal(numerator) / denominator
            assert results == [
                round(exact_ratio, 2),
                round(100 * exact_ratio, 2),
                int(100 * exact_ratio),
            ]


def test_ratios_are_null_for_zero_denominator(spark):
    ratios = [ratio(lit(1), lit(0)) for ratio in (quotient, percent, whole_percent)]
    assert evaluate(spark, *ratios) == (None, None, None)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    # On this date, 02:45 falls in the session time zone's DST gap.
    in_gap = clock.timestamp_literal(at("03-28 02:45:00.001999"))
    before_gap = clock.timestamp_literal(at("03-28 01:45"))
    assert evaluate(
        spark,
        clock.slot_start(in_gap, clock.HALF_HOUR),
        clock.millis_between(before_gap, in_gap),
        clock.millis_between(in_gap, before_gap),
    ) == (at("03-28 02:30"), 3_600_001, -3_600_001)


def test_slot_start_rounds_down_pre_epoch_timestamps(spark):
    timestamp = clock.timestamp_literal(datetime(1900, 1, 1, 0, 59, 59, 999_999))
    assert evaluate(spark, clock.slot_start(timestamp, clock.HOUR)) == (
        datetime(1900, 1, 1),
    )


def test_period_lists_covered_dates():
    start_date = at("04-14").date()
    end_date = at("04-15").date()
    assert clock.Period.of_days(start_date).dates() == [start_date]
    assert clock.Period.of_days(end_date, start_date).dates() == []
    assert clock.Period.trailing(at("04-15 00:00"), clock.HALF_HOUR).dates() == [
        start_date,
        end_date,
    ]
