"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's values in one task. This module instead counts each
distinct value, then computes cumulative counts with an `Ordering`:

    ranked = rank_values(count_values(df, keys, "diff"), keys, "diff")
    ranked.groupBy(*keys).agg(quantile("diff", "0.95"), median("diff"))
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from steelyard.operators.ordering import Ordering, sum_fold
from steelyard.workspace import materialize


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize `occurrences` and `extra_aggs` per group and value. Values must be non-null."""
    counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("occurrences"), *extra_aggs
    )
    return materialize(counts, f"{value_col}-counts")


def rank_values(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's cumulative count within its group (`last_rank`) and the `group_size`."""
    occurrences = col("occurrences")
    running_counts = Ordering.fit(counts, keys, [value_col]).running(
        counts,
        before={"smaller": sum_fold(occurrences)},
        after={"greater": sum_fold(occurrences)},
    )
    last_rank = zeroifnull("smaller") + occurrences
    return running_counts.select(
        *counts.columns,
        last_rank.alias("last_rank"),
        (last_rank + zeroifnull("greater")).alias("group_size"),
    )


def quantile(value_col: str, probability: str) -> Column:
    """Return an aggregate for the value at 1-based rank `ceil(probability * group_size)`.

    `probability` is a decimal string to avoid floating-point error in the rank.
    """
    fraction = Fraction(probability)
    reaches_rank = (
        col("last_rank") * fraction.denominator
        >= col("group_size") * fraction.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values in even-sized groups."""
    upper = F.min(when(col("last_rank") * 2 > col("group_size"), col(value_col)))
    lower = quantile(value_col, "0.5")
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
