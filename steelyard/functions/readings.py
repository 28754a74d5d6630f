"""Predicates and column expressions for the weighings table."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from steelyard.plant import NO_TAG, REGULAR_MODE, TwinScales


def is_regular() -> Column:
    """Check whether the weighing was made in regular mode. False if the mode is null."""
    return col("mode_code").eqNullSafe(REGULAR_MODE)


def has_regular_weight() -> Column:
    """Check for a regular-mode weighing with a non-null element id and net weight."""
    return (
        is_regular() & col("element_id").isNotNull() & col("netto_weight").isNotNull()
    )


def is_tagged() -> Column:
    """Check that the element id identifies a real item and is not the `NO_TAG` sentinel."""
    return col("element_id") != NO_TAG


def on_scale(scale: int) -> Column:
    return col("scale_no") == scale


def on_scales(scales: Iterable[int]) -> Column:
    return col("scale_no").isin(list(scales))


def on_twin_scales(twin_scales: TwinScales) -> Column:
    return on_scales((twin_scales.first, twin_scales.second))


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def max_weight_on_scale(scale: int) -> Column:
    """Aggregate to an item's weight on `scale`, defined as its maximum regular-mode reading."""
    return F.max(when(on_scale(scale) & is_regular(), col("netto_weight")))


def within_tolerance(difference: Column, twin_scales: TwinScales) -> Column:
    """Check whether the absolute weight difference is within the twin-scale tolerance."""
    return F.abs(difference) <= lit(twin_scales.tolerance)


def time_ordered_struct(*cols: str | Column) -> Column:
    """Build a struct of timestamp, weighing id and `cols`, so `max` selects the latest weighing."""
    return struct("dt_created", "weighing_id", *cols)
