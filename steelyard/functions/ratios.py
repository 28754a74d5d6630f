"""Exact quotients and percentages. All return null when the denominator is zero."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when


def _scaled_quotient(numerator: Column, denominator: Column, factor: int) -> Column:
    """Return `factor * numerator / denominator`, truncated toward zero."""
    return call_function(
        "div",
        numerator.cast("decimal(38,2)") * factor,
        when(denominator != 0, denominator.cast("decimal(38,2)")),
    )


def _round_thousandths(thousandths: Column, precision: int) -> Column:
    # Truncating to three decimal places first never crosses a rounding boundary. Decimal division
    # rounds its own result, which can cause a double-rounding error.
    return (thousandths * lit(Decimal("0.001"))).cast(f"decimal({precision},2)")


def quotient(numerator: Column, denominator: Column, precision: int = 10) -> Column:
    """Return the quotient as `decimal(precision, 2)`, rounding half away from zero."""
    return _round_thousandths(_scaled_quotient(numerator, denominator, 1000), precision)


def percent(part: Column, whole: Column, precision: int = 10) -> Column:
    """Return the percentage as `decimal(precision, 2)`, rounding half away from zero."""
    return _round_thousandths(_scaled_quotient(part, whole, 100 * 1000), precision)


def whole_percent(part: Column, whole: Column) -> Column:
    """Return the percentage truncated to an integer, e.g. 66 for 2 out of 3."""
    return _scaled_quotient(part, whole, 100).cast("int")


def percent_of_group(count_col: str, *group_cols: str) -> Column:
    """Return an aggregated row's `count_col` as a percentage of its group total."""
    return percent(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*group_cols))
    )
