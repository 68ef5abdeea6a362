"""Exact monetary totals, ratios and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_divide, when
from pyspark.sql.types import DecimalType

from retail_mart.functions.columns import ColumnOrName, as_column
from retail_mart.schemas import MONEY_TOTAL


def coalesce_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def money_sum(column: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(column).cast(MONEY_TOTAL)


def money_sum_or_zero(column: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return coalesce_zero(money_sum(column))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if `denominator` is 0.

    Both operands must be integers or decimals, and the denominator must be non-negative. Dividing
    and then rounding would cause double rounding, which can round up a value just below a midpoint.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale_factor = Decimal(10**scale)
    scaled_quotient = call_function(
        "div",
        F.abs(numerator) * lit(2 * scale_factor) + denominator,
        when(denominator != 0, denominator * lit(Decimal(2))),
    )
    signed_unit = when(numerator < 0, lit(-1 / scale_factor)).otherwise(
        lit(1 / scale_factor)
    )
    return (scaled_quotient * signed_unit).cast(DecimalType(20, scale))


def rounded_mean(column: ColumnOrName, scale: int) -> Column:
    """Return the mean of non-null integers or decimals, rounded exactly to `scale` places."""
    return rounded_ratio(F.sum(column), count(column), scale)


def percentage(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `value` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(as_column(value) * 100, total, 1)
