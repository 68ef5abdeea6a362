"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task's memory. To avoid that, the
caller counts rows per group and value, `with_positions` computes each value's position in its
group's sort order, and the aggregates below select the required positions:

    counts = sales.groupBy("state", "days").agg(F.count("*").alias("lines"))
    positions = with_positions(counts, ["state"], "days", "lines")
    positions.groupBy("state").agg(quantile("days", "0.9"))
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from retail_mart.functions.columns import ColumnOrName, as_column
from retail_mart.operators.running import running_totals

GROUP_SIZE = "_group_size"
_CUMULATIVE_ROWS = "_rows_through"


def with_positions(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add cumulative row counts and group sizes to a frequency table.

    Each row represents `weight_col` occurrences of `value_col`, which must not be null.
    """
    return running_totals(
        counts_df,
        keys,
        [value_col],
        {_CUMULATIVE_ROWS: weight_col},
        {GROUP_SIZE: weight_col},
    )


def value_at(value_col: ColumnOrName, position: Column) -> Column:
    """Aggregate: return the value at a 0-based sort position, which may reference `GROUP_SIZE`."""
    return F.min(when(col(_CUMULATIVE_ROWS) > position, as_column(value_col)))


def twice_median(value_col: ColumnOrName) -> Column:
    """Aggregate: return the sum of the two middle values, preserving exact numeric types."""
    median_position = _quantile_position("0.5")
    return value_at(value_col, floor(median_position)) + value_at(
        value_col, ceil(median_position)
    )


def quantile(value_col: ColumnOrName, level: str) -> Column:
    """Aggregate: return the linearly interpolated quantile at a level such as "0.9"."""
    position = _quantile_position(level)
    lower = value_at(value_col, floor(position))
    upper = value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position % 1).cast("double")


def _quantile_position(level: str) -> Column:
    return (col(GROUP_SIZE) - 1) * lit(Decimal(level))
