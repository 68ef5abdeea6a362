"""Time series with one row per day or month.

Their size depends on the date range rather than sales volume, so a single-task sort is safe.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lead,
    posexplode,
    sequence,
    when,
)


def cumulative_window(period_col: str) -> WindowSpec:
    """Return a window over all rows of a series up to and including the current row."""
    return Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def fill_gaps(
    df: DataFrame, period_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add rows for missing dates in the series' range, with numeric columns 0 and others null."""
    interval = expr(f"interval 1 {unit}")
    next_period = lead(period_col).over(Window.orderBy(period_col))
    return (
        df.withColumn("_until", coalesce(date_sub(next_period, 1), period_col))
        .select(
            "*",
            posexplode(sequence(period_col, "_until", interval)).alias(
                "_steps", "_date"
            ),
        )
        .select(
            col("_date").alias(period_col),
            *(
                when(col("_steps") == 0, col(name)).alias(name)
                for name in df.columns
                if name != period_col
            ),
        )
        .fillna(0)
    )
