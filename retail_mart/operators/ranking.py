"""Top-N selection and deduplication by key.

Spark plans a filtered `row_number` as a group limit on both sides of the shuffle. Each map task
therefore shuffles at most N rows per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct

from retail_mart.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The result is deterministic only if `order` has no ties."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, ordered by `order_cols` with nulls last."""
    return first_per_key(df, keys, [asc_nulls_last(name) for name in order_cols])


def min_full_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row per key, ordered by all non-key columns with nulls last.

    Duplicates do not affect this aggregation, so Spark optimizes away a preceding `distinct`.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(*(field for name in value_cols for field in (isnull(name), name)))
    min_df = df.groupBy(*keys).agg(F.min(sort_key).alias("least"))
    return min_df.select(*keys, *(f"least.{name}" for name in value_cols))
