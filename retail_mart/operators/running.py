"""Running totals for arbitrarily large groups.

A window function processes a whole group in one task. To avoid that, rows are range-partitioned
into slices of roughly equal size, so a large group spans many slices. Each slice is summed
independently and then offset by the totals of the group's other slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, struct

from retail_mart.functions.columns import ColumnOrName
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize

SLICE_ID = "_slice"


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a `SLICE_ID` column that is non-decreasing in sort order within each group.

    Range boundaries are sampled and vary between runs, so the result is materialized to give all
    downstream consumers and retried tasks the same boundaries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(SLICE_ID, spark_partition_id()))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running and overall totals per group. If `keys` is empty, all rows form one group.

    `running` and `overall` map output column names to the values to sum: `running` up to and
    including the current row, `overall` over the whole group. The summed values must not be null.
    Ties in `order` are broken arbitrarily.
    """
    overall = overall or {}
    sum_exprs = {name: F.sum(value) for name, value in {**running, **overall}.items()}
    sliced_df = with_range_slices(df, keys, order)

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(SLICE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {name: F.sum(name).over(preceding_window) for name in running}
    offset_exprs |= {
        name: F.sum(name).over(group_window) - col(name) for name in overall
    }
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_ID)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        .select(
            *keys,
            SLICE_ID,
            count("*").over(group_window).alias("_slices"),
            struct(
                *(offset.alias(name) for name, offset in offset_exprs.items())
            ).alias("_carry"),
        )
        .filter(col("_slices") > 1)
    )

    slice_window = Window.partitionBy(*keys, SLICE_ID)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {
        name: expr.over(running_window if name in running else slice_window)
        + coalesce_zero(f"_carry.{name}")
        for name, expr in sum_exprs.items()
    }
    # Only the first and last group in a slice can span other slices, so `offsets_df` has at most
    # two rows per shuffle partition and is safe to broadcast.
    joined_df = skew_safe_join(
        sliced_df, broadcast(offsets_df), [*keys, SLICE_ID], "left", nulls_match=True
    )
    return joined_df.withColumns(total_exprs).drop(SLICE_ID, "_slices", "_carry")


def skew_safe_running_totals(
    df: DataFrame,
    is_hot: Column | None,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add totals like `running_totals`, but range-partition only the groups matching `is_hot`.

    Other groups use a regular window, which needs no shuffle if already partitioned by `keys`.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {
        name: F.sum(value).over(running_window) for name, value in running.items()
    }
    total_exprs |= {
        name: F.sum(value).over(group_window) for name, value in (overall or {}).items()
    }
    if is_hot is None:
        return df.withColumns(total_exprs)
    hot_df = running_totals(df.filter(is_hot), keys, order, running, overall)
    return df.filter(~is_hot).withColumns(total_exprs).unionByName(hot_df)
