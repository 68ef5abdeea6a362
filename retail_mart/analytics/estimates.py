"""Approximate metrics using mergeable sketches, which keep memory use and shuffle size bounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.series import fill_gaps, cumulative_window
from retail_mart.plans.reports import total_items

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_BITS = 14

# The percentile rank error is at most 1/2000 of the row count.
PERCENTILE_ACCURACY = 2000

# Frequent-item counters. The count error is at most 3.5/8192 (0.043%) of the total row count.
TRACKED_ITEMS = 6000

# Frequent-item sketches are large, so pre-aggregate into this many groups before the final merge.
MERGE_GROUPS = 256


def state_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct customers, orders and products per state, merging sketches for totals."""
    id_columns = {
        "approx_customers": "customer_id",
        "approx_orders": "order_id",
        "approx_products": "product_id",
    }
    sketch_aggs = (
        _hll_sketch(column).alias(name) for name, column in id_columns.items()
    )
    state_sketches = fact.groupBy(col("customer_state").alias("state")).agg(
        total_items(), *sketch_aggs
    )
    return (
        state_sketches.rollup("state")
        .agg(
            (grouping("state") == 1).alias("is_total"),
            F.sum("total_items").alias("total_items"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .select("is_total", "state", "total_items", *id_columns)
    )


def delivery_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time per state."""
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "delivery_days", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return fact.groupBy(col("customer_state").alias("state")).agg(
        total_items(),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )


def daily_buyer_sketches(fact: DataFrame, account_buyers: DataFrame) -> DataFrame:
    """Build a daily HLL sketch of `buyers`, mergeable over any date range with `hll_union_agg`."""
    return (
        fact.groupBy("customer_id", "time_id")
        .agg(total_items())
        .join(account_buyers, "customer_id")
        .groupBy("time_id")
        .agg(
            F.sum("total_items").alias("total_items"),
            _hll_sketch("buyer_id").alias("buyers"),
        )
    )


def rolling_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyers."""
    last_30_days = Window.orderBy("time_id").rowsBetween(-29, Window.currentRow)

    def estimate_distinct(sketch: Column) -> Column:
        return coalesce_zero(hll_sketch_estimate(sketch))

    return fill_gaps(daily_sketches, "time_id", "day").select(
        "time_id",
        "total_items",
        estimate_distinct(col("buyers")).alias("buyers_1d"),
        estimate_distinct(hll_union_agg("buyers").over(last_30_days)).alias(
            "buyers_30d"
        ),
        estimate_distinct(
            hll_union_agg("buyers").over(cumulative_window("time_id"))
        ).alias("buyers_to_date"),
    )


def heavy_hitters(raw_items: DataFrame) -> DataFrame:
    """Find all products and sellers with at least 0.2% of order lines, and none below 0.1%.

    Estimates are filtered at 0.15%, so the margin to either bound exceeds the maximum count error.
    """
    members = (
        raw_items.select(
            col("product_id").alias("product"), col("seller_id").alias("seller")
        )
        .unpivot([], ["product", "seller"], "kind", "member_id")
        .filter(all_not_null("member_id"))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
    )
    max_items_tracked = lit(TRACKED_ITEMS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "member_id", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    # At most 1000 members can each account for 0.1% of the lines.
    top_k = call_function("approx_top_k_estimate", "sketch", lit(1000))
    return (
        members.groupBy("kind", "merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("lines"))
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select("kind", inline(top_k).alias("member_id", "approx_lines"), "total_lines")
        .filter(col("approx_lines") >= 0.0015 * col("total_lines"))
    )


def _hll_sketch(id_column: str) -> Column:
    """Aggregate IDs into an HLL sketch. The prefix ensures empty strings are counted too."""
    return hll_sketch_agg(concat(lit("#"), id_column), HLL_BITS)
