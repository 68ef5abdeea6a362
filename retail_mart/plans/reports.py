"""The six dashboard tables, each computed from the sales fact.

Except in the payment report, means and percentages are computed over order lines, so orders with
more lines carry more weight. They use integer arithmetic and are rounded once, half away from
zero, so the results are independent of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc_nulls_first,
    lit,
    nullif,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import (
    money_sum,
    percentage,
    rounded_mean,
    rounded_ratio,
)
from retail_mart.functions.timestamps import MICROS_PER_DAY, days_to_micros, month_of
from retail_mart.operators.quantiles import twice_median, with_positions
from retail_mart.plans import marks
from retail_mart.plans.star import UNREVIEWED_SCORE
from retail_mart.schemas import TIMESTAMP

# Maps each report to (sort column, ascending).
DISPLAY_ORDER = {
    "agg_monthly_revenue": ("month", True),
    "agg_category_performance": ("revenue", False),
    "agg_state_revenue": ("total_revenue", False),
    "agg_seller_performance": ("total_revenue", False),
    "agg_payment_analysis": ("total_orders", False),
    "agg_delivery_analysis": ("avg_delivery_days", True),
}


def sort_for_display(report_name: str, report_df: DataFrame) -> DataFrame:
    """Sort a report for display, treating nulls as largest. Stored tables are unordered."""
    sort_col, ascending = DISPLAY_ORDER[report_name]
    return report_df.orderBy(
        asc_nulls_last(sort_col) if ascending else desc_nulls_first(sort_col)
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_of("purchased_at").cast(TIMESTAMP).alias("month")).agg(
        _count_orders(fact, marks.FIRST_OF_ORDER),
        total_items(),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight_revenue"),
        money_sum("total_value").alias("gross_revenue"),
        _avg_review_score(),
        _avg_delivery_days(),
        _on_time_pct(),
    )


def category_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy(col("category_en").alias("category")).agg(
        _count_orders(fact, marks.FIRST_OF_CATEGORY),
        total_items(),
        money_sum("price").alias("revenue"),
        _avg_review_score(),
        _avg_delivery_days(),
    )


def state_revenue(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate sales by customer state, including states with no matching region.

    Customers are counted by account. Two distinct counts in one aggregation would expand every
    line into three rows. Each order has one customer, so pre-aggregating orders by customer
    yields both counts.
    """
    states_df = (
        fact.groupBy(col("customer_state").alias("state"), "customer_id")
        .agg(
            _count_orders(fact, marks.FIRST_OF_ORDER),
            F.sum("price").alias("price"),
            F.sum(days_to_micros("delivery_days")).alias("micros"),
            F.count("delivery_days").alias("spans"),
        )
        .groupBy("state")
        .agg(
            F.count("customer_id").alias("total_customers"),
            F.sum("total_orders").alias("total_orders"),
            money_sum("price").alias("total_revenue"),
            _rounded_mean_days(F.sum("micros"), F.sum("spans")).alias(
                "avg_delivery_days"
            ),
        )
    )
    return states_df.join(regions, "state", "left").select(
        "state", "region", *states_df.columns[1:]
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("seller_id", "seller_state").agg(
        _count_orders(fact, marks.FIRST_OF_SELLER),
        total_items(),
        money_sum("price").alias("total_revenue"),
        _avg_review_score(),
        _avg_delivery_days(),
        _on_time_pct(),
    )


def payment_analysis(fact: DataFrame) -> DataFrame:
    """Aggregate by payment method combination, counting each order once rather than per line."""
    paid_lines_df = fact.filter(all_not_null("payment_type"))
    payment_cols = ["order_id", "payment_type", "total_payment", "max_installments"]
    has_flags = marks.FIRST_OF_ORDER in fact.columns
    paid_orders_df = (
        paid_lines_df.filter(col(marks.FIRST_OF_ORDER))
        if has_flags
        else paid_lines_df.select(payment_cols).distinct()
    )
    methods_df = paid_orders_df.groupBy("payment_type").agg(
        F.count("*").alias("total_orders"),
        money_sum("total_payment").alias("total_payment_value"),
        rounded_mean("max_installments", 1).alias("avg_installments"),
    )
    # An unpartitioned window is safe here: there is only one row per payment method combination.
    total_order_count = F.sum("total_orders").over(Window.partitionBy())
    return methods_df.withColumn(
        "pct_orders", percentage("total_orders", total_order_count)
    )


def delivery_analysis(fact: DataFrame) -> DataFrame:
    """Aggregate delivery metrics by customer state, including an exact median.

    Each order has one state and one delivery time, so every metric can be derived from counts per
    state and delivery time, with a single scan of the fact.
    """
    counts_df = fact.groupBy(col("customer_state").alias("state"), "delivery_days").agg(
        _count_orders(fact, marks.FIRST_OF_ORDER),
        total_items(),
        count_if("is_on_time").alias("on_time_items"),
    )
    delivery_micros = days_to_micros("delivery_days")
    line_count = F.sum("total_items")
    return (
        with_positions(counts_df, ["state"], "delivery_days", "total_items")
        .groupBy("state")
        .agg(
            _rounded_mean_days(
                F.sum(delivery_micros * col("total_items")), line_count
            ).alias("avg_delivery_days"),
            _rounded_mean_days(F.min(delivery_micros), lit(1)).alias(
                "min_delivery_days"
            ),
            _rounded_mean_days(F.max(delivery_micros), lit(1)).alias(
                "max_delivery_days"
            ),
            _rounded_mean_days(twice_median(delivery_micros), lit(2)).alias(
                "median_delivery_days"
            ),
            percentage(F.sum("on_time_items"), line_count).alias("on_time_pct"),
            F.sum("total_orders").alias("total_orders"),
        )
    )


def total_orders() -> Column:
    return count_distinct("order_id").alias("total_orders")


def total_items() -> Column:
    return F.count("*").alias("total_items")


def _count_orders(fact: DataFrame, flag_col: str) -> Column:
    return (
        count_if(flag_col).alias("total_orders")
        if flag_col in fact.columns
        else total_orders()
    )


def _avg_review_score() -> Column:
    return rounded_mean(nullif("review_score", lit(UNREVIEWED_SCORE)), 2).alias(
        "avg_review_score"
    )


def _avg_delivery_days() -> Column:
    total_micros = F.sum(days_to_micros("delivery_days"))
    return _rounded_mean_days(total_micros, F.count("delivery_days")).alias(
        "avg_delivery_days"
    )


def _on_time_pct() -> Column:
    return percentage(count_if("is_on_time"), F.count("*")).alias("on_time_pct")


def _rounded_mean_days(total_micros: Column, count: Column) -> Column:
    """Return the mean duration `total_micros / count` in days, rounded to one decimal place."""
    return rounded_ratio(total_micros, count.cast("decimal(19,0)") * MICROS_PER_DAY, 1)
