"""Payment method analytics and allocation of payments to order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from retail_mart.analytics.orders import order_milestones
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide, money_sum_or_zero, rounded_ratio
from retail_mart.functions.timestamps import month_of
from retail_mart.operators.running import skew_safe_running_totals
from retail_mart.operators.skew import HotKeys, find_hot_keys
from retail_mart.schemas import FACT_KEY, MONEY_TOTAL


def method_mix(raw_payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Compute payment share and average installments by purchase month and individual method."""
    dated_orders = order_milestones(raw_orders).filter(all_not_null("purchased_at"))
    method_stats = (
        raw_payments.filter(all_not_null("order_id", "payment_type"))
        .groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("amount"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("plans"),
        )
        .join(dated_orders, "order_id")
        .groupBy(month_of("purchased_at").alias("month"), "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("total_orders"),
            money_sum_or_zero("amount").alias("amount"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
    )
    monthly_payment_count = F.sum("payments").over(Window.partitionBy("month"))
    return method_stats.withColumn(
        "payment_share", safe_divide("payments", monthly_payment_count)
    )


def allocate_payments(fact: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Allocate each order's payment to its lines pro rata by value, preserving the exact total.

    Each line gets the difference between two rounded running totals, so rounding errors cancel.
    If no line in an order has a positive value, the payment is split equally. Hot order IDs are
    detected from `fact` if `hot_keys` is not provided.
    """
    line_columns = [*FACT_KEY, "seller_id", "category_en"]
    paid_lines = fact.filter(all_not_null("total_payment")).select(
        *line_columns, "total_payment", greatest("total_value", lit(0)).alias("value")
    )
    lines_with_totals = skew_safe_running_totals(
        paid_lines,
        (hot_keys or find_hot_keys(order_id=fact)).is_hot("order_id"),
        ["order_id"],
        ["order_item_id"],
        running={"value_so_far": "value", "lines_so_far": lit(1)},
        overall={"order_value": "value", "order_lines": lit(1)},
    )

    def allocation_weight(value_column: str, line_count: Column) -> Column:
        weight = when(col("order_value") > 0, col(value_column)).otherwise(line_count)
        return weight.cast(MONEY_TOTAL)

    weighted_lines = lines_with_totals.withColumns(
        {
            "own": allocation_weight("value", lit(1)),
            "so_far": allocation_weight("value_so_far", col("lines_so_far")),
            "whole": allocation_weight("order_value", col("order_lines")),
        }
    )

    def prorate_payment(cumulative_weight: Column) -> Column:
        return rounded_ratio(col("total_payment") * cumulative_weight, "whole", 2)

    allocation = prorate_payment(col("so_far")) - prorate_payment(
        col("so_far") - col("own")
    )
    return weighted_lines.select(
        *line_columns, allocation.cast(MONEY_TOTAL).alias("allocated_payment")
    )
