"""Order fulfillment analytics over all orders, including those excluded from the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.timestamps import hours_between, month_of
from retail_mart.operators.series import fill_gaps, cumulative_window
from retail_mart.plans.staging import ORDER_TIMESTAMP_COLUMNS

CANCELED_STATUSES = ["canceled", "unavailable"]


def order_milestones(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order with each milestone's earliest timestamp and `is_canceled`."""
    return (
        raw_orders.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *(
                F.min(column).alias(milestone)
                for column, milestone in ORDER_TIMESTAMP_COLUMNS.items()
            ),
            (count_if(col("order_status").isin(CANCELED_STATUSES)) > 0).alias(
                "is_canceled"
            ),
        )
    )


def funnel(raw_orders: DataFrame) -> DataFrame:
    """Compute the order count and average duration of each funnel stage by purchase month."""
    return (
        order_milestones(raw_orders)
        .filter(all_not_null("purchased_at"))
        .groupBy(month_of("purchased_at").alias("month"))
        .agg(
            count("*").alias("placed"),
            count("approved_at").alias("approved"),
            count("shipped_at").alias("shipped"),
            count("delivered_at").alias("delivered"),
            count_if("is_canceled").alias("canceled"),
            avg(hours_between("purchased_at", "approved_at")).alias("hours_to_approve"),
            avg(hours_between("approved_at", "shipped_at")).alias("hours_to_ship"),
            avg(hours_between("shipped_at", "delivered_at")).alias("hours_in_transit"),
        )
    )


def backlog(raw_orders: DataFrame) -> DataFrame:
    """Count open orders at the end of each day, and those past their estimated delivery date.

    Each order emits +1 on the day it enters a state and -1 on the day it exits. Counts are running
    sums of these deltas, so the cost is independent of how long orders stay open.
    """
    orders = order_milestones(raw_orders).filter(
        all_not_null("purchased_at") & ~col("is_canceled")
    )
    purchase_date, delivery_date, estimated_date = (
        col(f"{milestone}_at").cast("date")
        for milestone in ("purchased", "delivered", "estimated_delivery")
    )
    overdue_date = when(
        estimated_date.isNotNull(), greatest(purchase_date, estimated_date)
    )

    def make_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        delta_columns = lit(open_delta).alias("open"), lit(overdue_delta).alias(
            "overdue"
        )
        return struct(day.alias("day"), *delta_columns)

    def get_end_date(start_date: Column) -> Column:
        return when(
            start_date.isNotNull() & delivery_date.isNotNull(),
            greatest(start_date, delivery_date),
        )

    deltas = array(
        make_delta(purchase_date, 1, 0),
        make_delta(get_end_date(purchase_date), -1, 0),
        make_delta(overdue_date, 0, 1),
        make_delta(get_end_date(overdue_date), 0, -1),
    )
    last_purchase = F.max(when(col("has_purchase"), col("day"))).over(
        Window.partitionBy()
    )
    daily_deltas = (
        orders.select(inline(deltas))
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            F.sum("open").alias("open"),
            F.sum("overdue").alias("overdue"),
            (F.max("open") > 0).alias("has_purchase"),
        )
        .withColumn("last_purchase", last_purchase)
        .filter(col("day") <= col("last_purchase"))
    )
    return fill_gaps(daily_deltas, "day", "day").select(
        "day",
        F.sum("open").over(cumulative_window("day")).alias("open_orders"),
        F.sum("overdue").over(cumulative_window("day")).alias("overdue_orders"),
    )
