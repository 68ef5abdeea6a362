"""Seller revenue rankings and shipping performance metrics."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from retail_mart.analytics.orders import order_milestones
from retail_mart.analytics.revenue import revenue
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide
from retail_mart.functions.timestamps import duration, hours_between, month_of
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.ranking import top_per_key
from retail_mart.operators.running import running_totals
from retail_mart.plans.reports import total_orders
from retail_mart.schemas import MONEY_TOTAL


def rank_top_sellers_by_month(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` sellers by revenue, with their rank in the previous month.

    To avoid sorting an entire month, the previous rank is computed as one plus the number of
    sellers who ranked higher in that month.
    """
    keys = ["month", "seller_id"]
    on_time_share = safe_divide(count_if("is_on_time"), count("*")).alias(
        "on_time_share"
    )
    grouped = fact.withColumn("month", month_of("purchased_at")).groupBy(*keys)
    seller_metrics = materialize(grouped.agg(revenue(), total_orders(), on_time_share))
    sort_order = [desc("revenue"), "seller_id"]
    top_sellers = top_per_key(
        seller_metrics, ["month"], sort_order, top_n, "revenue_rank"
    )

    previous_month_keys = top_sellers.select(
        add_months("month", -1).alias("month"), "seller_id"
    )
    # Both broadcast DataFrames have at most `top_n` rows per calendar month.
    previous_revenue = seller_metrics.join(
        broadcast(previous_month_keys), keys, "semi"
    ).select(
        "month",
        col("seller_id").alias("leader"),
        col("revenue").alias("leader_revenue"),
    )
    ranks_at_or_above = (col("revenue") > col("leader_revenue")) | (
        (col("revenue") == col("leader_revenue")) & (col("seller_id") <= col("leader"))
    )
    previous_ranks = (
        seller_metrics.join(broadcast(previous_revenue), "month")
        .filter(ranks_at_or_above)
        .groupBy(
            add_months("month", 1).alias("month"), col("leader").alias("seller_id")
        )
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_sellers.join(previous_ranks, keys, "left").select(
        *keys,
        "revenue_rank",
        "revenue",
        "total_orders",
        "on_time_share",
        "previous_rank",
    )


def revenue_concentration(
    fact: DataFrame, core_share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Rank sellers by revenue and flag the top sellers needed to reach `core_share` of the total."""
    ranked = running_totals(
        fact.groupBy("seller_id").agg(revenue()),
        keys=[],
        order=[desc("revenue"), "seller_id"],
        running={"revenue_rank": lit(1), "cumulative": "revenue"},
        overall={"total": "revenue"},
    )
    preceding_revenue = col("cumulative") - col("revenue")
    return ranked.select(
        "seller_id",
        "revenue",
        "revenue_rank",
        col("cumulative").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        safe_divide("cumulative", "total").alias("cumulative_share"),
        (preceding_revenue < col("total") * lit(core_share)).alias("is_core"),
    )


def dispatch_compliance(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Summarize missed shipping deadlines per seller: count, average delay and late deliveries."""
    shipments = (
        raw_items.filter(all_not_null("seller_id", "order_id", "shipping_limit_date"))
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    shipped_orders = order_milestones(raw_orders).filter(all_not_null("shipped_at"))
    shipped_late = col("shipped_at") > col("deadline")
    return (
        skew_safe_join(shipments, shipped_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(shipped_late).alias("missed"),
            avg(when(shipped_late, hours_between("deadline", "shipped_at"))).alias(
                "avg_hours_over"
            ),
            count_if(shipped_late & _arrived_late()).alias("missed_and_late"),
        )
    )


def rolling_delivery_history(
    raw_items: DataFrame, raw_orders: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Count the seller's other deliveries, total and late, in the `lookback_days` before each sale.

    Joining sales to deliveries would be quadratic for high-volume sellers. Instead, build one event
    timeline per seller and take the difference of the running counts at each sale's window bounds.
    """
    sales = skew_safe_join(
        raw_items.filter(all_not_null("seller_id"))
        .select("seller_id", "order_id")
        .distinct(),
        order_milestones(raw_orders).filter(all_not_null("purchased_at")),
        "order_id",
    )
    purchased_at = col("purchased_at")
    delivered_at = col("delivered_at")
    window_start = purchased_at - duration(days=lookback_days)
    delivered_in_window = (delivered_at >= window_start) & (delivered_at < purchased_at)

    def build_event(event_time: Column, sign: int) -> Column:
        is_delivery = lit(int(sign == 0))
        return struct(
            event_time.alias("at"),
            is_delivery.alias("delivery"),
            lit(sign).alias("sign"),
        )

    sale_keys = ["seller_id", "order_id", "purchased_at"]
    events = sales.select(
        *sale_keys,
        when(_arrived_late(), 1).otherwise(0).alias("late"),
        when(delivered_in_window, 1).otherwise(0).alias("own"),
        inline(
            array(
                build_event(window_start, -1),
                build_event(purchased_at, 1),
                build_event(delivered_at, 0),
            )
        ),
    ).filter(all_not_null("at"))
    # Window bounds sort first on timestamp ties, so they only count strictly earlier deliveries.
    running_counts = running_totals(
        events,
        ["seller_id"],
        ["at", "delivery", "order_id"],
        {"deliveries": "delivery", "late_deliveries": col("delivery") * col("late")},
    )
    sign = col("sign")
    own_flag = col("own")
    late_flag = col("late")
    return (
        running_counts.filter(sign != 0)
        .groupBy(*sale_keys)
        .agg(
            (F.sum(sign * col("deliveries")) - F.max(own_flag)).alias(
                "prior_deliveries"
            ),
            (F.sum(sign * col("late_deliveries")) - F.max(own_flag * late_flag)).alias(
                "prior_late"
            ),
        )
        .withColumn("late_share", safe_divide("prior_late", "prior_deliveries"))
    )


def _arrived_late() -> Column:
    return col("delivered_at") > col("estimated_delivery_at")
