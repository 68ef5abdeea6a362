"""Delivery time and freight cost analytics, and the effect of delays on review scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, count_if, lit, nullif, when

from retail_mart.analytics.reviews import LOW_SCORE
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide, money_sum
from retail_mart.functions.timestamps import days_between, duration
from retail_mart.operators.quantiles import quantile, with_positions
from retail_mart.operators.ranking import min_row_per_key
from retail_mart.plans.reports import total_items, total_orders
from retail_mart.plans.star import ORDER_DEDUP_ORDER, UNREVIEWED_SCORE


def review_by_lateness(
    staged_orders: DataFrame, staged_reviews: DataFrame
) -> DataFrame:
    """Aggregate review scores of deduplicated orders by delay past the estimated delivery date."""
    valid_orders = staged_orders.filter(all_not_null("order_id"))
    deduped_orders = min_row_per_key(
        valid_orders, ["order_id"], ["delivered_at", "estimated_delivery_at"]
    )
    delay = col("delivered_at") - col("estimated_delivery_at")
    delay_band = (
        when(delay <= duration(days=0), "on_time")
        .when(delay <= duration(days=3), "late_to_3_days")
        .when(delay <= duration(days=7), "late_to_7_days")
        .otherwise("late_over_7_days")
    )
    score = nullif("review_score", lit(UNREVIEWED_SCORE))
    return (
        deduped_orders.join(staged_reviews, "order_id", "left")
        .groupBy(delay_band.alias("band"))
        .agg(
            count("*").alias("total_orders"),
            count(score).alias("reviewed_orders"),
            avg(score).alias("avg_review_score"),
            safe_divide(count_if(score <= LOW_SCORE), count(score)).alias(
                "low_score_share"
            ),
        )
    )


def routes(fact: DataFrame) -> DataFrame:
    """Compute exact median and p90 delivery time, on-time rate and average freight per route."""
    route_keys = ["seller_state", "customer_state"]
    # Each order has one delivery time, so order counts are additive across delivery times.
    histogram = fact.groupBy(*route_keys, "delivery_days").agg(
        total_items(),
        total_orders(),
        count_if("is_on_time").alias("on_time_items"),
        F.sum("freight_value").alias("freight"),
        count("freight_value").alias("freighted_items"),
    )
    return (
        with_positions(histogram, route_keys, "delivery_days", "total_items")
        .groupBy(*route_keys)
        .agg(
            F.sum("total_items").alias("total_items"),
            F.sum("total_orders").alias("total_orders"),
            quantile("delivery_days", "0.5").alias("median_days"),
            quantile("delivery_days", "0.9").alias("p90_days"),
            safe_divide(F.sum("on_time_items"), F.sum("total_items")).alias(
                "on_time_share"
            ),
            safe_divide(F.sum("freight"), F.sum("freighted_items")).alias(
                "avg_freight"
            ),
        )
    )


def delivery_estimate_accuracy(
    staged_orders: DataFrame, service_level: str = "0.95"
) -> DataFrame:
    """Compare estimated and actual delivery times of deduplicated orders by customer state.

    `safe_promise_days` is the exact `service_level` quantile of actual delivery time, i.e. the
    delivery estimate needed to achieve that on-time rate.
    """
    valid_orders = staged_orders.filter(all_not_null("order_id"))
    histogram = (
        min_row_per_key(
            valid_orders, ["order_id"], [*ORDER_DEDUP_ORDER, "estimated_delivery_at"]
        )
        .groupBy(col("customer_state").alias("state"), "delivery_days")
        .agg(
            count("*").alias("orders"),
            F.sum(days_between("purchased_at", "estimated_delivery_at")).alias(
                "promised"
            ),
            F.sum("delivery_days").alias("taken"),
            count_if("is_on_time").alias("on_time"),
        )
    )
    order_count = F.sum("orders")
    return (
        with_positions(histogram, ["state"], "delivery_days", "orders")
        .groupBy("state")
        .agg(
            order_count.alias("total_orders"),
            safe_divide(F.sum("promised"), order_count).alias("avg_promised_days"),
            safe_divide(F.sum("taken"), order_count).alias("avg_delivery_days"),
            safe_divide(F.sum("on_time"), order_count).alias("on_time_share"),
            quantile("delivery_days", service_level).alias("safe_promise_days"),
        )
    )


def freight_by_weight(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate intrastate and interstate freight by product weight, rounded up to a whole kg."""
    product_weights = products.filter(col("weight_g") > 0).select(
        "product_id", (col("weight_g") / 1000).alias("weight_kg")
    )
    same_state = (col("seller_state") == col("customer_state")).alias("same_state")
    total_weight_kg = F.sum(col("weight_kg").cast("double") * col("total_items"))
    return (
        fact.filter(all_not_null("price", "freight_value"))
        .groupBy("product_id", same_state)
        .agg(
            total_items(),
            F.sum("freight_value").alias("freight"),
            F.sum("price").alias("price"),
        )
        .join(product_weights, "product_id")
        .groupBy(ceil("weight_kg").cast("long").alias("weight_band_kg"), "same_state")
        .agg(
            F.sum("total_items").alias("total_items"),
            money_sum("freight").alias("freight"),
            safe_divide(F.sum("freight"), total_weight_kg).alias("freight_per_kg"),
            safe_divide(F.sum("freight"), F.sum("price")).alias("freight_to_price"),
        )
    )
