"""Star schema: five dimensions and a fact table with one row per delivered order line.

Conflicting staged rows are deduplicated by keeping the minimum row per key. The tie-break is
arbitrary but deterministic, so reruns, incremental merges and streaming produce the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofweek,
    month,
    quarter,
    weekofyear,
    year,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.operators.frames import conform_to_schema, create_local_df
from retail_mart.operators.joins import (
    broadcast_if_small,
    is_small,
    skew_safe_join,
    semi_join,
)
from retail_mart.operators.ranking import min_row_per_key, min_full_row_per_key
from retail_mart.operators.skew import HotKeys, find_hot_keys
from retail_mart.schemas import FACT_KEY, PRIMARY_KEYS, STAR

COUNTRY = "Brazil"

# The five regions of Brazil and their states.
REGIONS = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}

# Default review score for orders without a review.
UNREVIEWED_SCORE = 0

# Tie-break columns for deduplicating order lines and orders.
LINE_DEDUP_ORDER = [
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "category_en",
    "seller_state",
]
ORDER_DEDUP_ORDER = [
    "customer_id",
    "customer_state",
    "purchased_at",
    "delivery_days",
    "is_on_time",
]


def customer_dimension(staged_customers: DataFrame) -> DataFrame:
    return _deduplicate_dimension(staged_customers, "dim_customer")


def seller_dimension(staged_sellers: DataFrame) -> DataFrame:
    return _deduplicate_dimension(staged_sellers, "dim_seller")


def product_dimension(staged_products: DataFrame) -> DataFrame:
    return _deduplicate_dimension(staged_products, "dim_product")


def _deduplicate_dimension(staged_df: DataFrame, table_name: str) -> DataFrame:
    return min_full_row_per_key(
        conform_to_schema(staged_df, STAR[table_name]), PRIMARY_KEYS[table_name]
    )


def time_dimension(staged_orders: DataFrame) -> DataFrame:
    """Build one row per purchase date of delivered orders. Weeks are ISO weeks; Sunday is day 0."""
    dates = staged_orders.select(
        col("purchased_at").cast("date").alias("time_id")
    ).distinct()
    return dates.select(
        "time_id",
        year("time_id").alias("year"),
        quarter("time_id").alias("quarter"),
        month("time_id").alias("month"),
        weekofyear("time_id").alias("week"),
        (dayofweek("time_id") - 1).alias("day_of_week"),
    )


def region_dimension(spark: SparkSession) -> DataFrame:
    rows = [
        (state, region, COUNTRY)
        for region, states in REGIONS.items()
        for state in states
    ]
    return create_local_df(spark, rows, STAR["dim_region"])


def sales_fact(
    staged_items: DataFrame,
    staged_orders: DataFrame,
    staged_reviews: DataFrame,
    staged_payments: DataFrame,
) -> DataFrame:
    """Build one row per order line, with the order's delivery, review and payment metrics."""
    order_metrics = build_order_metrics(staged_orders, staged_reviews, staged_payments)
    hot_keys = find_hot_keys(order_id=staged_items.filter(all_not_null("order_id")))
    return build_fact_rows(staged_items, order_metrics, hot_keys)


def build_order_metrics(
    staged_orders: DataFrame,
    staged_reviews: DataFrame,
    staged_payments: DataFrame,
    dedup_order: Sequence[str] = ORDER_DEDUP_ORDER,
) -> DataFrame:
    """Build one row per order with the order-level columns of the fact table.

    Aggregating each side to one row per order leaves it partitioned and sorted by `order_id`, so
    the sort-merge joins need no extra shuffle and would not benefit from a broadcast.
    """
    orders = staged_orders.filter(all_not_null("order_id")).select(
        "order_id", *ORDER_DEDUP_ORDER
    )
    # Grouping tells the optimizer that the key is unique, so it can eliminate the join if unused.
    scores = staged_reviews.groupBy("order_id").agg(
        F.min("review_score").alias("review_score")
    )
    return (
        min_row_per_key(orders, ["order_id"], dedup_order)
        .join(scores.hint("merge"), "order_id", "left")
        .join(staged_payments.hint("merge"), "order_id", "left")
        .fillna({"review_score": UNREVIEWED_SCORE})
        .withColumn("time_id", col("purchased_at").cast("date"))
    )


def build_fact_rows(
    staged_items: DataFrame,
    order_metrics: DataFrame,
    hot_keys: HotKeys,
    dedup_order: Sequence[str] = LINE_DEDUP_ORDER,
) -> DataFrame:
    """Deduplicate staged order lines and join them to the output of `build_order_metrics`.

    Deduplicating each side before the join gives the same result as deduplicating after it, and
    avoids join fan-out.

    Normally a single shuffle on `order_id` covers deduplication, the join and any downstream
    per-order aggregation. If an order is too large for one task, duplicates are instead dropped
    map-side before a shuffle on the line key, and a second shuffle feeds a salted join.
    """
    valid_items = staged_items.filter(all_not_null(*FACT_KEY)).withColumnRenamed(
        "category", "category_en"
    )
    if "order_id" in hot_keys:
        joined = hot_keys.join(
            min_row_per_key(valid_items, FACT_KEY, dedup_order),
            order_metrics,
            "order_id",
        )
    else:
        lines = min_row_per_key(
            valid_items.repartition("order_id"), FACT_KEY, dedup_order
        )
        joined = lines.join(order_metrics.hint("merge"), "order_id")
    return conform_to_schema(joined, STAR["fact_sales"])


def with_dimension_values(
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Replace the fact table's states and category with the dimension values, which may differ."""
    for dimension, join_key, dim_column, fact_column in [
        (customers, "customer_id", "state", "customer_state"),
        (sellers, "seller_id", "state", "seller_state"),
        (products, "product_id", "category_en", "category_en"),
    ]:
        lookup = dimension.select(join_key, col(dim_column).alias(fact_column))
        lines = fact.drop(fact_column)
        if is_small(lookup):
            fact = lines.join(broadcast(lookup), join_key)
        else:
            fact = hot_keys.join(lines, lookup, join_key)
    return conform_to_schema(fact, STAR["fact_sales"])


def unnumbered_lines(staged_items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return delivered order lines excluded from the fact table by a null `order_item_id`."""
    unnumbered = staged_items.filter(col("order_item_id").isNull())
    order_ids = broadcast_if_small(unnumbered.select("order_id").distinct())
    delivered_orders = skew_safe_join(staged_orders, order_ids, "order_id", "semi")
    return semi_join(unnumbered, delivered_orders, "order_id")
