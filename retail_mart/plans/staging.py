"""The staging layer: clean, translate and enrich the raw tables.

Staging removes exact duplicates of customers, sellers and products but does not resolve conflicts.
Conflicting rows for the same ID are all kept and fan out in joins until the star schema
deduplicates them.

Functions that take `hot` use it as their raw table's hot keys, and detect them if it is omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    lit,
    lower,
    size,
    sort_array,
    trim,
    upper,
    when,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import money_sum
from retail_mart.functions.timestamps import days_between
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.ranking import first_per_key
from retail_mart.operators.skew import HotKeys, find_hot_keys

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"
PRODUCT_MEASURES = ["weight_g", "length_cm", "height_cm", "width_cm", "photos_qty"]

ORDER_TIMESTAMP_COLUMNS = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "shipped_at",
    "order_delivered_customer_date": "delivered_at",
    "order_estimated_delivery_date": "estimated_delivery_at",
}


def customers(raw_customers: DataFrame) -> DataFrame:
    """Return distinct combinations of account ID, unique customer ID and normalized address."""
    valid_df = raw_customers.filter(all_not_null("customer_id"))
    return valid_df.select(
        "customer_id", "customer_unique_id", *_normalize_address("customer")
    ).distinct()


def sellers(raw_sellers: DataFrame) -> DataFrame:
    """Return distinct combinations of seller ID and normalized address."""
    valid_df = raw_sellers.filter(all_not_null("seller_id"))
    return valid_df.select("seller_id", *_normalize_address("seller")).distinct()


def _normalize_address(col_prefix: str) -> list[Column]:
    return [
        col(f"{col_prefix}_zip_code_prefix").alias("zip_code_prefix"),
        lower(trim(f"{col_prefix}_city")).alias("city"),
        upper(trim(f"{col_prefix}_state")).alias("state"),
    ]


def products(raw_products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return distinct products with their English category, falling back to the original name."""
    category_col = "product_category_name"
    valid_df = raw_products.filter(all_not_null("product_id"))
    translated_df = skew_safe_join(
        valid_df, translations.distinct(), category_col, "left"
    )
    return translated_df.select(
        "product_id",
        col(category_col).alias("category_pt"),
        coalesce(f"{category_col}_english", category_col, lit(UNKNOWN_CATEGORY)).alias(
            "category_en"
        ),
        *(col(f"product_{measure}").alias(measure) for measure in PRODUCT_MEASURES),
    ).distinct()


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def has_delivery_times() -> Column:
    """Return a predicate for raw orders with all three timestamps needed for delivery metrics."""
    return all_not_null(
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def orders(
    raw_orders: DataFrame, staged_customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Inner join delivered orders to customers, adding delivery time, on-time flag and location."""
    delivered_df = raw_orders.filter(
        is_delivered() & has_delivery_times() & all_not_null("customer_id")
    )
    hot = hot or find_hot_keys(customer_id=delivered_df)
    with_customer_df = hot.join(
        delivered_df.withColumnsRenamed(ORDER_TIMESTAMP_COLUMNS),
        staged_customers,
        "customer_id",
    )
    return with_customer_df.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "approved_at",
        "delivered_at",
        "estimated_delivery_at",
        days_between("purchased_at", "delivered_at").alias("delivery_days"),
        (col("delivered_at") <= col("estimated_delivery_at")).alias("is_on_time"),
        col("city").alias("customer_city"),
        col("state").alias("customer_state"),
    )


def order_items(
    raw_items: DataFrame,
    staged_products: DataFrame,
    staged_sellers: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner join lines to products and sellers, adding total value, category and seller location."""
    lines_df = raw_items.filter(all_not_null("product_id", "seller_id"))
    hot = hot or find_hot_keys(product_id=lines_df, seller_id=lines_df)
    with_product_df = hot.join(lines_df, staged_products, "product_id")
    return hot.join(with_product_df, staged_sellers, "seller_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (col("price") + col("freight_value")).alias("total_value"),
        col("category_en").alias("category"),
        col("city").alias("seller_city"),
        col("state").alias("seller_state"),
    )


def reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest scored review for each order. A null review date sorts as the latest."""
    scored_df = raw_reviews.filter(all_not_null("review_score")).select(
        "review_id",
        "order_id",
        "review_score",
        col("review_creation_date").alias("reviewed_at"),
    )
    latest_first = [
        desc_nulls_first("reviewed_at"),
        asc_nulls_last("review_id"),
        "review_score",
    ]
    return first_per_key(scored_df, ["order_id"], latest_first)


def payments(raw_payments: DataFrame) -> DataFrame:
    """Return each order's alphabetized payment methods, total payment and maximum installments."""
    payment_methods = sort_array(collect_set("payment_type"))
    return raw_payments.groupBy("order_id").agg(
        when(size(payment_methods) > 0, array_join(payment_methods, "+")).alias(
            "payment_type"
        ),
        money_sum("payment_value").alias("total_payment"),
        F.max("payment_installments").alias("max_installments"),
    )
