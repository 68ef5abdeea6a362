"""Builder functions and upstream dependencies of the derived warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retail_mart.plans import reports, staging, star

# Maps each table to its builder function, followed by its input tables in argument order.
TABLE_DEFINITIONS = {
    "stg_customers": (staging.customers, "raw_customers"),
    "stg_sellers": (staging.sellers, "raw_sellers"),
    "stg_products": (staging.products, "raw_products", "raw_category_translation"),
    "stg_orders": (staging.orders, "raw_orders", "stg_customers"),
    "stg_order_items": (
        staging.order_items,
        "raw_order_items",
        "stg_products",
        "stg_sellers",
    ),
    "stg_reviews": (staging.reviews, "raw_order_reviews"),
    "stg_payments": (staging.payments, "raw_order_payments"),
    "dim_customer": (star.customer_dimension, "stg_customers"),
    "dim_seller": (star.seller_dimension, "stg_sellers"),
    "dim_product": (star.product_dimension, "stg_products"),
    "dim_time": (star.time_dimension, "stg_orders"),
    "dim_region": (star.region_dimension,),
    "fact_sales": (
        star.sales_fact,
        "stg_order_items",
        "stg_orders",
        "stg_reviews",
        "stg_payments",
    ),
    "rejected_unnumbered_lines": (
        star.unnumbered_lines,
        "stg_order_items",
        "stg_orders",
    ),
    "agg_monthly_revenue": (reports.monthly_revenue, "fact_sales"),
    "agg_category_performance": (reports.category_performance, "fact_sales"),
    "agg_state_revenue": (reports.state_revenue, "fact_sales", "dim_region"),
    "agg_seller_performance": (reports.seller_performance, "fact_sales"),
    "agg_payment_analysis": (reports.payment_analysis, "fact_sales"),
    "agg_delivery_analysis": (reports.delivery_analysis, "fact_sales"),
}

STAGING_TABLES = [name for name in TABLE_DEFINITIONS if name.startswith("stg_")]
DIMENSION_TABLES = [name for name in TABLE_DEFINITIONS if name.startswith("dim_")]
REPORT_TABLES = [name for name in TABLE_DEFINITIONS if name.startswith("agg_")]


def get_dependencies(table_name: str) -> tuple[str, ...]:
    return TABLE_DEFINITIONS[table_name][1:]


def derive_table(
    spark: SparkSession, table_name: str, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a table's DataFrame, resolving its dependencies with `read_table`.

    Builders of static tables have no dependencies and receive the Spark session instead.
    """
    builder, *dependencies = TABLE_DEFINITIONS[table_name]
    return builder(*map(read_table, dependencies)) if dependencies else builder(spark)
