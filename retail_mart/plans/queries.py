"""Entry points for warehouse tables and refresh jobs, each taking a session and a data directory.

`data_dir` contains Parquet extracts such as `raw_orders.parquet`. Jobs that write output create a
new warehouse in the cluster's shared scratch directory. To choose the location, call the
underlying job directly.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from retail_mart.plans import load, totals
from retail_mart.plans.tables import Tables
from retail_mart.schemas import STAR
from retail_mart.sources.landing import ROUTES
from retail_mart.sources.warehouse import Warehouse


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer rows with normalized addresses."""
    return Tables(spark, data_dir)["stg_customers"]


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct seller rows with normalized addresses."""
    return Tables(spark, data_dir)["stg_sellers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product rows with their English category."""
    return Tables(spark, data_dir)["stg_products"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with delivery time, on-time flag and customer location."""
    return Tables(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with total value, category and seller location."""
    return Tables(spark, data_dir)["stg_order_items"]


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scored review for each order."""
    return Tables(spark, data_dir)["stg_reviews"]


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment methods, total payment and maximum installments."""
    return Tables(spark, data_dir)["stg_payments"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with one address per customer."""
    return Tables(spark, data_dir)["dim_customer"]


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension, with one location per seller."""
    return Tables(spark, data_dir)["dim_seller"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with one category and one set of measurements per product."""
    return Tables(spark, data_dir)["dim_product"]


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for each distinct purchase date of delivered orders."""
    return Tables(spark, data_dir)["dim_time"]


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact, with one row per delivered order line."""
    return Tables(spark, data_dir)["fact_sales"]


def agg_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, review score and delivery performance per month."""
    return Tables(spark, data_dir)["agg_monthly_revenue"]


def agg_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, review score and delivery time per category."""
    return Tables(spark, data_dir)["agg_category_performance"]


def agg_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region, customer and order counts, revenue and delivery time per state."""
    return Tables(spark, data_dir)["agg_state_revenue"]


def agg_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, review score and on-time rate per seller."""
    return Tables(spark, data_dir)["agg_seller_performance"]


def agg_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, amount paid and installments per combination of payment methods."""
    return Tables(spark, data_dir)["agg_payment_analysis"]


def agg_delivery_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, min, max and median delivery time and the on-time rate per state."""
    return Tables(spark, data_dir)["agg_delivery_analysis"]


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into the raw layer and return a per-table load summary."""
    warehouse = Warehouse.in_scratch(spark)
    load.load_raw(Tables(spark, data_dir).restored_landing(), warehouse)
    return load.summarize_load(warehouse)


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from all drops and return their counts per file and reason."""
    landing = Tables(spark, data_dir).restored_landing()
    return load.validate_landing(landing, Warehouse.in_scratch(spark))


def csv_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest orders export and return the raw table."""
    return _load_raw_table(spark, data_dir, "raw_orders")


def csv_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest order lines export and return the raw table."""
    return _load_raw_table(spark, data_dir, "raw_order_items")


def csv_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest reviews export, including multiline text, and return the raw table."""
    return _load_raw_table(spark, data_dir, "raw_order_reviews")


def _load_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    load.load_raw(
        Tables(spark, data_dir).restored_landing({table: ROUTES[table]}), warehouse
    )
    return warehouse.read(table)
