"""Incremental jobs, each taking a Spark session and a data directory.

Each job creates a fresh warehouse in the shared scratch directory and applies `order_updates`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from retail_mart.incremental import fact, feed
from retail_mart.incremental.history import daily_status_counts, status_history
from retail_mart.incremental.orders import upsert_orders
from retail_mart.operators.batches import split_by_arrival_time
from retail_mart.plans import totals
from retail_mart.plans.tables import Tables
from retail_mart.schemas import FACT_KEY, RAW
from retail_mart.sources.warehouse import Warehouse


def orders_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Upsert the change feed into `raw_orders` in batches and return the updated table."""
    tables = Tables(spark, data_dir)
    warehouse = tables.working_copy("raw_orders")
    for batch in split_by_arrival_time(tables["order_updates"], "received_at", batches):
        upsert_orders(warehouse, batch)
    return warehouse.read("raw_orders")


def fact_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new order lines and return the fact table, flagging them with `is_new`."""
    warehouse, changed_orders = _fact_and_changes(spark, data_dir)
    new_lines = fact.append_new_lines(warehouse, changed_orders)
    return (
        warehouse.read("fact_sales")
        .select(*FACT_KEY, "seller_id", "purchased_at", "price", "delivery_days")
        .join(new_lines.select(*FACT_KEY, lit(True).alias("is_new")), FACT_KEY, "left")
        .fillna({"is_new": False})
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the fact table and return the inserted, updated and deleted lines."""
    return fact.merge_changed_orders(*_fact_and_changes(spark, data_dir)).select(
        *FACT_KEY,
        "change_type",
        col("old.time_id").alias("old_time_id"),
        col("new.time_id").alias("new_time_id"),
        col("old.delivery_days").alias("old_delivery_days"),
        col("new.delivery_days").alias("new_delivery_days"),
        coalesce("new.price", "old.price").alias("price"),
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity intervals of each order's statuses."""
    history = Warehouse.in_scratch(spark).table("history_order_status")
    history.replace(status_history(Tables(spark, data_dir)["order_updates"]))
    return history.read()


def order_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order counts by status."""
    return daily_status_counts(order_status_history(spark, data_dir))


def _fact_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Upsert orders without updating the fact table; return the warehouse and changed orders."""
    tables = Tables(spark, data_dir)
    warehouse = tables.working_copy("fact_sales")
    return warehouse, upsert_orders(warehouse, tables["order_updates"])
