"""Apply the change feed to the raw and staging order tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnull, lit

from retail_mart.functions.columns import all_not_null
from retail_mart.operators.frames import conform_to_schema
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.ranking import first_per_key
from retail_mart.plans import staging
from retail_mart.schemas import ORDER_UPDATES, TRACKED_ORDERS
from retail_mart.sources.table import DELETED_COLUMN
from retail_mart.sources.warehouse import Warehouse


def upsert_orders(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert the latest change for each order into `raw_orders`.

    Each updated row stores its change timestamp and update ID, so late-arriving older changes are
    ignored. Batches can therefore be replayed or applied out of order. Only changed orders are
    written. Changes with a null order ID are quarantined.

    Returns the current state of the orders referenced in `updates`.
    """
    _quarantine_missing_order_ids(warehouse, updates)
    table = warehouse.table("raw_orders")
    incoming = conform_to_schema(
        updates.filter(all_not_null("order_id")), TRACKED_ORDERS
    )
    existing = table.read(TRACKED_ORDERS, matching=incoming.select("order_id"))
    versions = incoming.unionByName(existing.filter(all_not_null("update_id")))
    sort_order = [desc("changed_at"), desc("update_id")]
    latest_orders = materialize(first_per_key(versions, ["order_id"], sort_order))
    table.upsert(latest_orders, ["order_id"])
    return latest_orders


def restage_orders(warehouse: Warehouse, changed_orders: DataFrame) -> None:
    """Upsert changed orders into `stg_orders`, deleting those no longer in delivered status."""
    customer_ids = broadcast_if_small(changed_orders.select("customer_id").distinct())
    customers = skew_safe_join(
        warehouse.read("stg_customers"), customer_ids, "customer_id", "semi"
    )
    staged = staging.orders(changed_orders, customers).withColumn(
        DELETED_COLUMN, lit(False)
    )
    tombstones = changed_orders.select("order_id", lit(True).alias(DELETED_COLUMN))
    changes = staged.unionByName(tombstones, allowMissingColumns=True)
    warehouse.table("stg_orders").upsert(changes, ["order_id"])


def _quarantine_missing_order_ids(warehouse: Warehouse, updates: DataFrame) -> None:
    quarantine = warehouse.table("rejected_order_updates")
    invalid_updates = updates.filter(isnull("order_id"))
    if invalid_updates.isEmpty():
        quarantine.create_if_absent(ORDER_UPDATES)
    else:
        quarantine.upsert(invalid_updates.distinct(), ["update_id"])
