"""Incrementally update a previously refreshed warehouse using only the order change feed."""

from pyspark.sql import DataFrame

from retail_mart.incremental.fact import merge_changed_orders, restate_monthly_revenue
from retail_mart.incremental.orders import restage_orders, upsert_orders
from retail_mart.plans.refresh import rebuild_table, write_reports
from retail_mart.sources.warehouse import Warehouse


def apply_order_changes(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply updates so every table matches a full refresh, and return the restated monthly report.

    Only changed orders are restaged and rejoined to their lines. The other five reports use
    all-time distinct order counts, so they require one additional scan of the fact table.
    """
    changed_orders = upsert_orders(warehouse, updates)
    restage_orders(warehouse, changed_orders)
    for name in ("dim_time", "rejected_unnumbered_lines"):
        rebuild_table(warehouse, name)
    merge_changed_orders(warehouse, changed_orders)
    restated_report = restate_monthly_revenue(warehouse)
    write_reports(warehouse, resume=True)
    return restated_report
