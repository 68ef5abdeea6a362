"""Incrementally update the fact table and the monthly report from changed orders.

Only the changed orders' lines are joined, and only purchase-month partitions with actual changes
are written. Each job commits once, at the end, so an interrupted job can safely be rerun.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, struct, when

from retail_mart import schemas
from retail_mart.functions.timestamps import is_date_in, month_of
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.plans import direct, marks, reports
from retail_mart.plans.refresh import rebuild_table
from retail_mart.schemas import FACT_KEY
from retail_mart.sources.warehouse import Warehouse


def append_new_lines(warehouse: Warehouse, changed_orders: DataFrame) -> DataFrame:
    """Append and return fact rows with new keys. Existing rows are never updated."""
    fact = warehouse.table("fact_sales")
    order_ids = _select_join_keys(changed_orders, "order_id")
    existing_keys = skew_safe_join(fact.read(), order_ids, "order_id", "semi").select(
        FACT_KEY
    )
    candidates = _build_fact_for_orders(changed_orders, order_ids, warehouse)
    new_rows = materialize(candidates.join(existing_keys, FACT_KEY, "anti"))
    fact.append(new_rows)
    return new_rows


def merge_changed_orders(warehouse: Warehouse, changed_orders: DataFrame) -> DataFrame:
    """Merge changed orders so the fact table matches a full rebuild, and return the changes.

    The result contains the key, a `change_type` of insert, update or delete, and the non-key
    columns before and after the merge in the `old` and `new` structs.
    """
    fact = warehouse.table("fact_sales")
    order_ids = _select_join_keys(changed_orders, "order_id")
    # Scan two columns to find the month partitions to read in full and the changed orders that
    # already have rows. Excluding new orders makes the IDs much more likely to fit in a broadcast.
    order_dates = fact.read().select("order_id", "time_id")
    existing = materialize(
        skew_safe_join(order_dates, order_ids, "order_id", "semi").distinct()
    )
    existing_ids = _select_join_keys(existing, "order_id")
    old_rows = skew_safe_join(
        fact.read(months=_collect_months(existing, "time_id")),
        existing_ids,
        "order_id",
        "semi",
    )
    new_rows = _build_fact_for_orders(changed_orders, order_ids, warehouse)

    joined = _pack_non_key_columns(old_rows, FACT_KEY, "old").join(
        _pack_non_key_columns(new_rows, FACT_KEY, "new"), FACT_KEY, "full"
    )
    joined = materialize(joined)
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changes = joined.filter(~col("old").eqNullSafe(col("new"))).withColumn(
        "change_type", change_type
    )

    months = _collect_months(changes, "old.time_id", "new.time_id")
    if months:
        unchanged_rows = skew_safe_join(
            fact.read(marks.FLAGGED_FACT_SCHEMA, months),
            existing_ids,
            "order_id",
            "anti",
        )
        rebuilt_rows = joined.filter(
            is_date_in(month_of("new.time_id"), months)
        ).select(*FACT_KEY, "new.*")
        # Unchanged rows are already partitioned by month on disk, so they need no shuffle.
        merged = unchanged_rows.unionByName(
            marks.with_first_row_flags(rebuilt_rows, rebuilt_rows)
        )
        fact.replace_months(merged, months, regroup=False)
    return changes


def restate_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Recompute the report for months whose fact rows have changed since it was last written.

    Returns the stored report with each month's `previous_revenue` and a `change_type` of new,
    restated or same. Distinct counts are not additive, so changed months are fully recomputed.
    """
    fact = warehouse.table("fact_sales")
    report = warehouse.table("agg_monthly_revenue")
    previous_report = report.read()
    source_version = report.version().notes.get("inputs", {}).get("fact_sales")
    if fact.version(source_version).number != source_version:
        rebuild_table(warehouse, "agg_monthly_revenue")
    elif stale_months := fact.months_changed_since(source_version):
        unchanged_rows = previous_report.filter(~is_date_in("month", stale_months))
        recomputed = reports.monthly_revenue(marks.read_for_reports(fact, stale_months))
        report.replace(
            unchanged_rows.unionByName(recomputed),
            inputs={"fact_sales": fact.version().number},
        )

    is_unchanged = col("old").eqNullSafe(col("new"))
    change_type = (
        when(isnull("old"), "new").when(is_unchanged, "same").otherwise("restated")
    )
    previous_revenue = col("old.revenue").alias("previous_revenue")
    return (
        _pack_non_key_columns(report.read(), ["month"], "new")
        .join(_pack_non_key_columns(previous_report, ["month"], "old"), "month", "left")
        .select("month", "new.*", previous_revenue, change_type.alias("change_type"))
    )


def _select_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Select distinct join keys, broadcasting them if small to avoid shuffling the large tables.

    A nightly batch of changes is usually small enough to broadcast.
    """
    return broadcast_if_small(df.select(key).distinct())


def _build_fact_for_orders(
    orders: DataFrame, order_ids: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build fact rows for the given orders, prefiltering the raw tables with semi joins."""
    raw_tables = {name: warehouse.read(name) for name in schemas.RAW} | {
        "raw_orders": orders
    }

    def filter_by_keys(name: str, join_keys: DataFrame) -> None:
        raw_tables[name] = skew_safe_join(
            raw_tables[name], join_keys, join_keys.columns, "semi"
        )

    for name in ("raw_order_items", "raw_order_reviews", "raw_order_payments"):
        filter_by_keys(name, order_ids)
    raw_tables["raw_order_items"] = materialize(raw_tables["raw_order_items"])
    filter_by_keys(
        "raw_products", _select_join_keys(raw_tables["raw_order_items"], "product_id")
    )
    filter_by_keys("raw_customers", _select_join_keys(orders, "customer_id"))
    return direct.sales_fact(raw_tables)


def _pack_non_key_columns(
    df: DataFrame, key_cols: list[str], struct_name: str
) -> DataFrame:
    non_key_cols = [column for column in df.columns if column not in key_cols]
    return df.select(*key_cols, struct(*non_key_cols).alias(struct_name))


def _collect_months(df: DataFrame, *date_cols: str) -> set[date]:
    months = df.select(explode(array(*map(month_of, date_cols)))).distinct()
    return {month for (month,) in months.collect() if month}
