"""Data quality entry points. Each takes a Spark session and an extracts or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from retail_mart import schemas
from retail_mart.plans.tables import Tables
from retail_mart.quality import (
    alerts,
    closing,
    columns,
    exports,
    reconciliation,
    values,
)
from retail_mart.sources.warehouse import Warehouse


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return closing.raw_row_counts(Tables(spark, data_dir))


def dq_checks(
    spark: SparkSession, data_dir: str, min_fact_rows: int = closing.MIN_FACT_ROWS
) -> DataFrame:
    """Run the three post-load checks and return each one's value and PASS or FAIL status."""
    tables = Tables(spark, data_dir)
    fact = tables["fact_sales"]
    monthly_revenue = tables["agg_monthly_revenue"]
    return closing.run_post_load_checks(fact, monthly_revenue, min_fact_rows)


def dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived file drops in order and return each night's checks and alerts."""
    landing = Tables(spark, data_dir).restored_landing(all_files=True)
    return alerts.backfill_nightly_runs(landing, Warehouse.in_scratch(spark))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's line, order, revenue and seller totals with the run timestamp."""
    return closing.run_summary(Tables(spark, data_dir)["fact_sales"])


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys added, removed and changed between each table's last two archived CSV exports."""
    return exports.export_changes(Tables(spark, data_dir).restored_landing())


def declared_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count star schema values that exceed their column's declared length or precision."""
    tables = Tables(spark, data_dir)
    table_names = ["dim_customer", "dim_seller", "dim_product", "fact_sales"]
    return columns.declared_type_violations(
        {name: tables[name] for name in table_names}
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and max string length of every raw column."""
    tables = Tables(spark, data_dir)
    return columns.profile_columns({name: tables[name] for name in schemas.RAW})


def fact_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order lines by load outcome and quarantine those rejected from the fact table."""
    quarantine = Warehouse.in_scratch(spark).table("rejected_fact_lines")
    return reconciliation.reconcile_lines(Tables(spark, data_dir), quarantine)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match the billed amount."""
    tables = Tables(spark, data_dir)
    items = tables["raw_order_items"]
    payments = tables["raw_order_payments"]
    return reconciliation.reconcile_payments(items, payments)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or out-of-sequence timestamps."""
    return values.find_timeline_violations(Tables(spark, data_dir)["raw_orders"])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced far from their product's median."""
    return values.price_outliers(Tables(spark, data_dir)["raw_order_items"])


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer city name to its canonical spelling."""
    return values.build_city_name_mapping(Tables(spark, data_dir)["dim_customer"])
