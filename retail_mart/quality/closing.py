"""Row counts, post-load checks and the run summary for each refresh."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from retail_mart.functions.columns import pass_or_fail
from retail_mart.functions.numeric import money_sum, coalesce_zero
from retail_mart.operators.frames import union_all
from retail_mart.plans.direct import RawTables
from retail_mart.schemas import BIGINT, MONEY_TOTAL

# A complete export produces more fact rows than this; a lower count suggests missing data.
MIN_FACT_ROWS = 90_000

# Short label for each raw table in reports.
RAW_LABELS = {
    "raw_orders": "orders",
    "raw_order_items": "order_items",
    "raw_customers": "customers",
    "raw_products": "products",
    "raw_sellers": "sellers",
    "raw_order_reviews": "reviews",
    "raw_order_payments": "payments",
    "raw_category_translation": "translation",
}


def raw_row_counts(raw_tables: RawTables) -> DataFrame:
    return union_all(
        raw_tables[table].agg(lit(label).alias("tbl"), count("*").alias("rows"))
        for table, label in RAW_LABELS.items()
    )


def run_post_load_checks(
    fact: DataFrame, monthly_revenue: DataFrame, min_fact_rows: int = MIN_FACT_ROWS
) -> DataFrame:
    """Check for enough fact rows, no null order IDs and positive revenue in at least one month."""
    counts = fact.agg(
        count("*").alias("lines"), count_if(isnull("order_id")).alias("no_id")
    )
    fact_checks = array(
        _build_check_result(
            "fact_sales_count", col("lines"), col("lines") > min_fact_rows
        ),
        _build_check_result("null_order_id", col("no_id"), col("no_id") == 0),
    )
    max_revenue = F.max("revenue")
    revenue_check = monthly_revenue.agg(
        _build_check_result(
            "max_monthly_revenue", F.round(max_revenue), max_revenue > 0
        ).alias("check")
    )
    return counts.select(inline(fact_checks)).unionByName(
        revenue_check.select("check.*")
    )


def _build_check_result(name: str, value: Column, passed: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        value.cast(BIGINT).alias("value"),
        pass_or_fail(passed).alias("status"),
    )


def run_summary(fact: DataFrame) -> DataFrame:
    """Return line, order, revenue and seller totals.

    Each order is counted once, under its first seller.
    """
    is_first_seller = (
        row_number().over(Window.partitionBy("order_id").orderBy("seller_id")) == 1
    )
    seller_totals = (
        fact.groupBy("order_id", "seller_id")
        .agg(count("*").alias("lines"), F.sum("price").alias("price"))
        .withColumn("counted_order", when(is_first_seller, col("order_id")))
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("lines"),
            count("counted_order").alias("orders"),
            F.sum("price").alias("price"),
        )
    )
    return seller_totals.agg(
        coalesce_zero(F.sum("lines")).alias("total_order_items"),
        coalesce_zero(F.sum("orders")).alias("total_orders"),
        money_sum("price").alias("total_revenue"),
        count("seller_id").alias("total_sellers"),
        current_timestamp().alias("completed_at"),
    )


def build_post_load_report(
    fact: DataFrame, monthly_revenue: DataFrame, min_fact_rows: int
) -> DataFrame:
    """Combine the checks and run summary into rows of `metric`, `value` and `status` (checks only)."""
    checks = run_post_load_checks(fact, monthly_revenue, min_fact_rows).select(
        col("check_name").alias("metric"), col("value").cast(MONEY_TOTAL), "status"
    )
    summary = run_summary(fact).drop("completed_at")
    metrics = summary.select([col(name).cast(MONEY_TOTAL) for name in summary.columns])
    unpivoted = metrics.unpivot([], summary.columns, "metric", "value")
    return checks.unionByName(unpivoted, allowMissingColumns=True)
