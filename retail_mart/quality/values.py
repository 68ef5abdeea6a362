"""Value-level checks for inconsistent timestamps, price outliers and misspelled city names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.text import spelling_key
from retail_mart.functions.timestamps import seconds_between
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.quantiles import twice_median, with_positions
from retail_mart.operators.ranking import first_per_key
from retail_mart.operators.skew import find_hot_keys
from retail_mart.plans import staging
from retail_mart.schemas import BIGINT

# Timestamp columns for each rule, in the expected order: (earlier, later).
TIMELINE_RULES = {
    "approved_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "shipped_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivered_before_shipping": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "delivered_before_purchase": (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
}


def find_timeline_violations(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with the row count and largest gap in seconds."""

    def build_violation(rule: str, is_violated: Column, gap: Column) -> Column:
        return when(is_violated, struct(lit(rule).alias("rule_name"), gap.alias("gap")))

    violations = [
        build_violation(
            rule, col(later) < col(earlier), seconds_between(later, earlier)
        )
        for rule, (earlier, later) in TIMELINE_RULES.items()
    ]
    is_missing_timestamp = staging.is_delivered() & ~staging.has_delivery_times()
    violations.append(
        build_violation("missing_time", is_missing_timestamp, lit(None).cast(BIGINT))
    )
    return (
        raw_orders.filter(all_not_null("order_id"))
        .select("order_id", inline(array(*violations)))
        .filter(all_not_null("rule_name"))
        .groupBy("order_id", "rule_name")
        .agg(count("*").alias("row_count"), F.max("gap").alias("worst_gap_seconds"))
    )


def price_outliers(
    raw_items: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced more than `factor` times above or below their product's median."""
    priced_items = raw_items.filter(all_not_null("product_id", "price"))
    lines = priced_items.select("order_id", "order_item_id", "product_id", "price")
    price_counts = lines.distinct().groupBy("product_id", "price").count()
    medians = (
        with_positions(price_counts, ["product_id"], "price", "count")
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("lines"),
            (twice_median("price") / 2).cast("decimal(11,3)").alias("median_price"),
        )
        .filter((col("lines") >= min_lines) & (col("median_price") > 0))
        .drop("lines")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    hot_keys = find_hot_keys(product_id=lines)
    classified_lines = hot_keys.join(lines, medians, "product_id").withColumn(
        "direction", direction
    )
    outliers = classified_lines.filter(all_not_null("direction")).distinct()
    return outliers.select(*lines.columns, "median_price", "direction")


def build_city_name_mapping(customer_dimension: DataFrame) -> DataFrame:
    """Map each city name variant to its most frequent spelling among customers in that state."""
    city_key = ["state", "match_key"]
    spelling_counts = materialize(
        customer_dimension.filter(all_not_null("city", "state"))
        .groupBy("state", "city")
        .agg(count("*").alias("customers"))
        .withColumn("match_key", spelling_key("city"))
    )
    top_spellings = first_per_key(
        spelling_counts, city_key, [desc("customers"), "city"]
    )
    canonical_names = top_spellings.select(
        *city_key, col("city").alias("preferred_city")
    )
    return skew_safe_join(spelling_counts, canonical_names, city_key)
