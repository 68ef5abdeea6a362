"""Reconciliation of source order lines to the fact table, and of billed amounts to payments."""

from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import money_sum, money_sum_or_zero, coalesce_zero
from retail_mart.operators.frames import create_local_df
from retail_mart.operators.running import skew_safe_running_totals
from retail_mart.operators.skew import HotKeys, find_hot_keys
from retail_mart.plans import staging
from retail_mart.plans.direct import RawTables
from retail_mart.schemas import FACT_KEY, MONEY_TOTAL
from retail_mart.sources.table import Table

TOLERANCE = Decimal("0.01")

# Tie-break columns that determine which duplicate of a raw line counts as loaded.
_LINE_DEDUP_ORDER = [
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "shipping_limit_date",
]


def reconcile_lines(raw_tables: RawTables, quarantine: Table) -> DataFrame:
    """Count raw order lines and sum their prices by outcome: loaded, or the rejection reason.

    Overwrites `quarantine` with the rejected lines and their outcomes.
    """
    items = raw_tables["raw_order_items"]
    orders = raw_tables["raw_orders"]
    hot_keys = find_hot_keys(
        order_id=items, product_id=items, seller_id=items, customer_id=orders
    )
    # Duplicates with no rejection reason have a null outcome, so they sort first.
    dedup_order = [col("outcome"), *map(asc_nulls_last, _LINE_DEDUP_ORDER)]
    ranked = skew_safe_running_totals(
        _with_rejection_reason(raw_tables, hot_keys),
        hot_keys.is_hot("order_id"),
        FACT_KEY,
        dedup_order,
        {"place": lit(1)},
    )
    is_loaded = isnull("outcome") & (col("place") == 1)
    revenue = money_sum_or_zero(when(is_loaded, col("price")))
    observation = Observation()
    lines = ranked.observe(
        observation, count_if(is_loaded).alias("lines"), revenue.alias("revenue")
    )
    quarantine.replace(
        lines.filter(~is_loaded).drop("place").fillna({"outcome": "repeated_key"})
    )

    rejected_totals = (
        quarantine.read()
        .groupBy("outcome")
        .agg(
            count("*").alias("line_count"), money_sum_or_zero("price").alias("revenue")
        )
    )
    loaded_totals = create_local_df(
        items.sparkSession,
        [("loaded", *observation.get.values())],
        rejected_totals.schema,
    )
    return rejected_totals.unionByName(loaded_totals.filter(col("line_count") > 0))


def _with_rejection_reason(raw_tables: RawTables, hot_keys: HotKeys) -> DataFrame:
    """Return raw order lines with `outcome` set to the first matching rejection reason, or null."""
    items = raw_tables["raw_order_items"]
    orders = raw_tables["raw_orders"]

    def with_exists_flag(df: DataFrame, entity: str) -> DataFrame:
        join_key = f"{entity}_id"
        known_keys = (
            raw_tables[f"raw_{entity}s"]
            .select(join_key)
            .distinct()
            .withColumn(f"has_{entity}", lit(True))
        )
        return hot_keys.join(df, known_keys, join_key, "left")

    is_staged = (
        staging.is_delivered() & staging.has_delivery_times() & col("has_customer")
    )
    order_counts = (
        with_exists_flag(orders, "customer")
        .groupBy("order_id")
        .agg(
            count_if(staging.is_delivered()).alias("delivered_rows"),
            count_if(is_staged).alias("staged_rows"),
        )
    )
    lines = with_exists_flag(with_exists_flag(items, "product"), "seller")
    outcome = (
        when(~all_not_null(*FACT_KEY), "null_key")
        .when(isnull("has_product"), "unknown_product")
        .when(isnull("has_seller"), "unknown_seller")
        .when(isnull("delivered_rows"), "unknown_order")
        .when(col("delivered_rows") == 0, "not_delivered")
        .when(col("staged_rows") == 0, "incomplete_order")
    )
    lines = hot_keys.join(lines, order_counts, "order_id", "left")
    return lines.select(*items.columns, outcome.alias("outcome"))


def reconcile_payments(raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Find orders whose payments differ from their prices plus freight by more than a cent.

    As in the warehouse, duplicate order lines are billed once, but duplicate payments all count.
    """
    charges = raw_items.distinct().select(
        "order_id",
        (coalesce_zero("price") + coalesce_zero("freight_value")).alias("billed"),
    )
    payments = raw_payments.select(
        "order_id", coalesce_zero("payment_value").alias("paid")
    )
    mismatch_type = (
        when(isnull("billed"), "no_lines")
        .when(isnull("paid"), "no_payment")
        .when(col("difference") > lit(TOLERANCE), "overpaid")
        .when(col("difference") < lit(-TOLERANCE), "underpaid")
    )
    return (
        charges.unionByName(payments, allowMissingColumns=True)
        .filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(money_sum("billed").alias("billed"), money_sum("paid").alias("paid"))
        .withColumn(
            "difference",
            (coalesce_zero("paid") - coalesce_zero("billed")).cast(MONEY_TOTAL),
        )
        .withColumn("finding", mismatch_type)
        .filter(all_not_null("finding"))
    )
