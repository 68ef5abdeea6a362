"""Build the sales fact directly from raw tables, for jobs without a staging layer.

In staging, conflicting product, seller and customer rows fan out the order lines, and the fact
then deduplicates by keeping the minimum row. Taking the minimum category and state per ID before
the joins produces the same rows without the fan-out.
"""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from retail_mart.functions.columns import all_not_null
from retail_mart.operators.skew import HotKeys, find_hot_keys
from retail_mart.plans import staging, star
from retail_mart.schemas import FACT_KEY

# Here these columns are determined by the IDs, so they never break ties between duplicates.
# Excluding them from the sort order lets Spark prune them, along with their upstream computation,
# in jobs that don't use them.
_RESOLVED_COLUMNS = {"category_en", "seller_state", "customer_state"}
_LINE_DEDUP_ORDER = [
    name for name in star.LINE_DEDUP_ORDER if name not in _RESOLVED_COLUMNS
]
_ORDER_DEDUP_ORDER = [
    name for name in star.ORDER_DEDUP_ORDER if name not in _RESOLVED_COLUMNS
]


class RawTables(Protocol):
    """A provider of raw tables by name, such as a dict or `Tables`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class FactLookups(NamedTuple):
    """Lookup tables joined to order lines, each with one row per ID."""

    products: DataFrame
    sellers: DataFrame
    orders: DataFrame


def sales_fact(raw_tables: RawTables, hot: HotKeys | None = None) -> DataFrame:
    """Build the sales fact from raw tables. Equivalent to `star.sales_fact` on staged tables."""
    hot = hot or hot_keys(raw_tables)
    return build_fact_from_lines(
        raw_tables["raw_order_items"], build_fact_lookups(raw_tables, hot), hot
    )


def fact_with_dimension_values(tables: RawTables, hot: HotKeys) -> DataFrame:
    """Build the fact using the dimensions as lookups, matching `star.with_dimension_values`."""
    orders_df = staging.orders(tables["raw_orders"], tables["dim_customer"], hot)
    lookups = FactLookups(
        tables["dim_product"],
        tables["dim_seller"],
        _build_order_metrics(tables, orders_df),
    )
    return build_fact_from_lines(tables["raw_order_items"], lookups, hot)


def hot_keys(raw_tables: RawTables) -> HotKeys:
    """Detect hot keys in every join column used to build the fact."""
    return find_line_hot_keys(
        raw_tables["raw_order_items"], customer_id=raw_tables["raw_orders"]
    )


def find_line_hot_keys(raw_items: DataFrame, **extra_dfs: DataFrame) -> HotKeys:
    """Detect hot keys in the order line join columns and in `extra_dfs` in a single pass."""
    dfs_by_key = (
        dict.fromkeys(["order_id", "product_id", "seller_id"], raw_items) | extra_dfs
    )
    return find_hot_keys(
        **{key: df.filter(all_not_null(key)) for key, df in dfs_by_key.items()}
    )


def stage_delivered_orders(
    raw_tables: RawTables, hot: HotKeys | None = None
) -> DataFrame:
    """Stage delivered orders with each customer's minimum state and a null city."""
    customers_df = _min_state_per_key(
        staging.customers(raw_tables["raw_customers"]), "customer_id"
    )
    return staging.orders(raw_tables["raw_orders"], customers_df, hot)


def build_fact_lookups(
    raw_tables: RawTables, hot: HotKeys | None = None
) -> FactLookups:
    """Build the product, seller and order lookups from raw tables."""
    products_df = staging.products(
        raw_tables["raw_products"], raw_tables["raw_category_translation"]
    )
    return FactLookups(
        products=products_df.groupBy("product_id").agg(
            F.min("category_en").alias("category_en")
        ),
        sellers=_min_state_per_key(
            staging.sellers(raw_tables["raw_sellers"]), "seller_id"
        ),
        orders=_build_order_metrics(
            raw_tables, stage_delivered_orders(raw_tables, hot)
        ),
    )


def build_fact_from_lines(
    raw_items: DataFrame, lookups: FactLookups, hot: HotKeys
) -> DataFrame:
    """Build fact rows for the given raw order lines."""
    valid_df = raw_items.filter(all_not_null(*FACT_KEY))
    lines_df = staging.order_items(valid_df, lookups.products, lookups.sellers, hot)
    return star.build_fact_rows(lines_df, lookups.orders, hot, _LINE_DEDUP_ORDER)


def _build_order_metrics(raw_tables: RawTables, orders_df: DataFrame) -> DataFrame:
    reviews_df = staging.reviews(raw_tables["raw_order_reviews"])
    payments_df = staging.payments(raw_tables["raw_order_payments"])
    return star.build_order_metrics(
        orders_df, reviews_df, payments_df, _ORDER_DEDUP_ORDER
    )


def _min_state_per_key(staged_df: DataFrame, key: str) -> DataFrame:
    """Return the minimum state per key as a staged address. City is null: the fact ignores it."""
    states_df = staged_df.groupBy(key).agg(F.min("state").alias("state"))
    return states_df.withColumn("city", lit(None).cast("string"))
