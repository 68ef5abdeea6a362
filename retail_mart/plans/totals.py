"""Control totals for each warehouse layer, used to reconcile two runs or two systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from retail_mart.functions.numeric import money_sum, coalesce_zero
from retail_mart.operators.frames import union_all
from retail_mart.plans import recipes
from retail_mart.schemas import BIGINT, MONEY_TOTAL, PRIMARY_KEYS, RAW, STAR
from retail_mart.sources.warehouse import Warehouse, get_layer

# Monetary column summed for each table's control total.
AMOUNT_COLUMNS = {
    "stg_order_items": "total_value",
    "stg_payments": "total_payment",
    "fact_sales": "price",
    "agg_monthly_revenue": "revenue",
    "agg_category_performance": "revenue",
    "agg_state_revenue": "total_revenue",
    "agg_seller_performance": "total_revenue",
    "agg_payment_analysis": "total_payment_value",
}

# Entity key of each staging table that does not use `order_id`.
ENTITY_KEYS = {
    "stg_customers": "customer_id",
    "stg_sellers": "seller_id",
    "stg_products": "product_id",
}

# Foreign key from the fact table to each dimension.
FOREIGN_KEYS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_time": "time_id",
    "dim_region": "customer_state",
}


def staging_totals(warehouse: Warehouse) -> DataFrame:
    def summarize_table(name: str) -> DataFrame:
        distinct_ids = count_distinct(ENTITY_KEYS.get(name, "order_id")).alias(
            "distinct_ids"
        )
        return _summarize(name, warehouse.read(name), distinct_ids, _total_amount(name))

    return union_all(map(summarize_table, recipes.STAGING_TABLES))


def star_totals(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each star schema table and the fact rows that match each dimension."""
    fact = warehouse.read("fact_sales")

    def summarize_dimension(name: str) -> DataFrame:
        (key,) = PRIMARY_KEYS[name]
        line_counts = fact.groupBy(col(FOREIGN_KEYS[name]).alias(key)).agg(
            count("*").alias("lines")
        )
        matched_count = coalesce_zero(F.sum("lines")).alias("fact_rows_matched")
        return _summarize(
            name, warehouse.read(name).join(line_counts, key, "left"), matched_count
        )

    fact_totals = _summarize(
        "fact_sales", fact, lit(None).cast(BIGINT).alias("fact_rows_matched")
    )
    return union_all([*map(summarize_dimension, recipes.DIMENSION_TABLES), fact_totals])


def report_totals(warehouse: Warehouse) -> DataFrame:
    order_total = coalesce_zero(F.sum("total_orders")).alias("order_total")
    return union_all(
        _summarize(name, warehouse.read(name), order_total, _total_amount(name))
        for name in recipes.REPORT_TABLES
    )


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `layer` and current row count of every table in the four layers."""
    names = [*RAW, *recipes.STAGING_TABLES, *STAR, *recipes.REPORT_TABLES]
    layers = {name: lit(get_layer(name)).alias("layer") for name in names}
    return union_all(
        _summarize(name, warehouse.read(name), layers[name]) for name in names
    )


def summarize_all_layers(warehouse: Warehouse) -> DataFrame:
    """Return control totals for all four layers. Metrics that do not apply to a layer are null."""
    totals = union_all(_summarize(name, warehouse.read(name)) for name in RAW)
    for summarize_layer in (staging_totals, star_totals, report_totals):
        totals = totals.unionByName(
            summarize_layer(warehouse), allowMissingColumns=True
        )
    return totals


def _summarize(name: str, df: DataFrame, *metrics: Column) -> DataFrame:
    return df.agg(
        lit(name).alias("table_name"), count("*").alias("row_count"), *metrics
    )


def _total_amount(name: str) -> Column:
    total = (
        money_sum(AMOUNT_COLUMNS[name])
        if name in AMOUNT_COLUMNS
        else lit(None).cast(MONEY_TOTAL)
    )
    return total.alias("amount")
