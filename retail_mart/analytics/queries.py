"""Analytics query entry points. Each takes a SparkSession and an extract or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from retail_mart.analytics import (
    buyers,
    delivery,
    estimates,
    geography,
    orders,
    payments,
    products,
    revenue,
    sellers,
)
from retail_mart.plans.direct import stage_delivered_orders
from retail_mart.plans.tables import Tables
from retail_mart.sources.warehouse import Warehouse


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its running total, month-over-month and year-over-year growth."""
    return revenue.monthly_growth(_load_fact(spark, data_dir))


def daily_revenue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, flagging days that doubled the trailing four-week baseline."""
    return revenue.daily_peaks(_load_fact(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue within each year, with their revenue share."""
    return revenue.category_shares(_load_fact(spark, data_dir))


def region_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per state with regional subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return revenue.region_rollup(tables["fact_sales"], tables["dim_region"])


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard sales cube over year, customer state, seller state and category."""
    return revenue.star_cube(Tables(spark, data_dir).fact_with_dimension_values())


def top_sellers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers per month, with their rank in the previous month."""
    return sellers.rank_top_sellers_by_month(_load_fact(spark, data_dir))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, flagging the top sellers that account for 80% of it."""
    return sellers.revenue_concentration(_load_fact(spark, data_dir))


def seller_dispatch_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's rate of missed shipping deadlines."""
    tables = Tables(spark, data_dir)
    return sellers.dispatch_compliance(tables["raw_order_items"], tables["raw_orders"])


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its seller's on-time performance in the 90 days before the purchase."""
    tables = Tables(spark, data_dir)
    return sellers.rolling_delivery_history(
        tables["raw_order_items"], tables["raw_orders"]
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return products.category_leaders(_load_fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    return products.frequent_product_pairs(Tables(spark, data_dir)["raw_order_items"])


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share and average installments by month."""
    tables = Tables(spark, data_dir)
    return payments.method_mix(tables["raw_order_payments"], tables["raw_orders"])


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment to its lines, preserving the total to the cent."""
    tables = Tables(spark, data_dir)
    return payments.allocate_payments(tables["fact_sales"], tables.hot_keys())


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    tables = Tables(spark, data_dir)
    return delivery.review_by_lateness(
        stage_delivered_orders(tables), tables["stg_reviews"]
    )


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time, on-time rate and freight by origin and destination state."""
    return delivery.routes(_load_fact(spark, data_dir))


def delivery_promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual delivery times per state, with the p95 delivery time."""
    return delivery.delivery_estimate_accuracy(
        stage_delivered_orders(Tables(spark, data_dir))
    )


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intrastate and interstate freight by product weight."""
    tables = Tables(spark, data_dir)
    return delivery.freight_by_weight(tables["fact_sales"], tables["dim_product"])


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders by purchase month, with stage durations."""
    return orders.funnel(Tables(spark, data_dir)["raw_orders"])


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return orders.backlog(Tables(spark, data_dir)["raw_orders"])


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by monthly cohort and months since first purchase."""
    return buyers.cohort_retention(*_load_fact_and_buyers(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(*_load_fact_and_buyers(spark, data_dir))


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts into buyer identities using shared person IDs."""
    return buyers.resolve_account_identities(Tables(spark, data_dir)["raw_customers"])


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each zip prefix."""
    return geography.get_zip_centroids(Tables(spark, data_dir)["raw_geolocation"])


def revenue_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and delivery time by one-degree grid cell."""
    tables = Tables(spark, data_dir)
    centroids = dim_geolocation(spark, data_dir)
    return geography.revenue_grid(
        tables["fact_sales"], tables["dim_customer"], centroids
    )


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, delivery time and on-time rate by 250 km seller-to-customer distance band."""
    tables = Tables(spark, data_dir)
    centroids = dim_geolocation(spark, data_dir)
    inputs = (tables[name] for name in ("fact_sales", "dim_customer", "raw_sellers"))
    return geography.distance_bands(
        geography.with_distance(*inputs, centroids, tables.hot_keys())
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest seller and count sellers within 50 km."""
    tables = Tables(spark, data_dir)
    centroids = dim_geolocation(spark, data_dir)
    return geography.nearest_sellers(
        tables["dim_customer"], tables["raw_sellers"], centroids
    )


def approx_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products per state and overall."""
    return estimates.state_counts(_load_fact(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time per state."""
    return estimates.delivery_percentiles(_load_fact(spark, data_dir))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate daily, 30-day and cumulative distinct buyers."""
    sketch_table = Warehouse.in_scratch(spark).table("agg_daily_buyer_sketches")
    sketch_table.replace(
        estimates.daily_buyer_sketches(*_load_fact_and_buyers(spark, data_dir))
    )
    return estimates.rolling_buyers(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and sellers that account for a large share of all order lines."""
    return estimates.heavy_hitters(Tables(spark, data_dir)["raw_order_items"])


def _load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["fact_sales"]


def _load_fact_and_buyers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["fact_sales"], buyers.map_accounts_to_buyers(tables["raw_customers"])
