"""Model entry points, each taking a Spark session and an extract or warehouse directory.

Fitted models and their metrics are written to new folders under the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from retail_mart.analytics.buyers import with_buyer_id
from retail_mart.analytics.geography import get_zip_centroids
from retail_mart.models import categories, delivery, depots, forecast, recommendations
from retail_mart.plans.tables import Tables
from retail_mart.scratch import new_folder
from retail_mart.sources.warehouse import Warehouse


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight depot sites found by clustering customer locations."""
    tables = Tables(spark, data_dir)
    zip_centroids = get_zip_centroids(tables["raw_geolocation"])
    return depots.fit_demand_centres(tables["dim_customer"], zip_centroids)


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted delivery time for each holdout order."""
    folder = new_folder(spark, "delivery-days")
    return delivery.predict_delivery_days(
        _build_checkout_features(spark, data_dir), folder
    ).predictions


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of late delivery for each holdout order."""
    folder = new_folder(spark, "late-delivery")
    return delivery.predict_late_delivery(
        _build_checkout_features(spark, data_dir), folder
    ).predictions


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted category for every product, including uncategorized ones."""
    tables = Tables(spark, data_dir)
    folder = new_folder(spark, "categories")
    table_names = ["dim_product", "raw_products", "raw_order_items"]
    return categories.impute_categories(
        *(tables[name] for name in table_names), folder
    ).predictions


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily revenue per state, alongside the actuals."""
    fact = Tables(spark, data_dir)["fact_sales"]
    return forecast.forecast_revenue(fact, new_folder(spark, "forecast")).predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ten recommendations per buyer, excluding products already purchased."""
    tables = Tables(spark, data_dir)
    folder = new_folder(spark, "recommendations")
    sales = with_buyer_id(tables["fact_sales"], tables["raw_customers"])
    table = Warehouse.in_scratch(spark).table("agg_product_recommendations")
    return recommendations.recommend_products(sales, table, folder).predictions


def _build_checkout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    table_names = ["fact_sales", "raw_orders", "dim_customer", "raw_sellers"]
    zip_centroids = get_zip_centroids(tables["raw_geolocation"])
    input_dfs = [tables[name] for name in table_names]
    return delivery.checkout_features(*input_dfs, zip_centroids, tables.hot_keys())
