"""Geospatial analytics for customers and sellers, geocoded by zip code prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, isnull, struct, when

from retail_mart.analytics.revenue import revenue
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.geo import great_circle_km, pad_zip_prefix
from retail_mart.functions.numeric import safe_divide, coalesce_zero
from retail_mart.operators.joins import skew_safe_join, semi_join
from retail_mart.operators.nearest import nearest_sites
from retail_mart.operators.skew import HotKeys
from retail_mart.plans.reports import total_items

# Bounding box for Brazil, in degrees. Points outside it are invalid.
LATITUDE_BOUNDS = (-34, 6)
LONGITUDE_BOUNDS = (-74, -32)

NEARBY_RADIUS_KM = 50
ZIP_PREFIX_COLUMN = "zip_code_prefix"


def get_zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid as the mean of its distinct in-bounds points."""
    lat = col("geolocation_lat")
    lng = col("geolocation_lng")
    in_bounds = lat.between(*LATITUDE_BOUNDS) & lng.between(*LONGITUDE_BOUNDS)
    points = (
        raw_geolocation.filter(all_not_null("geolocation_zip_code_prefix"))
        .groupBy(
            pad_zip_prefix("geolocation_zip_code_prefix").alias(ZIP_PREFIX_COLUMN),
            when(in_bounds, lat).alias("lat"),
            when(in_bounds, lng).alias("lng"),
        )
        .count()
    )
    return (
        points.groupBy(ZIP_PREFIX_COLUMN)
        .agg(
            _deterministic_mean("lat").alias("lat"),
            _deterministic_mean("lng").alias("lng"),
            count("lat").alias("points"),
            coalesce_zero(F.sum(when(isnull("lat"), col("count")))).alias(
                "invalid_rows"
            ),
        )
        .filter(col("points") > 0)
    )


def _deterministic_mean(column: str) -> Column:
    """Average as decimal: double sums are order-dependent, and centroids must compare equal."""
    return avg(col(column).cast("decimal(22,19)")).cast("double")


def geocode_customers(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return `customer_id`, zip prefix, `lat` and `lng` for customers that can be geocoded."""
    customer_zips = customers.select(
        "customer_id", pad_zip_prefix(ZIP_PREFIX_COLUMN).alias(ZIP_PREFIX_COLUMN)
    )
    return skew_safe_join(
        customer_zips,
        centroids.select(ZIP_PREFIX_COLUMN, "lat", "lng"),
        ZIP_PREFIX_COLUMN,
    )


def geocode_sellers(raw_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return `seller_id`, zip prefix, `lat` and `lng`, using each seller's minimum prefix."""
    seller_zips = (
        raw_sellers.filter(all_not_null("seller_id"))
        .groupBy("seller_id")
        .agg(pad_zip_prefix(F.min("seller_zip_code_prefix")).alias(ZIP_PREFIX_COLUMN))
    )
    return skew_safe_join(
        seller_zips,
        centroids.select(ZIP_PREFIX_COLUMN, "lat", "lng"),
        ZIP_PREFIX_COLUMN,
    )


def with_distance(
    fact: DataFrame,
    customers: DataFrame,
    raw_sellers: DataFrame,
    centroids: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add `distance_km` from seller to customer, or null if either cannot be geocoded."""
    coords = struct("lat", "lng")
    origins = geocode_sellers(raw_sellers, centroids).select(
        "seller_id", coords.alias("origin")
    )
    destinations = geocode_customers(customers, centroids).select(
        "customer_id", coords.alias("end")
    )
    geocoded = hot_keys.join(
        hot_keys.join(fact, origins, "seller_id", "left"),
        destinations,
        "customer_id",
        "left",
    )
    distance = great_circle_km("origin.lat", "origin.lng", "end.lat", "end.lng")
    return geocoded.select(*fact.columns, distance.alias("distance_km"))


def revenue_grid(
    fact: DataFrame, customers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's one-degree grid cell, which is null if not geocoded."""
    customer_cells = geocode_customers(customers, centroids).select(
        "customer_id",
        floor("lat").cast("int").alias("cell_lat"),
        floor("lng").cast("int").alias("cell_lng"),
    )
    return (
        fact.groupBy("customer_id")
        .agg(total_items(), revenue(), F.sum("delivery_days").alias("days"))
        .join(customer_cells, "customer_id", "left")
        .groupBy("cell_lat", "cell_lng")
        .agg(
            F.sum("total_items").alias("total_items"),
            count("*").alias("total_customers"),
            revenue("revenue"),
            safe_divide(F.sum("days"), F.sum("total_items")).alias("avg_delivery_days"),
        )
    )


def distance_bands(shipments: DataFrame, band_km: int = 250) -> DataFrame:
    """Compute freight, delivery time and on-time rate by distance band from `with_distance`."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return shipments.groupBy(band.alias("band_km")).agg(
        total_items(),
        avg("distance_km").alias("avg_km"),
        safe_divide(F.sum("freight_value"), count("freight_value")).alias(
            "avg_freight"
        ),
        avg("delivery_days").alias("avg_delivery_days"),
        safe_divide(count_if("is_on_time"), count("*")).alias("on_time_share"),
    )


def nearest_sellers(
    customers: DataFrame, raw_sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Find each customer's nearest seller and count sellers within 50 km, once per zip prefix."""
    customer_zips = customers.select(
        "customer_id", pad_zip_prefix(ZIP_PREFIX_COLUMN).alias("point")
    )
    zip_points = centroids.select(col(ZIP_PREFIX_COLUMN).alias("point"), "lat", "lng")
    query_points = semi_join(zip_points, customer_zips, "point")
    seller_sites = geocode_sellers(raw_sellers, centroids).withColumnRenamed(
        "seller_id", "site"
    )
    nearest_by_zip = query_points.join(
        nearest_sites(query_points, seller_sites, NEARBY_RADIUS_KM), "point", "left"
    )
    return skew_safe_join(customer_zips, nearest_by_zip, "point").select(
        "customer_id",
        col("site").alias("seller_id"),
        "distance_km",
        coalesce_zero("sites_within").alias("sellers_within_50km"),
    )
