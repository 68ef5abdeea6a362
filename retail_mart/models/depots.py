"""Depot site selection using weighted k-means over customer locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    desc,
    lit,
    zip_with,
)

from retail_mart import schemas
from retail_mart.analytics.geography import ZIP_PREFIX_COLUMN
from retail_mart.functions.geo import pad_zip_prefix
from retail_mart.operators.frames import create_local_df
from retail_mart.operators.lineage import materialize
from retail_mart.schemas import BIGINT, DOUBLE, INT

CENTRES_SCHEMA = schemas.columns(centre=INT, lat=DOUBLE, lng=DOUBLE, customers=BIGINT)


def fit_demand_centres(
    customers: DataFrame,
    zip_centroids: DataFrame,
    num_depots: int = 8,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster zip prefixes weighted by customer count, initializing from the largest prefixes.

    MLlib's k-means initializes randomly; deterministic initialization makes the result
    reproducible. Each iteration runs one aggregation, which returns one row per centre.
    """
    prefix = pad_zip_prefix(ZIP_PREFIX_COLUMN).alias(ZIP_PREFIX_COLUMN)
    weights = customers.groupBy(prefix).agg(count("*").alias("weight"))
    points = materialize(
        zip_centroids.join(weights, ZIP_PREFIX_COLUMN).select(
            ZIP_PREFIX_COLUMN, "lat", "lng", "weight"
        )
    )
    centres = [
        (row.lat, row.lng)
        for row in points.orderBy(desc("weight"), ZIP_PREFIX_COLUMN).take(num_depots)
    ]

    cluster_sizes = {}
    for _ in range(max_iterations if centres else 0):
        clusters = points.groupBy(_nearest_centre_index(centres)).agg(
            F.sum("weight"), _weighted_mean("lat"), _weighted_mean("lng")
        )
        new_centres, cluster_sizes = list(centres), {}
        for index, weight, lat, lng in clusters.collect():
            new_centres[index], cluster_sizes[index] = (lat, lng), weight
        if new_centres == centres:
            break
        centres = new_centres
    rows = [
        (index + 1, *centre, cluster_sizes.get(index, 0))
        for index, centre in enumerate(centres)
    ]
    return create_local_df(customers.sparkSession, rows, CENTRES_SCHEMA)


def _nearest_centre_index(centres: list[tuple[float, float]]) -> Column:
    """Return the index of the nearest centre, breaking ties by lowest index."""

    def squared_distance(lat: Column, lng: Column) -> Column:
        delta_lat = col("lat") - lat
        delta_lng = col("lng") - lng
        return delta_lat * delta_lat + delta_lng * delta_lng

    lats, lngs = (lit(list(axis)) for axis in zip(*centres))
    distances = zip_with(lats, lngs, squared_distance)
    return array_position(distances, array_min(distances)) - 1


def _weighted_mean(column: str) -> Column:
    return F.sum(col(column) * col("weight")) / F.sum("weight")
