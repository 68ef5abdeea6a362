"""ZIP code prefix normalization and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, length, lpad, radians, sin, sqrt, when

from retail_mart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
PREFIX_LENGTH = 5


def pad_zip_prefix(prefix: ColumnOrName) -> Column:
    """Left-pad a ZIP code prefix to restore leading zeros. Longer values are not truncated."""
    prefix = as_column(prefix)
    is_short = length(prefix) < PREFIX_LENGTH
    return when(is_short, lpad(prefix, PREFIX_LENGTH, "0")).otherwise(prefix)


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any input is null."""
    lat_a, lng_a, lat_b, lng_b = (
        radians(angle) for angle in (lat_a, lng_a, lat_b, lng_b)
    )
    lat_term = sin((lat_b - lat_a) / 2)
    lng_term = sin((lng_b - lng_a) / 2)
    haversine = lat_term * lat_term + cos(lat_a) * cos(lat_b) * lng_term * lng_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
