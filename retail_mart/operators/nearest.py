"""Exact geospatial nearest-neighbour search and radius counts, without a cross join.

Sites are indexed in a hierarchical grid, which each point traverses with one join per level. The
bounding box of a cell's sites gives lower and upper bounds on their distance. A cell is expanded
only if it may contain the nearest site or intersects the radius boundary. Cells entirely inside
the radius are counted without being expanded, which keeps dense areas cheap.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

from retail_mart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.session import get_shuffle_partitions

# Cell sizes in degrees. Each evenly divides the previous one, and the first covers the globe.
CELL_DEGREES = [512, 8, 2, 1 / 2, 1 / 8, 1 / 32]

# Grids with cells this size or larger have at most 260,000 cells, which bounds the broadcast size.
BROADCAST_DEGREES = 1 / 2

# Pads the distance bounds by about 6 mm on the ground, so rounding never prunes a valid candidate.
_EPSILON = 1e-9
_AXES = "xyz"


def nearest_sites(points: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return each point's nearest `site`, its `distance_km`, and the `sites_within` the radius.

    `points` needs a unique `point` column and `sites` a `site` column; both need `lat` and `lng`.
    Ties are broken by the smallest `site`. The result is empty if there are no sites.
    """
    locations = sites.groupBy("lat", "lng").agg(
        F.min("site").alias("site"), count("*").alias("sites")
    )
    locations = materialize(_with_unit_sphere_coords(locations))
    chord_radius = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)

    # Each point fans out into many rows, so repartition explicitly even if the input is small.
    num_partitions = get_shuffle_partitions(points.sparkSession)
    frontier = _with_unit_sphere_coords(
        points.repartition(num_partitions, "point")
    ).withColumns(
        {"cell": _cell_id(CELL_DEGREES[0]), "on_edge": lit(True), "counted": lit(0)}
    )
    for parent_degrees, child_degrees in zip(CELL_DEGREES, CELL_DEGREES[1:]):
        boxes = _build_bounding_boxes(locations, parent_degrees, child_degrees)
        if child_degrees >= BROADCAST_DEGREES:
            boxes = broadcast(boxes)
        frontier = _refine_frontier(frontier, boxes, chord_radius)

    leaves = locations.select(
        _cell_id(CELL_DEGREES[-1]).alias("cell"),
        "site",
        "sites",
        struct("lat", "lng").alias("at"),
    )
    sites_in_radius = when(
        col("on_edge") & (col("distance_km") <= radius_km), col("sites")
    )
    return (
        skew_safe_join(frontier, leaves, "cell")
        .withColumn("distance_km", great_circle_km("lat", "lng", "at.lat", "at.lng"))
        .groupBy("point")
        .agg(
            F.min(struct("distance_km", "site")).alias("nearest"),
            (F.max("counted") + coalesce_zero(F.sum(sites_in_radius))).alias(
                "sites_within"
            ),
        )
        .select("point", "nearest.site", "nearest.distance_km", "sites_within")
    )


def _with_unit_sphere_coords(df: DataFrame) -> DataFrame:
    """Add unit-sphere `x`, `y` and `z`. Chord length increases with great-circle distance."""
    lat, lng = radians("lat"), radians("lng")
    x = cos(lat) * cos(lng)
    y = cos(lat) * sin(lng)
    z = sin(lat)
    return df.withColumns({"x": x, "y": y, "z": z})


def _cell_id(degrees: float) -> Column:
    row = floor((col("lat") + 90) / degrees)
    column = floor((col("lng") + 180) / degrees)
    return shiftleft(row, 32) + column


def _build_bounding_boxes(
    locations: DataFrame, parent_degrees: float, child_degrees: float
) -> DataFrame:
    return locations.groupBy(
        _cell_id(parent_degrees).alias("cell"), _cell_id(child_degrees).alias("child")
    ).agg(
        F.sum("sites").alias("sites"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )


def _refine_frontier(
    frontier: DataFrame, boxes: DataFrame, chord_radius: float
) -> DataFrame:
    """Descend to child cells that may contain the nearest site or intersect the radius boundary."""
    offsets = [(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}")) for a in _AXES]
    cell_bounds = skew_safe_join(frontier, boxes, "cell").withColumns(
        {
            "near": _vector_norm([greatest(*pair, lit(0.0)) for pair in offsets])
            - _EPSILON,
            "far": _vector_norm([least(*pair) for pair in offsets]) + _EPSILON,
        }
    )
    point_window = Window.partitionBy("point")
    is_inside = col("on_edge") & (col("far") < chord_radius)
    sites_inside = F.sum(when(is_inside, col("sites"))).over(point_window)
    flagged_cells = cell_bounds.withColumns(
        {
            "may_be_nearest": col("near") <= F.min("far").over(point_window),
            "counted": col("counted") + coalesce_zero(sites_inside),
            "on_edge": col("on_edge") & ~is_inside & (col("near") <= chord_radius),
            "cell": col("child"),
        }
    )
    return flagged_cells.filter(col("may_be_nearest") | col("on_edge")).select(
        frontier.columns
    )


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
