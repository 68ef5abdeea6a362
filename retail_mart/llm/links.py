"""Build duplicate clusters from per-tile similarity edges without shuffling the matched pairs.

Identical items share a `key` and are compared once. A tile emits one row per matched key, with the
number of items it matches in that tile and the minimum key of its tile-local connected component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.components import connected_components
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize

TILE_EDGES_SCHEMA = "key long, least_key long, links long"


def get_tile_row_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's `left_block` and of its `right_block`."""
    blocks = tile["block"].to_numpy()
    return [
        np.flatnonzero(blocks == tile[f"{side}_block"][0].as_py())
        for side in ("left", "right")
    ]


class TileEdges:
    """Tracks degrees and components (union-find) for a tile with `key` and `copies` columns."""

    def __init__(self, tile: pa.Table):
        self._keys = tile["key"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._links = np.zeros(len(tile), np.int64)
        self._roots = np.arange(len(tile))

    def add(self, one: np.ndarray, other: np.ndarray) -> None:
        """Add edges between pairs of row indices. No pair may be repeated, in either direction."""
        np.add.at(self._links, one, self._copies[other])
        np.add.at(self._links, other, self._copies[one])
        roots = self._roots
        while (needs_union := roots[one] != roots[other]).any():
            one = roots[one[needs_union]]
            other = roots[other[needs_union]]
            np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        min_keys = self._keys.copy()
        np.minimum.at(min_keys, self._roots, self._keys)
        columns = {
            "key": self._keys,
            "least_key": min_keys[self._roots],
            "links": self._links,
        }
        return pa.table(columns).filter(self._links > 0)


def with_connected_components(
    items: DataFrame, id_column: str, tile_edges: DataFrame
) -> DataFrame:
    """Replace `key` with `n_links` and `component_id`, the minimum id in the item's component.

    Items with the same key are connected to each other. Items with a null key are singletons.
    """
    tile_edges = materialize(tile_edges)
    roots = connected_components(tile_edges, "key", "least_key").toDF("key", "root")
    keys = (
        items.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(id_column).alias("least_id"), count("*").alias("copies"))
        .join(
            tile_edges.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(roots, "key", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce_zero("links"))
        .filter(col("n_links") > 0)
        .select("key", "least_id", "n_links", coalesce("root", "key").alias("root"))
    )
    keys = materialize(keys)
    component_ids = keys.groupBy("root").agg(F.min("least_id").alias("component_id"))
    clusters = skew_safe_join(keys, component_ids, "root").select(
        "key", "n_links", "component_id"
    )
    defaults = {
        "n_links": coalesce_zero("n_links"),
        "component_id": coalesce("component_id", id_column),
    }
    return (
        skew_safe_join(items, clusters, "key", "left").withColumns(defaults).drop("key")
    )
