"""Exact near-duplicate detection for embeddings using cosine similarity.

Unit vectors are rotated onto their principal axes to concentrate energy in the leading dimensions.
The remainder of a partial dot product is bounded by the product of the two suffix norms, so each
tile prunes vectors whose upper bound falls below the threshold. The few remaining candidates are
compared in double precision.

Vectors are range-partitioned into blocks along the first axis, and blocks that are too far apart
are never compared. Without a dominant direction, the projections span a narrow range, few block
pairs are skipped, and the cost is quadratic in the number of vectors.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from retail_mart.llm.arrays import list_values
from retail_mart.llm.documents import BROADCAST_BYTES
from retail_mart.llm.links import (
    TILE_EDGES_SCHEMA,
    TileEdges,
    get_tile_row_indices,
    with_connected_components,
)
from retail_mart.operators.frames import create_empty_df
from retail_mart.operators.joins import broadcast_if_small
from retail_mart.operators.lineage import materialize
from retail_mart.operators.running import running_totals
from retail_mart.session import get_shuffle_partitions

# Maximum vector components per block. Block pairs are compared in square tiles of TILE_ROWS.
BLOCK_VALUES = 1 << 21
TILE_ROWS = 1024

# Fractions of the dimensions after which the upper bound is checked.
_PRUNING_FRACTIONS = (1 / 4, 1 / 2)
# Bounds use single precision, so prune only candidates that miss the threshold by more than this.
_BOUND_TOLERANCE = 1e-3


def cluster_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, connecting pairs with cosine similarity >= `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and
    `kept`, which is true for that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no edges.
    Vectors of different lengths never match. Rows with duplicate ids are treated as separate
    vectors, and rows with null ids are dropped. Empty input returns no rows. Other columns are
    ignored.
    """
    embedding = col("embedding")
    keyed_vectors = vectors.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("vec_id"),
        when(_is_finite_nonzero(embedding), xxhash64(embedding)).alias("key"),
        embedding,
    )
    unique_vectors = (
        keyed_vectors.filter(col("key").isNotNull()).groupBy("key", "embedding").count()
    )
    unique_vectors = materialize(unique_vectors.withColumnRenamed("count", "copies"))

    edges = create_empty_df(vectors.sparkSession, StructType.fromDDL(TILE_EDGES_SCHEMA))
    counts_by_dim = (
        unique_vectors.groupBy(size(embedding)).count().filter(col("count") > 1)
    )
    for num_dims, num_vectors in counts_by_dim.collect():
        same_dim_vectors = unique_vectors.filter(size(embedding) == num_dims)
        edges = edges.union(_links(same_dim_vectors, num_vectors, num_dims, threshold))
    clusters = with_connected_components(
        materialize(keyed_vectors.drop("embedding")), "vec_id", edges
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def principal_axes(vectors: DataFrame, num_dims: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending energy.

    The vectors are not mean-centred, because the transform must preserve their dot products.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((num_dims, num_dims))
        for batch in batches:
            unit_vectors = _unit_vectors(batch["embedding"])
            gram_matrix += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(gram_matrix))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram_matrix.ravel()[flat_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_second_moments, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros((num_dims, num_dims))
    matrix.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(matrix, "L").eigenvectors[:, ::-1].copy()


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _links(
    vectors: DataFrame, num_vectors: int, num_dims: int, threshold: float
) -> DataFrame:
    axes = principal_axes(vectors, num_dims)
    first_axis = axes[:, 0]

    @arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(_unit_vectors(embeddings) @ first_axis)

    projected = vectors.withColumn("lead", project_onto_first_axis("embedding"))
    projected = running_totals(projected, [], ["lead", "key"], {"place": lit(1)})
    # Vectors are replicated per block, so use the largest blocks that still give every task a pair.
    target_blocks = isqrt(2 * get_shuffle_partitions(vectors.sparkSession))
    block_rows = max(
        min(BLOCK_VALUES // num_dims, ceil(num_vectors / target_blocks)), TILE_ROWS
    )
    blocks = materialize(
        projected.withColumn("block", expr(f"(place - 1) DIV {block_rows}"))
    )

    block_ranges = broadcast_if_small(
        _candidate_block_ranges(blocks, threshold), BROADCAST_BYTES
    )
    replicated = blocks.join(block_ranges, "block").withColumn(
        "other", explode(sequence("first", "last"))
    )
    replicated = replicated.select(
        least("block", "other").alias("left_block"),
        greatest("block", "other").alias("right_block"),
        *("block", "key", "copies", "embedding"),
    )
    return replicated.groupBy("left_block", "right_block").applyInArrow(
        lambda block_pair: _compare_blocks(block_pair, axes, threshold),
        TILE_EDGES_SCHEMA,
    )


def _candidate_block_ranges(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the `first` and `last` block that may contain a match for each `block`."""
    max_distance = np.sqrt(max(2 - 2 * threshold, 0)) + _BOUND_TOLERANCE
    block_bounds = (
        blocks.groupBy("block")
        .agg(F.min("lead"), F.max("lead"))
        .toArrow()
        .sort_by("block")
    )
    block_ids, low, high = (column.to_numpy() for column in block_bounds.columns)
    first = np.searchsorted(high, low - max_distance)
    last = np.searchsorted(low, high + max_distance, "right") - 1
    block_ranges = pa.table({"block": block_ids, "first": first, "last": last})
    return blocks.sparkSession.createDataFrame(block_ranges)


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = list_values(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_blocks(
    block_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    unit_vectors = _unit_vectors(block_pair["embedding"])
    bound_factors = _steps((unit_vectors @ axes).astype(np.float32))
    left, right = get_tile_row_indices(block_pair)
    is_same_block = np.array_equal(left, right)

    edges = TileEdges(block_pair)
    for rows, columns in product(_split_into_tiles(left), _split_into_tiles(right)):
        if is_same_block and rows[0] > columns[0]:
            continue
        rows, columns = _prune_candidates(
            rows, columns, bound_factors, threshold - _BOUND_TOLERANCE
        )
        is_match = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        row_idx, col_idx = np.nonzero(
            is_match & (rows[:, None] < columns) if is_same_block else is_match
        )
        edges.add(rows[row_idx], columns[col_idx])
    return edges.table()


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(TILE_ROWS, len(rows), TILE_ROWS))


def _steps(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (left, right) factors whose products sum to successively tighter cosine upper bounds.

    Each step adds its own dimensions and the new suffix norm term, and subtracts the previous term.
    """
    stops = sorted(
        {max(round(fraction * rotated.shape[1]), 1) for fraction in _PRUNING_FRACTIONS}
    )
    bound_factors, prev_norms = [], np.zeros(len(rotated), np.float32)
    for start, stop in pairwise([0, *stops]):
        segment, suffix_norms = rotated[:, start:stop], np.linalg.norm(
            rotated[:, stop:], axis=1
        )
        bound_factors.append(
            tuple(
                np.column_stack([segment, suffix_norms, sign * prev_norms])
                for sign in (1, -1)
            )
        )
        prev_norms = suffix_norms
    return bound_factors


def _prune_candidates(
    rows: np.ndarray,
    columns: np.ndarray,
    bound_factors: list[tuple[np.ndarray, np.ndarray]],
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively prune a tile to the vectors whose upper bound is at least `min_cosine`."""
    bounds = None
    for left, right in bound_factors:
        delta = left[rows] @ right[columns].T
        bounds = delta if bounds is None else bounds + delta
        is_candidate = bounds.max(axis=1, initial=-np.inf) >= min_cosine
        rows = rows[is_candidate]
        bounds = bounds[is_candidate]
        is_candidate = bounds.max(axis=0, initial=-np.inf) >= min_cosine
        columns = columns[is_candidate]
        bounds = bounds[:, is_candidate]
    return rows, columns
