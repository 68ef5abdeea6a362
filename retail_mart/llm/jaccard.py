"""Exact n-gram Jaccard self-join, computed as a block-sparse product of the incidence matrix.

Candidates are found by prefix filtering. With columns ordered by ascending frequency, a row's
prefix consists of the columns at which its remaining weight can still meet the threshold. The first
shared column of two matching rows lies in both prefixes, so rows with an empty prefix cannot match.
Each remaining row is a member of the group for its most frequent prefix column. It is also
replicated as a probe row (`is_guest`) to every higher-frequency group in which some row shares a
prefix column with it and has a compatible size. Member and probe rows are split into blocks, and
each member block is multiplied with every block in its group.

Shingles and sets are compared by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
)

from retail_mart.llm.arrays import (
    list_offsets,
    list_values,
    lengths_to_offsets,
    concat_ranges,
    split_by_size,
)
from retail_mart.llm.documents import BROADCAST_BYTES, nest_rows, unnest_rows
from retail_mart.llm.links import (
    TILE_EDGES_SCHEMA,
    TileEdges,
    get_tile_row_indices,
    with_connected_components,
)
from retail_mart.llm.shingles import IncidenceMatrix, incidence_matrix
from retail_mart.operators.components import connected_components
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join
from retail_mart.operators.lineage import materialize, materialize_as_parquet
from retail_mart.operators.ranking import first_per_key

# Target rows per block. Blocks have fewer rows if they would otherwise exceed BLOCK_CELLS.
BLOCK_ROWS = 1024
BLOCK_CELLS = 512 * 1024

# For groups with at least this many blocks, it is cheaper to find connected components first.
CROWDED_BLOCKS = 8

_PAIRS_PER_BATCH = 1 << 20
_DENSE_COLUMNS_PER_BATCH = 512
# Dense multiplication is cheaper for columns shared by more than this fraction of a tile's pairs.
_DENSITY_THRESHOLD = 1 / 128


def cluster_by_jaccard(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, count_links: bool = True
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and,
    if `count_links` is set, `n_links`. Counting is quadratic in the size of the largest group of
    distinct near-duplicates. Without it, block pairs already known to be connected are skipped.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `width`
    words forms a single shingle. Null or blank text has no shingles and no edges. Rows with
    duplicate ids are treated as separate documents, and rows with null ids are dropped. Empty
    input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_ratio = Fraction(threshold).limit_denominator(10_000)
    matrix = incidence_matrix(docs, width)
    rows = materialize_as_parquet(
        _assign_groups(materialize(_rows_with_prefix(matrix, min_ratio)))
    )
    edges = (
        _find_all_edges(rows, min_ratio)
        if count_links
        else _find_connecting_edges(rows, min_ratio)
    )
    clusters = with_connected_components(matrix.documents, "doc_id", edges)
    clusters = clusters.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the full row with the minimum id in each cluster from `cluster_by_jaccard`.

    If several rows share that id, keep the one whose text sorts first. Rows with null ids are
    always kept.
    """
    clusters = cluster_by_jaccard(docs, threshold, width, count_links=False)
    is_canonical = F.max(col("doc_id") == col("component_id"))
    id_stats = clusters.groupBy("doc_id").agg(
        is_canonical.alias("stays"), count("*").alias("rows")
    )
    duplicate_ids = id_stats.filter(~col("stays") | (col("rows") > 1)).select(
        "doc_id", "stays"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, BROADCAST_BYTES)

    nested = nest_rows(docs, "doc_id")
    tied_rows = nested.join(duplicate_ids.filter("stays"), "doc_id", "semi")
    deduplicated = first_per_key(tied_rows, ["doc_id"], ["row.text", to_json("row")])
    return unnest_rows(
        nested.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
    )


def _meets_threshold(part, whole, min_ratio: Fraction):
    """Check whether `part / whole >= min_ratio` for integer columns or arrays."""
    return part * min_ratio.denominator >= whole * min_ratio.numerator


def _rows_with_prefix(matrix: IncidenceMatrix, min_ratio: Fraction) -> DataFrame:
    suffix_window = Window.partitionBy("key").orderBy(
        desc("n_rows"), "weight", "column"
    )
    in_prefix = _meets_threshold(col("weight_left"), col("size"), min_ratio)
    cells = collect_list(struct("column", "weight"))
    return (
        matrix.cells.withColumn("weight_left", F.sum("weight").over(suffix_window))
        .join(matrix.rows, "key")
        .groupBy("key", "size", "copies")
        .agg(
            cells["column"].alias("columns"),
            cells["weight"].alias("weights"),
            collect_list(when(in_prefix, col("column"))).alias("prefix"),
        )
        .filter(size("prefix") > 0)
    )


def _assign_groups(rows: DataFrame) -> DataFrame:
    """Assign each row a `group` and drop prefix columns that appear in no other row's prefix."""
    prefixes = rows.select("key", explode("prefix").alias("column"))
    shared_columns = prefixes.groupBy("column").count().filter(col("count") > 1)
    groups = (
        skew_safe_join(prefixes, shared_columns, "column")
        .groupBy("key")
        .agg(
            F.max(_group_sort_key("column")).alias("group"),
            collect_list("column").alias("prefix"),
        )
    )
    return rows.drop("prefix").join(groups, "key").withColumn("connected", lit(False))


def _group_sort_key(name: str) -> Column:
    """Build a struct that orders groups by frequency, breaking ties on the given column."""
    return struct("count", col(name).alias("name"))


def _find_all_edges(rows: DataFrame, min_ratio: Fraction) -> DataFrame:
    probe_rows = rows.drop("group").join(_find_candidate_groups(rows, min_ratio), "key")
    blocks = _assign_blocks(rows, probe_rows)
    is_member = ~col("is_guest")
    first = when(is_member & col("connected"), col("member_blocks")).otherwise(0)
    last = col("member_blocks") + when(is_member, col("guest_blocks")).otherwise(0) - 1
    return _multiply_blocks(
        blocks.filter(first <= last), sequence(first, last), min_ratio
    )


def _find_connecting_edges(rows: DataFrame, min_ratio: Fraction) -> DataFrame:
    """Find a subset of edges that yields the same connected components as the full edge set.

    In oversized groups, each block is first compared only with its two adjacent blocks. Each large
    component found becomes a `connected` group, whose members are compared only with probe rows.
    """
    large_group_rows = rows.filter(col("group.count") >= CROWDED_BLOCKS * BLOCK_ROWS)
    if large_group_rows.isEmpty():
        return _find_all_edges(rows, min_ratio)
    adjacent_blocks = array(col("block") - 1, col("block") + 1)
    seed_edges = materialize(
        _multiply_blocks(
            _assign_blocks(large_group_rows, large_group_rows.limit(0)),
            adjacent_blocks,
            min_ratio,
        )
    )
    roots = connected_components(seed_edges, "key", "least_key").toDF("key", "root")
    large_components = roots.groupBy("root").count().filter(col("count") >= BLOCK_ROWS)
    components = skew_safe_join(roots, large_components, "root").select(
        "key", _group_sort_key("root").alias("component")
    )
    regrouped = skew_safe_join(rows, components, "key", "left").withColumns(
        {"group": coalesce("component", "group"), "connected": isnotnull("component")}
    )
    return seed_edges.union(
        _find_all_edges(materialize_as_parquet(regrouped.drop("component")), min_ratio)
    )


def _find_candidate_groups(rows: DataFrame, min_ratio: Fraction) -> DataFrame:
    """Pair each `key` with every higher-frequency `group` that may contain a match for it."""
    prefixes = rows.select("key", "size", "group", explode("prefix").alias("column"))
    size_bounds = prefixes.groupBy("column", col("group").alias("host")).agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    return (
        skew_safe_join(prefixes, size_bounds, "column")
        .filter(col("host") > col("group"))
        .filter(_meets_threshold(col("size"), col("least"), min_ratio))
        .filter(_meets_threshold(col("most"), col("size"), min_ratio))
        .select("key", col("host").alias("group"))
        .distinct()
    )


def _assign_blocks(member_rows: DataFrame, probe_rows: DataFrame) -> DataFrame:
    """Assign each row a `block` in its group, numbering `member_blocks` before `guest_blocks`."""
    is_probe = col("is_guest")
    rows = member_rows.withColumn("is_guest", lit(False))
    rows = materialize(
        rows.unionByName(probe_rows.withColumn("is_guest", lit(True))).drop("prefix")
    )
    block_fraction = greatest(size("columns") / BLOCK_CELLS, lit(1 / BLOCK_ROWS))
    block_counts = rows.groupBy("group").agg(
        ceil(F.sum(when(is_probe, 0).otherwise(block_fraction))).alias("member_blocks"),
        ceil(F.sum(when(is_probe, block_fraction).otherwise(0))).alias("guest_blocks"),
    )
    probe_block = col("member_blocks") + pmod("key", "guest_blocks")
    block = when(is_probe, probe_block).otherwise(pmod("key", "member_blocks"))
    return skew_safe_join(rows, block_counts, "group").withColumn("block", block)


def _multiply_blocks(
    rows: DataFrame, other_blocks: Column, min_ratio: Fraction
) -> DataFrame:
    """Replicate each row to the tiles pairing its block with `other_blocks`, then find edges."""
    replicated = rows.withColumn("other", explode(other_blocks)).select(
        "group",
        least("block", "other").alias("left_block"),
        greatest("block", "other").alias("right_block"),
        *("block", "key", "size", "copies", "columns", "weights"),
    )
    tiles = replicated.groupBy("group", "left_block", "right_block")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, min_ratio), TILE_EDGES_SCHEMA
    )


class _SparseBlock(NamedTuple):
    """A binary matrix with `height` rows in compressed sparse column (CSC) format."""

    height: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)))
        matrix[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def _find_tile_edges(tile: pa.Table, min_ratio: Fraction) -> pa.Table:
    column_ids, columns = np.unique(list_values(tile["columns"]), return_inverse=True)
    weights = np.zeros(len(column_ids))
    weights[columns] = list_values(tile["weights"])
    offsets, (left, right) = list_offsets(tile["columns"]), get_tile_row_indices(tile)
    blocks = (_block(side, offsets, columns, len(column_ids)) for side in (left, right))
    overlaps = _weighted_overlap(*blocks, weights)

    sizes = tile["size"].to_numpy()
    # Jaccard similarity >= t requires an overlap of at least t / (1 + t) times the summed sizes.
    is_match = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right], min_ratio / (1 + min_ratio)
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    edges = TileEdges(tile)
    edges.add(left[left_idx], right[right_idx])
    return edges.table()


def _block(
    row_indices: np.ndarray, offsets: np.ndarray, columns: np.ndarray, width: int
) -> _SparseBlock:
    lengths = np.diff(offsets)[row_indices]
    columns = columns[concat_ranges(offsets[row_indices], lengths)]
    rows = np.repeat(np.arange(len(row_indices)), lengths)[np.argsort(columns)]
    counts = np.bincount(columns, minlength=width)
    return _SparseBlock(len(row_indices), rows, lengths_to_offsets(counts), counts)


def _weighted_overlap(
    left: _SparseBlock, right: _SparseBlock, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the columns shared by each pair of left and right rows."""
    overlaps = np.zeros((left.height, right.height))
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > overlaps.size * _DENSITY_THRESHOLD

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        columns = dense_columns[start : start + _DENSE_COLUMNS_PER_BATCH]
        overlaps += (left.dense(columns) * weights[columns]) @ right.dense(columns).T

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for span in split_by_size(pair_counts[sparse_columns], _PAIRS_PER_BATCH):
        columns = np.repeat(sparse_columns[span], left.counts[sparse_columns[span]])
        right_counts = right.counts[columns]
        left_rows = np.repeat(left.rows_of(sparse_columns[span]), right_counts)
        flat_indices = left_rows * right.height + right.rows_of(columns)
        np.add.at(
            overlaps.ravel(), flat_indices, np.repeat(weights[columns], right_counts)
        )
    return overlaps
