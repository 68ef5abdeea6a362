"""Build a compact incidence matrix of documents by word shingles for computing pairwise overlaps.

Documents with the same shingle set share one row, identified by a 64-bit `key`. Shingles unique to
one row contribute to no overlap and are dropped. Shingles that occur in exactly the same rows merge
into one `column` whose `weight` is their count, so two near-duplicates share one column instead of
hundreds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, octet_length, size

from retail_mart.llm.arrays import (
    binary_column,
    binary_values,
    find_sorted,
    list_column,
    lengths_to_offsets,
    release_memory,
    iter_row_slices,
    run_starts,
    hash_integers,
    window_hashes,
)
from retail_mart.llm.documents import keyed_texts, configure_small_batches
from retail_mart.llm.words import split_words
from retail_mart.operators.lineage import materialize
from retail_mart.session import get_shuffle_partitions

# Approximate input text size per bucket. A task sorts one bucket's shingles at a time.
BUCKET_TEXT_BYTES = 16 * 1024 * 1024

# To avoid skew, shingles that are common in a corpus sample stay with their rows instead of being
# shuffled to a single task. The selection affects only performance.
_SAMPLE_BYTES = 4 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
_COMMON_MIN_SAMPLE_COUNT = 8
_MOST_COMMON = 1 << 20
_COMMON_ROWS = 1 << 62


class IncidenceMatrix(NamedTuple):
    """A sparse document-by-shingle matrix.

    `documents`: doc_id, key (null if the text has no words), size.
    `rows`: key, size, copies.
    `cells`: key, column, weight, and `n_rows`, which orders the columns from rare to common.
    """

    documents: DataFrame
    rows: DataFrame
    cells: DataFrame


class _CommonShingles(NamedTuple):
    """Sorted hashes of common shingles and their frequency ranks (0 is the most common)."""

    shingles: np.ndarray
    places: np.ndarray


def incidence_matrix(docs: DataFrame, width: int) -> IncidenceMatrix:
    configure_small_batches(docs)
    texts = keyed_texts(docs).select("doc_id", "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    common = _find_common_shingles(texts, width, text_bytes)

    summarize = partial(_summarize_documents, width=width, common=common)
    documents = texts.mapInArrow(
        summarize, "doc_id long, key long, size long, common array<int>"
    )
    documents = materialize(documents)
    rows = (
        documents.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("size").alias("size"), count("*").alias("copies"))
    )
    common_cells = (
        documents.filter(size("common") > 0)
        .select("key", "common")
        .distinct()
        .select("key", explode("common").alias("column"))
        .withColumns({"n_rows": _COMMON_ROWS - col("column"), "weight": lit(1)})
    )

    n_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = n_partitions * max(
        round(text_bytes / BUCKET_TEXT_BYTES / n_partitions), 1
    )
    assign_buckets = partial(
        _bucket_shingles, width=width, common=common, buckets=buckets
    )
    cells = (
        texts.select("text")
        .mapInArrow(assign_buckets, "bucket int, shingles binary, keys binary")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _shared_columns, "key long, column long, n_rows long, weight long"
        )
        .unionByName(common_cells)
        .repartition("key")
        .groupBy("key", "column", "n_rows")
        .agg(F.sum("weight").alias("weight"))
    )
    return IncidenceMatrix(documents.drop("common"), rows, cells)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing A-Z.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width).view(np.int64)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                window_hashes(word_hashes[start:stop], stop - start).view(np.int64)
            )
    return sets


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def _find_common_shingles(
    texts: DataFrame, width: int, text_bytes: int
) -> _CommonShingles:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            yield pa.record_batch(
                {"shingle": np.concatenate(shingle_sets(rows["text"], width))}
            )

    fraction = min(max(_SAMPLE_BYTES / text_bytes, _MIN_SAMPLE_FRACTION), 1.0)
    top_shingles = (
        texts.sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(col("count") >= _COMMON_MIN_SAMPLE_COUNT)
        .orderBy(desc("count"), "shingle")
        .limit(_MOST_COMMON)
        .toArrow()["shingle"]
        .to_numpy()
    )
    return _CommonShingles(
        np.sort(top_shingles), np.argsort(top_shingles).astype(np.int32)
    )


def _summarize_documents(
    batches: Iterator[pa.RecordBatch], width: int, common: _CommonShingles
) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_slices(batches):
        sets = shingle_sets(rows["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        common_indices = find_sorted(common.shingles, np.concatenate(sets))
        offsets = np.searchsorted(
            np.flatnonzero(common_indices >= 0), lengths_to_offsets(sizes)
        )
        columns = {
            "doc_id": rows["doc_id"],
            "key": pa.array(_keys(sets), mask=sizes == 0),
            "size": sizes,
            "common": list_column(
                offsets, common.places[common_indices[common_indices >= 0]]
            ),
        }
        yield pa.record_batch(columns)


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, common: _CommonShingles, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles not in `common`, with their row keys, packing many per record."""
    for rows in iter_row_slices(batches):
        sets = shingle_sets(rows["text"], width)
        keys, unique_indices = np.unique(_keys(sets), return_index=True)
        shingles = np.concatenate([sets[index] for index in unique_indices])
        keys = np.repeat(keys, [len(sets[index]) for index in unique_indices])
        bucket = (shingles % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        order = order[(find_sorted(common.shingles, shingles) < 0)[order]]
        starts = run_starts(bucket[order])
        offsets = np.append(starts, len(order))
        columns = {
            "bucket": bucket[order[starts]].astype(np.int32),
            "shingles": binary_column(offsets, shingles[order]),
            "keys": binary_column(offsets, keys[order]),
        }
        yield pa.record_batch(columns)


def _shared_columns(bucket: pa.Table) -> pa.Table:
    """Return the cells for a bucket's shared shingles. A column's id is a hash of its row keys."""
    release_memory()
    entries = _repeated_entries(bucket)
    entries = entries.group_by(["shingle", "key"], use_threads=False).aggregate([])
    entries = entries.sort_by("shingle")

    keys = entries["key"].to_numpy()
    starts = run_starts(entries["shingle"].to_numpy())
    n_rows = np.diff(starts, append=len(keys))
    column_ids = np.add.reduceat(hash_integers(keys), starts).view(np.int64)
    cells = {
        "key": keys,
        "column": np.repeat(column_ids, n_rows),
        "n_rows": np.repeat(n_rows, n_rows),
    }
    shared = pa.table(cells).filter(cells["n_rows"] > 1)
    merged = shared.group_by(list(cells), use_threads=False).aggregate(
        [([], "count_all")]
    )
    return merged.rename_columns({"count_all": "weight"})


def _repeated_entries(bucket: pa.Table) -> pa.Table:
    def unpack_column(name: str) -> np.ndarray:
        return np.concatenate(
            [binary_values(chunk, np.int64) for chunk in bucket[name].chunks]
        )

    def find_duplicates(sorted_values: np.ndarray) -> pa.Array:
        return pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])

    shingles = unpack_column("shingles")
    is_repeated = pc.is_in(shingles, find_duplicates(np.sort(shingles)))
    return pa.table({"shingle": shingles, "key": unpack_column("keys")}).filter(
        is_repeated
    )
