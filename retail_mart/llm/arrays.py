"""Small numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of the text that they describe.
SLICE_BYTES = 2 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def release_memory() -> None:
    """Hand back what earlier tasks freed. A reused worker would keep the peaks of both pools."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive spans of items, none of which exceeds `limit` by more than its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    columns: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same whole texts in portions of about `limit` bytes. Null becomes the empty text."""
    release_memory()
    for texts in columns:
        for span in _text_spans(texts, limit):
            yield texts[span].fill_null("")


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in portions whose column `text` holds about `limit` bytes."""
    release_memory()
    for batch in batches:
        for span in _text_spans(batch["text"], limit):
            yield batch[span]


def _text_spans(texts: pa.Array, limit: int) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The first position of each run of equal values."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment along the first axis; that of an empty segment is 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The bytes of each segment of the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_values(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """The bytes of all rows, read as numbers."""
    (joined,) = pc.binary_join(
        list_column([0, len(column)], column), pa.scalar(b"", column.type)
    )
    return np.frombuffer(joined.as_buffer(), dtype)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer. Different integers have different hashes."""
    hashes = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return combined


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value among the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    positions = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[positions] == wanted, positions, -1)
