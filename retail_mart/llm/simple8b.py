"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word are a selector that determines how ids are packed into the other 60, with
the first id in the lowest bits. Words never span blocks of `BLOCK_IDS` ids, so each block can be
decoded independently.

Selector 0 is an escape for outliers. A rare wide id among narrow ones is packed as 0 and restored
by an escape word at the end of its block: bits 0-31 hold the id, and bits 32-59 hold its distance
from the end of the block.
"""

import numpy as np

from retail_mart.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024
WORD_TYPE = np.dtype("<u8")

# Ids per word and bits per id, indexed by selector.
COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 0

# Escape ids wider than this multiple of the block's mean bit width, unless the block has too many.
_ESCAPE_WIDTH_RATIO = 3
_MAX_ESCAPES = 16


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids, returning the packed words and the word count of each block."""
    if not len(ids):
        return np.empty(0, WORD_TYPE), np.empty(0, np.int64)
    block_starts = np.arange(0, len(ids), BLOCK_IDS)
    block_stops = np.minimum(block_starts + BLOCK_IDS, len(ids))
    widths = np.frexp(ids)[1].astype(np.uint8)
    outlier_indices = _rare_wide_ids(widths, block_starts, block_stops)
    distances = block_stops[outlier_indices // BLOCK_IDS] - outlier_indices
    escape_words = (distances << 32 | ids[outlier_indices]).astype(WORD_TYPE)

    values = ids.astype(WORD_TYPE)
    values[outlier_indices] = widths[outlier_indices] = 0
    best_selectors = _densest_selectors(widths)
    starts = _word_starts(best_selectors, block_starts, block_stops)
    selectors = best_selectors[starts]
    words = np.empty(len(starts), WORD_TYPE)
    for selector, word_indices, shifts in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, WORD_TYPE)
        for slot, shift in enumerate(shifts):
            packed |= values[slot:][offsets] << shift
        words[word_indices] = packed

    block_indices = np.concatenate([starts, outlier_indices]) // BLOCK_IDS
    sort_order = np.argsort(block_indices, kind="stable")
    return np.concatenate([words, escape_words])[sort_order], np.bincount(block_indices)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any number of complete blocks into ids."""
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(np.take(COUNTS, selectors))
    ids = np.empty(starts[-1], "<u4")
    for selector, word_indices, shifts in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot, shift in enumerate(shifts):
            ids[slot:][offsets] = (packed >> shift) & ((1 << WIDTHS[selector]) - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    ids[starts[escapes] - (words[escapes] >> 32).astype(np.int64)] = (
        words[escapes] & 0xFFFFFFFF
    )
    return ids


def _group_by_selector(selectors: np.ndarray):
    """Yield each selector in use, the indices of its words, and the bit shift of each slot."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        shifts = [slot * WIDTHS[selector] for slot in range(COUNTS[selector])]
        yield selector, np.flatnonzero(selectors == selector), shifts


def _rare_wide_ids(
    widths: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    sizes = stops - starts
    thresholds = (
        _ESCAPE_WIDTH_RATIO * np.add.reduceat(widths, starts, dtype=np.int64) // sizes
    )
    outlier_indices = np.flatnonzero(
        widths > np.repeat(thresholds.astype(np.uint8), sizes)
    )
    block_indices = outlier_indices // BLOCK_IDS
    return outlier_indices[np.bincount(block_indices)[block_indices] <= _MAX_ESCAPES]


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids within the block."""
    sentinel = np.iinfo(np.uint8).max
    max_widths = np.pad(widths, (0, -len(widths) % BLOCK_IDS), constant_values=sentinel)
    max_widths = max_widths.reshape(-1, BLOCK_IDS)
    best_selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    # If a selector fits, so do all sparser ones, so counting those that fit gives the densest.
    for selector in range(len(COUNTS) - 2, ESCAPE, -1):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= WIDTHS[selector]
    return best_selectors.ravel()[: len(widths)]


def _word_starts(
    best_selectors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    counts = np.array(COUNTS)
    is_start = np.zeros(len(best_selectors), bool)
    while len(starts):
        is_start[starts] = True
        starts = starts + counts[best_selectors[starts]]
        unfinished = starts < stops
        starts = starts[unfinished]
        stops = stops[unfinished]
    return np.flatnonzero(is_start)
