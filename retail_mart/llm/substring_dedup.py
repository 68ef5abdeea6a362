"""Substring deduplication that hashes units of text and keeps the first occurrence of each.

Units are whole lines or whole paragraphs. A passage pasted into the middle of a line matches
neither, so excerpts are hashed as well. An excerpt runs from one minimizer to the first minimizer
at least `min_words` later. Every window of `MINIMIZER_WINDOW` words has a minimizer: preferably a
line end, then a sentence end, then any word, with ties broken by the lowest hash. The choice
depends only on nearby words, so all copies of a passage of `min_words + 2 * MINIMIZER_WINDOW`
words (50 by default) share an excerpt.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from retail_mart.llm.arrays import code_points, lengths_to_offsets, iter_row_slices
from retail_mart.llm.documents import (
    TEXT_KEY,
    WHITESPACE,
    nest_and_join_decisions,
    keyed_texts,
    unnest_rows,
    configure_small_batches,
)
from retail_mart.llm.words import split_words

MINIMIZER_WINDOW = 16

_LINE_FEEDS_BY_UNIT = {"line": 1, "paragraph": 2}
_SENTENCE_MARKS = ".!?"
_UNITS_SCHEMA = "rank double, doc_id long, text_hash long, start int, stop int, digest binary, is_later boolean"
_OCCURRENCE_KEY = (*TEXT_KEY, "start")


def dedup_substrings(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 18,
    excerpts: bool = True,
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the first occurrence of each duplicated unit from `text`.

    Adds `removed`, the removed spans as `start` and `stop` code point offsets into the original
    text, and `n_removed_chars`, their total length. Units are compared by their lowercased words,
    and those shorter than `min_words` are ignored. Occurrences are ordered by ascending `rank`
    (nulls last), then `doc_id`, then offset. `unit` is "line" or "paragraph" (delimited by a blank
    line).

    All rows are preserved, and empty input gives empty output. Null or empty texts and rows with a
    null id are unchanged. Rows with the same id and text count as one document and get the same
    result.
    """
    duplicate_spans = _covered_spans(
        find_duplicate_units(docs, unit, min_words, excerpts, rank)
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, removed array<struct<start: int, stop: int>>"
    )
    has_duplicates = col("spans").isNotNull()
    rows = nest_and_join_decisions(docs, duplicate_spans).withColumn(
        "cut", remove_spans_udf(when(has_duplicates, col("row.text")), "spans")
    )
    return unnest_rows(
        rows,
        text=when(has_duplicates, col("cut.text")).otherwise(col("row.text")),
        removed=col("cut.removed"),
        n_removed_chars=aggregate(
            "cut.removed",
            lit(0).cast("long"),
            lambda total, span: total + span.stop - span.start,
        ),
    )


def find_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 18,
    excerpts: bool = True,
    rank: Column | None = None,
) -> DataFrame:
    """Return the `start`, `stop` and content `digest` of each unit occurrence after the first."""
    configure_small_batches(docs)
    rank = lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(np.inf))
    hash_partition = partial(
        _hash_units,
        line_feeds=_LINE_FEEDS_BY_UNIT[unit],
        min_words=min_words,
        excerpts=excerpts,
    )
    units = keyed_texts(docs, rank.alias("rank")).mapInArrow(
        hash_partition, _UNITS_SCHEMA
    )
    # Salt known duplicates to avoid skew, leaving each digest one unsalted row per batch slice.
    salt = when(col("is_later"), xxhash64(*_OCCURRENCE_KEY))
    window = Window.partitionBy("digest", salt).orderBy("rank", *_OCCURRENCE_KEY)
    is_first = struct(*_OCCURRENCE_KEY) == struct(
        *(F.first(name).over(window) for name in _OCCURRENCE_KEY)
    )
    duplicates = units.withColumn("is_first", is_first).filter(
        col("is_later") | ~col("is_first")
    )
    return duplicates.select(*_OCCURRENCE_KEY, "stop", "digest")


def _covered_spans(units: DataFrame) -> DataFrame:
    """Merge each document's units into disjoint `spans`.

    With starts and stops sorted separately, a gap occurs where a start exceeds the previous stop.
    """
    start, stop = col("start"), col("stop")
    intervals = collect_set(struct(start, stop))
    bounds = (sort_array(intervals[name]).alias(name) for name in ("start", "stop"))
    span_starts = F.filter(start, lambda x, i: (i == 0) | (x > get(stop, i - 1)))
    span_stops = F.filter(
        stop, lambda x, i: (i == size(stop) - 1) | (x < get(start, i + 1))
    )
    spans = arrays_zip(span_starts.alias("start"), span_stops.alias("stop"))
    return units.groupBy(*TEXT_KEY).agg(*bounds).select(*TEXT_KEY, spans.alias("spans"))


def _hash_units(
    batches: Iterator[pa.RecordBatch], line_feeds: int, min_words: int, excerpts: bool
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        words = split_words(pc.utf8_lower(batch["text"]))
        hashes = words.hashes()
        if not len(hashes):
            continue
        row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))

        # Append a blank line to each text to terminate its last line and paragraph.
        chars = code_points(
            "".join(text + "\n\n" for text in batch["text"].to_pylist())
        )
        text_starts = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy() + 2)
        in_word = ~np.isin(chars, code_points(WHITESPACE), kind="sort")
        starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        newline_positions = np.flatnonzero(chars == ord("\n"))
        newlines_after = np.bincount(np.searchsorted(starts, newline_positions))[1:]

        first, last = _unit_bounds(newlines_after >= line_feeds, min_words)
        if excerpts:
            ends_sentence = np.isin(chars[stops - 1], code_points(_SENTENCE_MARKS))
            excerpt_first, excerpt_last = _excerpt_bounds(
                _mark_minimizers(hashes, newlines_after > 0, ends_sentence), min_words
            )
            same_doc = row_indices[excerpt_first] == row_indices[excerpt_last]
            packed_bounds = np.union1d(
                first << 32 | last,
                excerpt_first[same_doc] << 32 | excerpt_last[same_doc],
            )
            first, last = np.divmod(packed_bounds, 1 << 32)

        base_offsets = text_starts[row_indices[first]]
        digests = [
            xxhash.xxh3_128_digest(hashes[a : b + 1]) for a, b in zip(first, last)
        ]
        yield _dedup_within_batch(
            batch.select(["rank", *TEXT_KEY])
            .take(row_indices[first])
            .append_column("start", pa.array(starts[first] - base_offsets, pa.int32()))
            .append_column("stop", pa.array(stops[last] - base_offsets, pa.int32()))
            .append_column("digest", pa.array(digests, pa.binary()))
        )


def _dedup_within_batch(units: pa.RecordBatch) -> pa.RecordBatch:
    """Flag in-batch duplicates as `is_later` and keep only one row for each first occurrence."""
    order = pc.sort_indices(
        units, [(name, "ascending") for name in ("rank", *_OCCURRENCE_KEY)]
    ).to_numpy()
    digests = units["digest"].dictionary_encode().indices.to_numpy()
    first_indices = order[np.unique(digests[order], return_index=True)[1]][digests]
    occurrence_keys = np.column_stack(
        [units[name].to_numpy() for name in _OCCURRENCE_KEY]
    )
    is_later = (occurrence_keys != occurrence_keys[first_indices]).any(axis=1)
    units = units.append_column("is_later", pa.array(is_later))
    return units.filter(is_later | (first_indices == np.arange(len(units))))


def _unit_bounds(
    ends_unit: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word indices of each unit with at least `min_words` words."""
    last = np.flatnonzero(ends_unit)
    first = np.concatenate([[0], last[:-1] + 1])
    long_enough = last - first + 1 >= min_words
    return first[long_enough], last[long_enough]


def _excerpt_bounds(
    is_minimizer: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    first, last = _unit_bounds(is_minimizer, 1)
    end_indices = np.searchsorted(last, first + min_words - 1)
    return first[end_indices < len(last)], last[end_indices[end_indices < len(last)]]


def _mark_minimizers(
    hashes: np.ndarray, ends_line: np.ndarray, ends_sentence: np.ndarray
) -> np.ndarray:
    """Flag words with the lowest sort key in at least one window of `MINIMIZER_WINDOW` words."""
    sort_keys = np.where(
        ends_line, 0, np.where(ends_sentence, hashes >> 1, hashes | 1 << 63)
    )
    window_minima = _sliding_reduce(np.minimum, np.pad(sort_keys, MINIMIZER_WINDOW - 1))
    return sort_keys == _sliding_reduce(np.maximum, window_minima)


def _sliding_reduce(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
    width = 1
    while step := min(width, MINIMIZER_WINDOW - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, removed = [], []
    for text, text_spans in zip(texts.fill_null(""), spans):
        text = text.as_py()
        merged = _merge_spans(text, text_spans.as_py() or [])
        bounds = [
            0,
            *(offset for span in merged for offset in span.values()),
            len(text),
        ]
        cleaned_texts.append(
            "".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )
        removed.append(merged)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, texts.type), pa.array(removed, spans.type)],
        ["text", "removed"],
    )


def _merge_spans(text: str, spans: list[dict]) -> list[dict]:
    """Merge sorted spans that overlap or are separated only by whitespace."""
    merged = []
    for span in spans:
        if merged and not text[merged[-1]["stop"] : span["start"]].strip(WHITESPACE):
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged
