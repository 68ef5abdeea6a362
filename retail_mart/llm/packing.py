"""Pack documents into fixed-capacity training sequences without splitting those that fit.

Chunks are hash-partitioned into shards, and each shard is packed in one streaming pass by bounded-
space best fit (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is Better than
First", 2001). A shard is processed in waves: groups of about as many chunks as there are open bins.
Each wave is sorted longest first, so short chunks arrive while the bins they fit are still open.

Copies of a duplicated document arrive consecutively. Each is placed in a different sequence from
the previous copy, since a model would otherwise just learn to copy it. If there are more copies
than fit in a wave, they are counted first and spread over successive shards in wave-sized runs.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from retail_mart.functions.numeric import coalesce_zero
from retail_mart.llm.documents import nest_rows, unnest_rows
from retail_mart.llm.tokens import ID_TYPE, with_token_ids

WAVES_PER_SHARD = 8

_SEQUENCES_PER_SHARD = 1 << 32


class OpenBins:
    """Tracks up to `limit` open sequences. Bit n of the bitset is set if one has n tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = 0
        self._open = 0
        self._started = 0
        self._last_free = 0

    def place(self, length: int, apart: bool = False) -> tuple[int, int]:
        """Place a chunk in the best-fitting sequence, or a new one, and return (sequence, offset).

        If `apart` is set, the sequence holding the previous chunk is excluded.
        """
        candidates = self._pass_over_last() if apart else self._bitset
        if fit_mask := candidates >> length << length:
            sequence, free = self._take_fullest(fit_mask)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(self._bitset)
            sequence, free = self._started, self._capacity
            self._started += 1
        if remaining := free - length:
            self._with_free[remaining].append(sequence)
            self._bitset |= 1 << remaining
            self._open += 1
        self._last_free = remaining
        return sequence, self._capacity - free

    def _pass_over_last(self) -> int:
        """Skip the last used sequence by swapping it with an equally full one, or masking its bit."""
        equally_full = self._with_free[self._last_free]
        if len(equally_full) < 2:
            return self._bitset & ~(1 << self._last_free)
        equally_full[-2:] = reversed(equally_full[-2:])
        return self._bitset

    def _take_fullest(self, candidates: int) -> tuple[int, int]:
        lowest_bit = candidates & -candidates
        free = lowest_bit.bit_length() - 1
        sequence = self._with_free[free].pop()
        if not self._with_free[free]:
            self._bitset ^= lowest_bit
        self._open -= 1
        return sequence, free


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 8192,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack `text`. Return `split_into_chunks` rows with `sequence_id` and `offset`.

    If `keep_ids` is false, chunks are shuffled and returned with lengths and checksums but no `ids`.

    Every row is packed regardless of its `doc_id`. Duplicate rows are packed too, but never into
    the same sequence as the previous copy. Null or empty text yields just `end_id`. Empty input
    yields no chunks. Other columns are dropped.
    """
    tokens = with_token_ids(docs.select("doc_id", "text"), vocabulary, end_id)
    chunks = split_into_chunks(tokens, capacity)
    chunks = chunks if keep_ids else chunks.drop("ids")
    n_rows, max_rows_per_id = (
        docs.groupBy("doc_id")
        .count()
        .agg(coalesce_zero(F.sum("count")), coalesce_zero(F.max("count")))
        .first()
    )
    n_waves = max(ceil(n_rows / open_bins), 1)
    return pack_chunks(
        chunks, capacity, open_bins, n_waves, max_rows_per_id > open_bins
    )


def split_into_chunks(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split `ids` into chunks of `capacity` tokens. Only the first chunk may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` and `ids`.
    """
    bytes_per_id = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / bytes_per_id).cast("long")
    stops = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    exploded = tokens.select("doc_id", "ids", posexplode(stops).alias("piece", "stop"))
    start = greatest(col("stop") - capacity, lit(0))
    length = col("stop") - start
    ids = substring("ids", start * bytes_per_id + 1, length * bytes_per_id)
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        crc32(ids).alias("ids_crc32"),
        ids.alias("ids"),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    open_bins: int,
    n_waves: int,
    count_copies: bool = True,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each chunk, independently of the input partitioning.

    `count_copies` costs a shuffle, and has no effect unless a chunk has over `open_bins` copies.
    """
    chunk_key = ["row.doc_id", "row.piece", "row.ids_crc32"]
    n_shards = ceil(n_waves / WAVES_PER_SHARD)
    wave = (pmod("draw", lit(n_waves)) + col("run")) % n_waves
    sharded = (
        _with_duplicate_runs(nest_rows(chunks), open_bins, count_copies)
        .withColumn("draw", xxhash64(*chunk_key))
        .withColumns({"shard": wave % n_shards, "wave": wave})
        .repartition("shard")
        .withColumn("length", explode(array_repeat("row.length", "copies")))
        .sortWithinPartitions("shard", "wave", desc("length"), *chunk_key)
        .select("row", "shard", "length", "draw")
    )
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = sharded.mapInArrow(
        partial(_assign_to_bins, capacity=capacity, open_bins=open_bins), schema
    )
    return unnest_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' `ids`, `doc_ids` and `offsets` in order."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _with_duplicate_runs(
    rows: DataFrame, max_run_length: int, count_copies: bool
) -> DataFrame:
    """Group duplicates of each `row` into runs, with a zero-based `run` and a count of `copies`."""
    if not count_copies:
        return rows.withColumns({"run": lit(0), "copies": lit(1)})
    remaining = posexplode(F.sequence("count", lit(1), lit(-max_run_length)))
    runs = rows.groupBy("row").count().select("row", remaining.alias("run", "copies"))
    return runs.withColumn("copies", least("copies", lit(max_run_length)).cast("int"))


def _assign_to_bins(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    current_shard = None
    bins = None
    previous_hash = None
    for batch in batches:
        sequence_ids, offsets = [], []
        columns = (batch[name].to_pylist() for name in ("shard", "length", "draw"))
        for shard, length, chunk_hash in zip(*columns):
            if shard != current_shard:
                current_shard = shard
                bins = OpenBins(capacity, open_bins)
            sequence, offset = bins.place(length, apart=chunk_hash == previous_hash)
            previous_hash = chunk_hash
            sequence_ids.append(shard * _SEQUENCES_PER_SHARD + sequence)
            offsets.append(offset)
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
