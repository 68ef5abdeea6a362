import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from retail_mart.llm import queries
from retail_mart.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from retail_mart.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import assert_same_rows, read_table


def reference_packing(rows: list[tuple], tokenize, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 2], ID_TYPE)
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, stop - start, crc32(ids[start:stop]))
            )
    return chunks


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_matches_list_based_best_fit(limit):
    rng = random.Random(limit)
    bins = OpenBins(capacity=64, limit=limit)
    gaps, filled = [], defaultdict(int)
    for length in rng.choices(range(1, 65), k=3000):
        gap = min((gap for gap in gaps if gap >= length), default=64)
        if gap < 64:
            gaps.remove(gap)
        elif len(gaps) == limit and length < 64:
            gaps.remove(min(gaps))
        gaps += [gap - length] * (gap > length)

        sequence, offset = bins.place(length)
        assert offset == 64 - gap == filled[sequence]
        filled[sequence] += length


@pytest.mark.parametrize("limit", [1, 2, 10_000])
def test_best_fit_can_exclude_previous_bin(limit):
    rng = random.Random(limit)
    bins = OpenBins(capacity=16, limit=limit)
    filled, last = defaultdict(int), None
    for length in rng.choices(range(1, 17), k=600):
        for exclude_last in (False, True, True):
            gaps = [
                16 - used
                for seq, used in filled.items()
                if not (exclude_last and seq == last)
            ]
            best_gap = min((gap for gap in gaps if gap >= length), default=16)

            sequence, offset = bins.place(length, exclude_last)
            assert offset == filled[sequence] <= 16 - length
            assert not (exclude_last and sequence == last)
            assert 16 - offset == best_gap or len(filled) > limit
            filled[sequence] += length
            last = sequence


def test_query_preserves_all_tokens_with_low_padding(spark, sample_dir, plain_ids):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_packing(rows, plain_ids, 1024)
    )
    assert (
        count_gapless_sequences(chunks, 1024)
        < 1.01 * sum(c.length for c in chunks) / 1024
    )


def test_packs_edge_case_documents_across_shards(
    spark, as_if_large, vocabulary, plain_ids
):
    rng = random.Random(7)
    texts = [" ".join(generate_words(rng, rng.randrange(12))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, *(" a" * count for count in (14, 15, 16, 31))]
    rows = [*enumerate(texts), (0, texts[0]), (0, "other"), (None, "nobody's")]
    docs = documents(spark, rows, "ids piece length shard row")
    packed = pack_documents(docs, vocabulary, end_id=2, capacity=16, open_bins=4)

    chunks = packed.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_packing(rows, plain_ids, 16)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(chunks, 16)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert_same_rows(pack_documents(docs.repartition(3), vocabulary, 2, 16, 4), chunks)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, end_id=2).collect() == []


def test_duplicate_documents_never_share_a_sequence(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    chunks = queries.pack_corpus(docs.union(docs)).collect()
    assert len({(chunk.sequence_id, chunk.doc_id) for chunk in chunks}) == len(chunks)
    assert (
        count_gapless_sequences(chunks, 1024)
        < 1.01 * sum(c.length for c in chunks) / 1024
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_balanced_across_shards(
    spark, vocabulary, plain_ids, hot_id
):
    rows = [
        *enumerate(generate_words(random.Random(3), 680)),
        *[(hot_id, "over and over")] * 341,
    ]
    docs = documents(spark, rows, "run copies count")
    chunks = pack_documents(
        docs, vocabulary, end_id=2, capacity=16, open_bins=16
    ).collect()

    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_packing(rows, plain_ids, 16)
    )
    assert (
        count_gapless_sequences(chunks, 16) < 1.15 * sum(c.length for c in chunks) / 16
    )
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.5 * len(chunks) / 8
    assert_same_rows(pack_documents(docs.repartition(3), vocabulary, 2, 16, 16), chunks)


def test_copy_counting_preserves_placement_with_few_duplicates(spark):
    rows = [(n, 0, 1 + n % 13, n) for n in range(100) for _ in range(1 + n % 4)]
    chunks = table(spark, rows, "doc_id long, piece int, length long, ids_crc32 long")
    assert_same_rows(
        *(
            pack_chunks(chunks, 16, 4, 63, count_copies)
            for count_copies in (True, False)
        )
    )
