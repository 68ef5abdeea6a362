import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retail_mart.llm import queries, simple8b
from retail_mart.llm.token_files import TokenFile, read_token_files, write_token_files
from retail_mart.llm.tokens import ID_TYPE, Encoder, vocabulary_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, read_table


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def reference_token_layout(rows: list[tuple], tokenize) -> list[tuple]:
    """Return (doc_id, start, n_tokens, ids) per document, using 0 as the end-of-document token."""
    start, result = 0, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*tokenize(text), 0]
        result.append((doc_id, start, len(ids), as_bytes(ids)))
        start += len(ids)
    return result


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(5)
    fragments = [*" \n\t\r.,'!1aZsé😀中\0\x1c\x85  　́", "  ", "'ll", "the", "..."]
    fragments += ["<|endoftext|>", " word", "Ж "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS]

    tokenizer_json = Path(vocabulary_file(name)).read_text(encoding="utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(tokenizer_json, end_id=7)
    column = pa.array(texts)
    actual = (
        encoder.encode(column[:3000]).tolist() + encoder.encode(column[3000:]).tolist()
    )
    assert actual == [as_bytes([*encoding.ids, 7]) for encoding in expected]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=12),
    st.randoms(),
)
def test_simple8b_round_trips_full_array_and_each_block(runs, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    values = [n for bits, count in runs for n in np_rng.integers(0, 1 << bits, count)]
    ids = np.array(values, ID_TYPE)
    words, words_per_block = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(words), ids)
    blocks = np.split(ids, range(simple8b.BLOCK_IDS, len(ids), simple8b.BLOCK_IDS))
    for encoded, block in zip(
        np.split(words, np.cumsum(words_per_block)[:-1]), blocks, strict=True
    ):
        assert np.array_equal(simple8b.decode(encoded), block)


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    max_value = (1 << min(simple8b.WIDTHS[selector], 32)) - 1
    words, _ = simple8b.encode(np.full(simple8b.COUNTS[selector], max_value, ID_TYPE))
    assert (words >> 60).tolist() == [selector]


def test_outlier_id_is_escaped_without_splitting_word():
    ids = np.array([1] * 29 + [2**32 - 1] + [1] * 30, ID_TYPE)
    words, _ = simple8b.encode(ids)
    assert (words >> 60).tolist() == [2, simple8b.ESCAPE]
    assert np.array_equal(simple8b.decode(words), ids)


def test_edge_case_documents_round_trip(
    spark, as_if_large, tmp_path, vocabulary, plain_ids
):
    rows = [(-n * 2**40, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(5, "b"), (5, "a"), (5, "b"), (None, "nobody's")]
    rows += [(n, f"n {n}") for n in range(9, 99)]
    path = str(tmp_path / "a [strange] 100% name")
    docs = documents(spark, rows, "ids start name")
    write_token_files(docs, path, vocabulary, end_id=0)
    assert_same_rows(
        read_token_files(spark, path), reference_token_layout(rows, plain_ids)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, vocabulary, end_id=0)


@pytest.mark.parametrize("different_texts", [1, 300])
def test_skewed_doc_id_is_balanced_across_files(
    spark, as_if_large, tmp_path, vocabulary, plain_ids, different_texts
):
    rows = [(n, f"n {n}") for n in range(300)]
    rows += [(150, f"again {n % different_texts}") for n in range(300)]
    write_token_files(
        documents(spark, rows).repartition(20), str(tmp_path), vocabulary, end_id=0
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), reference_token_layout(rows, plain_ids)
    )
    files = spark.read.parquet(f"{tmp_path}/index").collect()
    assert max(file.n_docs for file in files) < 0.3 * len(rows)


def test_order_of_texts_with_shared_prefix_is_independent_of_partitioning(
    spark, as_if_large, tmp_path, vocabulary
):
    docs = documents(
        spark, [(1, "the same beginning " * 9 + "x " * (n % 7)) for n in range(90)]
    )
    partitions_by_path = {str(tmp_path / str(n)): n for n in (1, 6)}
    for path, n_partitions in partitions_by_path.items():
        write_token_files(docs.repartition(n_partitions), path, vocabulary, end_id=0)
    assert_same_rows(*(read_token_files(spark, path) for path in partitions_by_path))


def test_file_rollover_and_random_access(
    spark, configure, tmp_path, vocabulary, plain_ids
):
    configure({"spark.sql.shuffle.partitions": "1"})
    text = " ".join(generate_words(random.Random(6), 200) * 100)
    ids, n_docs = [*plain_ids(text), 0], 40
    docs = documents(spark, [(n, text) for n in range(n_docs)])
    write_token_files(
        docs, str(tmp_path), vocabulary, end_id=0, file_tokens=20 * len(ids)
    )

    first_file, _ = sorted(tmp_path.glob("*.s8b"))
    with pa.OSFile(str(first_file)) as stream:
        start, stop = len(ids) - 1500, len(ids) + 77
        assert TokenFile(stream).ids(start, stop).tolist() == (ids * 2)[start:stop]
    # Simulate an orphaned partial file left by a failed task.
    (tmp_path / "00000000-000000-lost.s8b").write_bytes(b"S8BT")
    expected = [
        (n, n * len(ids), len(ids), crc32(as_bytes(ids))) for n in range(n_docs)
    ]
    actual = read_token_files(spark, str(tmp_path))
    assert_same_rows(
        actual.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"), expected
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_encoding(spark, sample_dir, plain_ids):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    expected = [
        (*metadata, crc32(ids))
        for *metadata, ids in reference_token_layout(rows, plain_ids)
    ]
    assert_same_rows(queries.token_file_contents(spark, sample_dir), expected)
