"""Tokenization using a vocabulary file from the `tokenizers` library.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, so Spark can slice,
concatenate and checksum them with built-in functions.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from retail_mart.llm.arrays import list_column, lengths_to_offsets, iter_text_slices
from retail_mart.llm.documents import configure_small_batches

ID_TYPE = np.dtype("<u4")

# Limit the word cache to about 80 MB per Python worker.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32

_WORDS_PER_CALL = 256


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(docs: DataFrame, vocab_path: str, end_id: int) -> DataFrame:
    """Add or replace `ids` with the token ids of the full `text`, followed by `end_id`.

    Null text is treated as empty.
    """
    configure_small_batches(docs)
    get_encoder = distribute_encoder(docs.sparkSession, vocab_path, end_id)

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_encoder().encode, iter_text_slices(batches))

    return docs.withColumn("ids", token_ids("text"))


def distribute_encoder(
    spark: SparkSession, vocab_path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast the vocabulary and return a function that lazily builds one encoder per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"json": Path(vocab_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["json"], end_id)
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Encodes text like `Tokenizer.encode(text, add_special_tokens=False)` and appends an end id.

    Byte-level BPE never merges across word boundaries, so with such a vocabulary each distinct word
    is tokenized once and cached. Other vocabularies fall back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._remembered: dict[str, bytes] = {}
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as one binary value of token ids. Texts must not be null."""
        if self._by_word:
            words, offsets = _pretokenize(texts)
            words = words.dictionary_encode()
            word_ids = pa.array(self._recall(words.dictionary), pa.binary()).take(
                words.indices
            )
            ids = pc.binary_join(list_column(offsets, word_ids), b"")
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
            )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _recall(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self._ask([words[i] for i in cache_misses])
        ):
            ids[i] = encoded
            if (
                len(self._remembered) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_LENGTH
            ):
                self._remembered[words[i]] = encoded
        return ids

    def _ask(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, then split the ids by word using the tokens' byte lengths."""
        batches = [
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array([token for enc in encodings for token in enc.ids], ID_TYPE)
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = ids.tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise((bounds * ID_TYPE.itemsize).tolist())
        ]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading whitespace, and the offset of each text's first word."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    text_bytes = np.frombuffer(data, np.uint8, text_offsets[-1])

    spaces = (
        np.flatnonzero((text_bytes[2:] == ord(" ")) | (text_bytes[2:] == ord("\n"))) + 2
    )
    prev = text_bytes[spaces - 1]
    lead = text_bytes[spaces - 2]
    # Visible ASCII and characters from U+00C0 to U+07FF are never whitespace.
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    punctuation = (
        np.flatnonzero((text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))) + 1
    )
    after_letter = np.isin(
        text_bytes[punctuation - 1], list(string.ascii_letters.encode())
    )

    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[spaces[after_visible]] = is_boundary[punctuation[after_letter]] = (
        is_boundary[text_offsets]
    ) = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data
    )
    return words, np.searchsorted(bounds, text_offsets)


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether words can be encoded independently and each token character is one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    plain_added_tokens = all(
        token["content"].isascii()
        and not set(token["content"]) & set(" \n.,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and plain_added_tokens
    )
