"""Splitting a batch of texts into words inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from retail_mart.llm.arrays import list_offsets, lengths_to_offsets


class EncodedWords(NamedTuple):
    """The words of several texts in order, as `indices` into their `distinct` spellings."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return hashes[self.indices]


def split_words(texts: pa.Array) -> EncodedWords:
    """A word is a run of anything but ASCII white space. Texts must not be null."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    words = pieces.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[list_offsets(split)]
    return EncodedWords(words.dictionary, words.indices.to_numpy(), offsets)
