"""Binary file format for a tokenized corpus, with random access for training data loaders.

A folder holds the data files and `index`, a Parquet table of each file's `name`, `n_docs`,
`n_tokens` and `start` offset in the corpus. The index is written last, and only the files it lists
belong to the corpus. Each task attempt uses unique file names, so failed attempts are harmless.

A file consists of little-endian 64-bit words:

    MAGIC | Simple-8b blocks | block offsets | doc ids | doc offsets | block count | doc count

Block offsets are measured in words from the start of the file, and document offsets in tokens.
Both arrays have one more entry than there are blocks or documents.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, spark_partition_id

from retail_mart.llm.arrays import (
    binary_column,
    binary_values,
    lengths_to_offsets,
    iter_row_slices,
    split_by_size,
)
from retail_mart.llm.documents import keyed_texts, configure_small_batches
from retail_mart.llm.simple8b import BLOCK_IDS, WORD_TYPE, decode, encode
from retail_mart.llm.tokens import ID_TYPE, Encoder, distribute_encoder
from retail_mart.session import get_shuffle_partitions
from retail_mart.sources.files import Folder, literal_path

MAGIC = b"S8BTOK01"
INDEX = "index"

_INT64_TYPE = np.dtype("<i8")
_IDS_PER_READ = 1 << 20
_SORT_PREFIX_CHARS = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> None:
    """Write the token ids of each `text`, followed by `end_id`, in ascending `doc_id` order.

    Files roll over soon after `file_tokens` tokens, always at a document boundary. The folder must
    be accessible to PyArrow on all executors and must not already contain a corpus.

    Null or empty text produces only `end_id`. Rows with duplicate ids are all written, ordered by
    text prefix and then by a hash of the full text. Rows with a null id are dropped. Empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists(INDEX):
        raise FileExistsError(f"{target.path} already holds a tokenized corpus.")
    target.make()
    configure_small_batches(docs)
    write = partial(
        _write_partition,
        folder=target.path,
        worker_encoder=distribute_encoder(spark, vocab_path, end_id),
        file_tokens=file_tokens,
    )
    # Sort before tokenizing, because the token ids are larger than the text.
    files = _sort_corpus(docs).mapInArrow(
        write, "name string, n_docs long, n_tokens long"
    )
    start = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    files.withColumn("start", start).write.parquet(f"{target.path}/{INDEX}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`."""
    path = Folder(spark, folder).path
    files = spark.read.parquet(f"{literal_path(path)}/{INDEX}")
    return files.repartition(get_shuffle_partitions(spark), "name").mapInArrow(
        partial(_read_files, folder=path),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for an open token file, exposing its `doc_ids` and `doc_offsets`."""

    def __init__(self, stream: pa.NativeFile):
        if stream.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file.")
        self._stream = stream
        counts_offset = stream.size() // WORD_TYPE.itemsize - 2
        n_blocks, n_docs = self._words(counts_offset, counts_offset + 2).tolist()
        footer = self._words(
            counts_offset - n_blocks - 2 * n_docs - 2, counts_offset
        ).view(_INT64_TYPE)
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            footer, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        ids = decode(self._words(*self._block_offsets[[start_block, stop_block]]))
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]

    def _words(self, start: int, stop: int) -> np.ndarray:
        size = WORD_TYPE.itemsize
        return np.frombuffer(
            self._stream.read_at((stop - start) * size, start * size), WORD_TYPE
        )


class _FileWriter:
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._unwritten = np.empty(0, ID_TYPE)
        self._block_words = []
        self._doc_ids = []
        self._doc_lengths = []
        self.n_docs = self.n_tokens = 0
        stream.write(MAGIC)

    def add(self, doc_ids: pa.Array, encoded: pa.BinaryArray) -> None:
        new_ids = binary_values(encoded, ID_TYPE)
        self._doc_ids.append(doc_ids.to_numpy().copy())
        self._doc_lengths.append(
            pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
        )
        self.n_docs += len(doc_ids)
        self.n_tokens += len(new_ids)
        ids = np.concatenate([self._unwritten, new_ids])
        full_blocks, self._unwritten = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._unwritten)
        words_per_block = np.concatenate(self._block_words)
        footer = [
            lengths_to_offsets(words_per_block) + len(MAGIC) // WORD_TYPE.itemsize,
            *self._doc_ids,
            lengths_to_offsets(np.concatenate(self._doc_lengths)),
            [len(words_per_block), self.n_docs],
        ]
        self._stream.write(np.concatenate(footer).astype(_INT64_TYPE).tobytes())

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, words_per_block = encode(ids)
        self._stream.write(words.tobytes())
        self._block_words.append(words_per_block)


def _sort_corpus(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the corpus, returning `doc_id` and `text`.

    Partition boundaries may fall within one id, or even between identical rows. Identical rows are
    interchangeable, so splitting them by source partition does not affect the result.
    """
    sort_keys = ["doc_id", left("text", lit(_SORT_PREFIX_CHARS)), "text_hash"]
    texts = keyed_texts(docs).withColumn("origin", spark_partition_id())
    partitioned = texts.repartitionByRange(*sort_keys, "origin")
    return partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    worker_encoder: Callable[[], Encoder],
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    slices = iter_row_slices(batches)
    for file_index, first_batch in enumerate(slices):
        name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex[:12]}.s8b"
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = _FileWriter(stream)
            for batch in chain([first_batch], slices):
                writer.add(batch["doc_id"], worker_encoder().encode(batch["text"]))
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            dict(name=[name], n_docs=[writer.n_docs], n_tokens=[writer.n_tokens])
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['name']}") as stream:
            reader = TokenFile(stream)
            for doc_slice in split_by_size(np.diff(reader.doc_offsets), _IDS_PER_READ):
                offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = reader.ids(offsets[0], offsets[-1])
                columns = {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_column(offsets - offsets[0], ids),
                }
                yield pa.record_batch(columns)


def _file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(folder, safe="/:@").replace("s3a://", "s3://", 1))
