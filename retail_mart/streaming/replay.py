"""Replay stored rows through a streaming job for backfills and testing."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retail_mart import scratch
from retail_mart.session import compressed_writer
from retail_mart.sources.files import Folder, literal_path
from retail_mart.streaming.sink import FILES_PER_BATCH, StreamOptions

# Each state partition adds a commit per batch, so it needs enough rows to justify the overhead.
MIN_ROWS_PER_STATE_PARTITION = 50_000
MAX_ROWS_PER_STATE_PARTITION = 5_000_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in a directory."""
    folder = Folder(spark, path)
    folder.make()
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(literal_path(folder.path))


def replay(job: Callable[..., StreamingQuery], *feeds: Sequence[DataFrame]) -> None:
    """Replay feeds of similarly sized batches through `job(*streams, options=...)`.

    The job stops after each round of batches and resumes from its checkpoint for the next.
    """
    spark = feeds[0][0].sparkSession
    input_dirs = [scratch.new_folder(spark, "inbox") for _ in feeds]
    streams = [
        read_parquet_stream(spark, path, feed[0].schema)
        for path, feed in zip(input_dirs, feeds)
    ]
    expected_rows = sum(feed[0].count() * len(feed) for feed in feeds)
    options = StreamOptions(
        state_partitions=_choose_state_partitions(spark, expected_rows)
    )
    for batches in zip_longest(*feeds):
        for path, batch_df in zip(input_dirs, batches):
            if batch_df is not None:
                compressed_writer(batch_df).mode("append").parquet(path)
        job(*streams, options=options).awaitTermination()


def _choose_state_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the state partition count: one per core, fewer for small feeds, more for large ones."""
    num_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_STATE_PARTITION
    )
    return max(2, num_partitions, row_count // MAX_ROWS_PER_STATE_PARTITION)
