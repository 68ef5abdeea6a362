"""Write streams to warehouse tables with exactly-once semantics.

Spark reprocesses a batch if the query stopped before committing it. Idempotent writes, such as an
upsert of final values, are safe to retry. Any other write commits the batch ID together with its
rows and is skipped when `is_batch_pending` returns False.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_mart import scratch
from retail_mart.session import compressed_writer
from retail_mart.sources.files import literal_path
from retail_mart.sources.table import Table
from retail_mart.sources.warehouse import Warehouse

# No job drops late rows, so state is unbounded. RocksDB keeps it off-heap, and changelog
# checkpointing keeps each commit proportional to the batch size.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit the files per batch when processing a backlog, so that an interruption loses little work.
FILES_PER_BATCH = 10_000

_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    `every` is the trigger interval, such as "1 minute". If set, the job runs until stopped;
    otherwise it processes the available data and terminates.
    `state_partitions` overrides the session's shuffle partitions, and is fixed by the first run.
    """

    every: str | None = None
    state_partitions: int | None = None


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` with each non-empty batch and its ID, resuming from checkpoint `name`."""
    spark = warehouse.spark
    batch_path = scratch.new_folder(spark, "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging to Parquet computes the batch and commits its state exactly once. It also gives the
        # planner size statistics and moves the work off the stream's session, which cannot handle skew.
        compressed_writer(batch_df).mode("overwrite").parquet(batch_path)
        staged_df = spark.read.schema(batch_df.schema).parquet(literal_path(batch_path))
        if not staged_df.isEmpty():
            write_batch(staged_df, batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{name}")
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_STORE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _STREAM_START_LOCK, _temporary_session_settings(spark, settings):
        return writer.start()


def write_keyed_snapshot(df: DataFrame, key: str, expected_rows: int = 0) -> Table:
    """Write a static lookup with one row per key, bucketed so that batches can prune their reads."""
    table = Table(df.sparkSession, scratch.new_folder(df.sparkSession, "snapshot"))
    table.upsert(df, [key], expected_rows)
    return table


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the table has yet to commit this batch. Writes must pass `batch=batch_id`."""
    last_committed_id = table.version().notes.get("batch", -1)
    if last_committed_id > batch_id:
        raise RuntimeError(
            f"{table.folder.path} is ahead of its stream, whose checkpoint was lost"
        )
    return last_committed_id < batch_id


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings and restore the original values on exit.

    A streaming query clones the session on start, so the settings are only needed until then.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
