"""Checkpointing and caching helpers for reusing a DataFrame, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from retail_mart.scratch import new_folder, ensure_checkpoint_dir
from retail_mart.sources.files import literal_path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the cluster's shared checkpoint directory."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which supports column pruning and has a known size.

    A checkpoint inherits the planner's size estimate. Every join multiplies two estimates,
    so in a loop they reach millions of digits and planning stalls.
    """
    folder = new_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
