"""Shared helpers for operators on document DataFrames.

Operators compute decisions from ids, hashes and positions, and join back to the text only to
apply them. Extra columns pass through regardless of their names, except that an output column
replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from retail_mart.llm.arrays import SLICE_BYTES
from retail_mart.operators.joins import broadcast_if_small
from retail_mart.session import set_conf_if_unset

WHITESPACE = " \t\n\x0b\x0c\r"

# Join key for decisions. It includes the text hash because ids may not be unique.
TEXT_KEY = ("doc_id", "text_hash")

BROADCAST_BYTES = 24 * 1024 * 1024


def keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `TEXT_KEY`, `text` and `extra_cols` from rows with an id. Null text becomes empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        *_text_key(), text_or_empty().alias("text"), *extra_cols
    )


def configure_small_batches(docs: DataFrame) -> None:
    """Default the Arrow batch limit to `SLICE_BYTES`, as memory holds several copies of a batch."""
    set_conf_if_unset(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col_name, lit(""))


def nest_rows(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `working_cols`."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unnest_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the `row` struct in field order, replacing or appending columns from `outputs`."""
    names = rows.schema["row"].dataType.names
    columns = [
        outputs.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *columns, *(output.alias(name) for name, output in outputs.items())
    )


def nest_and_join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Nest each row and left join `decisions` on `TEXT_KEY`.

    The text is not shuffled as long as `decisions` is small enough to broadcast.
    """
    decisions = broadcast_if_small(decisions, BROADCAST_BYTES)
    return nest_rows(docs, *_text_key()).join(decisions, list(TEXT_KEY), "left")


def _text_key() -> list[Column]:
    key_cols = col("doc_id").cast("long"), xxhash64(text_or_empty())
    return [column.alias(name) for column, name in zip(key_cols, TEXT_KEY)]
