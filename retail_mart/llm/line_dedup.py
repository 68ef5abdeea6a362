"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and licences.

Only line hashes are sorted. The result is joined back to each document as a run-length encoded
keep bitmap: the ascending, zero-based line numbers at which the bit flips, starting from "keep".
For example, `[2, 4]` drops lines 2 and 3.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
)

from retail_mart.llm.documents import (
    TEXT_KEY,
    WHITESPACE,
    nest_and_join_decisions,
    keyed_texts,
    text_or_empty,
    unnest_rows,
)
from retail_mart.operators.lineage import materialize
from retail_mart.session import get_shuffle_partitions

# Rows sampled per task to detect skew. A line is a hot key if it would fill half a task's input.
_SAMPLES_PER_TASK = 200


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove shared lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least `min_chars` code points that occurs under at least `min_docs` distinct
    ids is kept only in the document with the largest id, which retains all its occurrences.

    All rows are preserved, and empty input gives empty output. Null or empty text counts as one
    empty line and is unchanged. Rows sharing an id count as one document, and rows with a null id
    are unchanged.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return a `keep_bitmap` for each (`doc_id`, `text_hash`) that has lines to drop."""
    lines = materialize(_hash_lines(docs, min_chars))
    dropped = collect_set("position")
    after_dropped = transform(dropped, lambda position: position + 1)
    flips = concat(
        array_except(dropped, after_dropped), array_except(after_dropped, dropped)
    )
    return (
        _flag_first_occurrences(lines)
        .filter(~col("is_first") & (col("n_docs") >= min_docs))
        .groupBy(*TEXT_KEY)
        .agg(sort_array(flips).alias("keep_bitmap"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop lines using precomputed keep bitmaps. This is the second stage of `dedup_lines`."""
    rows = nest_and_join_decisions(docs, bitmaps).select(
        "row",
        split(text_or_empty("row.text"), "\n").alias("lines"),
        coalesce("keep_bitmap", array()).alias("flips"),
    )
    rows = rows.withColumn(
        "edges", concat(array(lit(0)), "flips", array(size("lines")))
    )

    def slice_run(run_index: Column) -> Column:
        start = col("edges")[run_index]
        stop = col("edges")[run_index + 1]
        return F.slice("lines", start + 1, stop - start)

    kept_runs = transform(sequence(lit(0), size("flips"), lit(2)), slice_run)
    return unnest_rows(
        rows.withColumn("kept", flatten(kept_runs)),
        text=when(size("flips") == 0, col("row.text")).otherwise(
            array_join("kept", "\n")
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=(size("lines") - size("kept")).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    stripped = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    lines = keyed_texts(docs).select(*TEXT_KEY, stripped.alias("lines"))
    lines = lines.select(*TEXT_KEY, posexplode_outer("lines").alias("position", "line"))
    # `lower` is much faster but also changes letters outside A-Z, so use it only on ASCII lines.
    normalized = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return lines.filter(length("line") >= min_chars).select(
        unhex(md5(normalized)).alias("digest"), *TEXT_KEY, "position"
    )


def _flag_first_occurrences(lines: DataFrame) -> DataFrame:
    """Add each line's document frequency `n_docs`, and `is_first` for its largest `doc_id`."""
    hot_keys = broadcast(materialize(_find_hot_lines(lines)))
    digest_window = Window.partitionBy("digest")
    regular_lines = (
        lines.join(hot_keys, "digest", "anti")
        .repartitionByRange("digest")
        .sortWithinPartitions("digest", desc("doc_id"), "position")
        .withColumn(
            "doc_rank", dense_rank().over(digest_window.orderBy(desc("doc_id")))
        )
        .withColumn("n_docs", F.max("doc_rank").over(digest_window))
        .withColumn("is_first", col("doc_rank") == 1)
    )
    hot_lines = lines.join(hot_keys, "digest").withColumn(
        "is_first", col("doc_id") == col("first_id")
    )
    columns = [*TEXT_KEY, "position", "n_docs", "is_first"]
    return regular_lines.select(columns).union(hot_lines.select(columns))


def _find_hot_lines(lines: DataFrame) -> DataFrame:
    """Return the exact `first_id` and `n_docs` of lines that would skew their range partition.

    There are at most about two per shuffle partition. The selection affects only performance.
    """
    sample_size = _SAMPLES_PER_TASK * get_shuffle_partitions(lines.sparkSession)
    sampled = lines.sample(min(sample_size / max(lines.count(), 1), 1.0), seed=0)
    hot_keys = (
        sampled.groupBy("digest").count().filter(col("count") >= _SAMPLES_PER_TASK / 2)
    )
    return (
        lines.join(broadcast(hot_keys), "digest", "semi")
        .groupBy("digest")
        .agg(
            F.max("doc_id").alias("first_id"), count_distinct("doc_id").alias("n_docs")
        )
    )
