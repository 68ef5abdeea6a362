"""Detect CSV record boundaries, using the same grammar for files of any size.

Fields are comma-separated and lines end in LF or CRLF. A field is quoted only if it starts with a
quote and ends at the next unescaped (not doubled) quote, within `MAX_LINE_BREAKS` lines. Any other
quote is a literal character, so an unmatched quote never consumes subsequent records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.running import running_totals
from retail_mart.session import set_conf_if_unset

MAX_LINE_BREAKS = 10_000

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"\n]++|"")*+'
_CLOSING_QUOTE_PATTERN = r'"(?=,|\r*+(?:\n|\z))'
FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}(?:\n{_QUOTED_CONTENT_PATTERN}){{0,{MAX_LINE_BREAKS}}}+{_CLOSING_QUOTE_PATTERN}|[^,\n]*+)'
_RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r*+)(?:\n|\z)"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?!"{_QUOTED_CONTENT_PATTERN}\z){FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'

_SPLIT_KEY = ["path", "offset"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def extract_records(body: Column) -> Column:
    """Split a file's body (everything after the one-line header) into an array of records."""
    quote_aware_split = regexp_extract_all(body, lit(_RECORD_PATTERN))
    return when(body.contains('"'), quote_aware_split).otherwise(split(body, "\n"))


def records_from_lines(source_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the same records as `extract_records` from the text source's parallel file splits.

    Returns the headers (`path`, `header`) and the data records (`path`, `text`). Record text is
    never materialized. Only the lines of multi-line records are shuffled, provided the
    line-to-record mapping is small enough to broadcast.
    """
    lines, splits = _number_lines(source_df)
    records = lines.select("path", "line", "text")
    if not splits.filter("leaves_open").isEmpty():
        line_to_record = broadcast_if_small(
            _assign_lines_to_records(_with_quote_state(_find_quote_lines(lines)))
        )
        mapped_lines = records.join(line_to_record, ["path", "line"], "left")
        sorted_lines = sort_array(collect_list(struct("line", "text")))
        multiline_records = (
            mapped_lines.filter(isnotnull("record"))
            .groupBy("path", "record")
            .agg(
                F.min("line").alias("line"),
                array_join(sorted_lines["text"], "\n").alias("text"),
            )
        )
        records = mapped_lines.filter(isnull("record")).unionByName(multiline_records)
    headers = splits.filter("lines_before = 0").select(
        "path", col("first_text").alias("header")
    )
    return headers, records.filter("line > 0").select("path", "text")


def _number_lines(source_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their per-file number in `line`, and statistics for each split."""
    # Every scan must produce the same file splits, which by default depend on the cluster size.
    spark = source_df.sparkSession
    set_conf_if_unset(
        spark, _MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism
    )

    text = col("value")
    lines = source_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("id"),
        text.alias("text"),
        (text.contains('"') & ~text.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}\z")).alias(
            "is_mark"
        ),
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = broadcast_if_small(
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            count("*").alias("lines"),
            F.min("id").alias("first_id"),
            min_by("text", "id").alias("first_text"),
            F.max(when(col("is_mark"), col("id"))).alias("last_mark"),
            bool_or(col("is_mark") & col("text").rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
                "leaves_open"
            ),
        )
        .withColumn(
            "lines_before", coalesce_zero(F.sum("lines").over(preceding_window))
        )
        .withColumn("shift", col("lines_before") - col("first_id"))
        .withColumn(
            "mark_before", F.max(col("last_mark") + col("shift")).over(preceding_window)
        )
    )
    is_id_in_range = (col("id") - col("first_id")).between(0, col("lines") - 1)
    line_number = when(is_id_in_range, col("id") + col("shift")).otherwise(
        raise_error(
            "The settings that split files have changed since these were first read."
        )
    )
    return (
        skew_safe_join(lines, splits, _SPLIT_KEY, "left").withColumn(
            "line", line_number
        ),
        splits,
    )


def _find_quote_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with an unescaped quote. Only these can open or close a quoted field.

    `from_outside` and `from_inside` are 1 if a quoted field is open at the end of the line, assuming
    the line starts outside or inside a quoted field, respectively.
    """
    text = col("text")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    quote_lines = lines.filter(col("is_mark") & (col("line") > 0)).select(
        *_SPLIT_KEY,
        "line",
        "mark_before",
        text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int").alias("from_outside"),
        text.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN}").alias(
            "can_close"
        ),
        concat(lit('"'), text)
        .rlike(_UNCLOSED_QUOTE_PATTERN)
        .cast("int")
        .alias("reopens"),
    )
    is_within_limit = col("line") - col("mark_before") <= MAX_LINE_BREAKS
    return (
        quote_lines.withColumn(
            "mark_before", coalesce(lag("line").over(split_window), "mark_before")
        )
        .withColumn("can_close", col("can_close") & is_within_limit)
        .withColumn("from_inside", expr("if(can_close, reopens, from_outside)"))
    )


def _with_quote_state(quote_lines: DataFrame) -> DataFrame:
    """Add `closes` (the line closes an earlier line's field) and `is_open` (it leaves one open)."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    quote_lines = quote_lines.withColumn(
        "after", _cumulative_quote_states(split_window)
    )
    previous_states = coalesce(lag("after").over(split_window), lit([0, 1]))
    quote_lines = materialize(quote_lines.withColumn("before", previous_states))

    file_window = Window.partitionBy("path").orderBy("offset")
    final_states = max_by("after", "line")
    split_entry_states = (
        quote_lines.groupBy(*_SPLIT_KEY)
        .agg(
            final_states[0].alias("from_outside"), final_states[1].alias("from_inside")
        )
        .withColumn("exit", _cumulative_quote_states(file_window)[0])
        .select(*_SPLIT_KEY, lag("exit", 1, 0).over(file_window).alias("entry"))
    )
    return skew_safe_join(quote_lines, split_entry_states, _SPLIT_KEY).selectExpr(
        "*", "before[entry] = 1 AND can_close AS closes", "after[entry] = 1 AS is_open"
    )


def _cumulative_quote_states(window: WindowSpec) -> Column:
    """Return the running quote state for both initial states: outside and inside a quoted field.

    Each transition sets, preserves or toggles the state, so only toggles since the last set matter.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggles = count_if(from_outside > from_inside).over(window)
    last_set = last(
        when(from_outside == from_inside, from_outside + toggles), ignorenulls=True
    ).over(window)
    states = (
        (coalesce(last_set, lit(initial_state)) + toggles) % 2
        for initial_state in (0, 1)
    )
    return array(*states).cast("array<int>")


def _assign_lines_to_records(quote_lines: DataFrame) -> DataFrame:
    """Return `path`, `line` and `record` number for each line that may be in a multi-line record."""
    boundary_lines = quote_lines.filter(col("closes") | col("is_open"))
    record_starts = {"record": (~col("closes")).cast("int")}
    first_line = when(col("closes"), col("mark_before") + 1).otherwise(col("line"))
    return running_totals(boundary_lines, ["path"], ["line"], record_starts).select(
        "path", explode(sequence(first_line, "line")).alias("line"), "record"
    )
