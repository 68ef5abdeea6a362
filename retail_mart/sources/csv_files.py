"""Parse CSV files into typed rows and validate every record.

Spark's CSV source is unsuitable for these exports. It maps columns by position although column
order varies by file, it cannot distinguish an empty extra field from a missing one, and it cannot
split a file with multi-line quoted fields. Instead, the files are read as text and parsed with
built-in string functions, which also preserves the raw text of each record for quarantine.

See `csv_records` for the grammar. A backslash is a literal character, not an escape.

Both parsers return the `metadata` columns, which may reference the `path` column; `header_line`;
`header_fits`, true if the header has exactly the declared columns; `record_text`; the schema's
columns; and `reason`, which is null for a valid record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    expr,
    get,
    lit,
    rtrim,
    split,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

from retail_mart.operators.joins import skew_safe_join
from retail_mart.schemas import INT, TEXT, TIMESTAMP
from retail_mart.sources.csv_records import (
    FIELD_PATTERN,
    records_from_lines,
    extract_records,
)

# Placeholders that exports use for a missing number or timestamp. Text columns keep them as is.
NULL_MARKERS = ["NA", "NULL", "nan"]

# If a column name contains one of these, invalid timestamps become null and the record is kept.
LENIENT_TIMESTAMP_NAMES = ["timestamp", "date"]

# Required format for each data type. Spark's casts alone are far more permissive.
VALUE_PATTERNS = {
    IntegerType: r"[+-]?\d+(?:\.0)?",
    DecimalType: r"[+-]?(?:\d++\.?\d*+|\.\d+)",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?",
}


def parse_whole_files(
    files: DataFrame, schema: StructType, metadata: Mapping[str, Column]
) -> DataFrame:
    """Parse small files from the `binaryFile` source in a single pass, without a shuffle."""
    parts = split(col("content").cast(TEXT), "\n", 2)
    parts_df = files.select(
        col("_metadata.file_path").alias("path"), parts.alias("parts")
    )
    positions_df = _with_column_positions(
        parts_df.withColumn("header", get("parts", 0)), schema, metadata
    )
    records = positions_df.withColumn("text", explode(extract_records(get("parts", 1))))
    return _parse_records(records, schema, list(metadata))


def parse_split_files(
    lines: DataFrame, schema: StructType, metadata: Mapping[str, Column]
) -> DataFrame:
    """Parse files of any size from the `text` source. The output matches `parse_whole_files`."""
    headers, records = records_from_lines(lines)
    positions_df = _with_column_positions(headers, schema, metadata)
    return _parse_records(
        skew_safe_join(records, positions_df, "path"), schema, list(metadata)
    )


def _with_column_positions(
    files: DataFrame, schema: StructType, metadata: Mapping[str, Column]
) -> DataFrame:
    """Add file metadata and each column's zero-based header position, computed once per file."""
    header_line = btrim("header", lit("\N{BYTE ORDER MARK}\r"))
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in schema.names
    )
    return (
        files.withColumns({**metadata, "header_line": header_line})
        .selectExpr(
            "*",
            f"transform({_split_fields_sql('header_line')}, x -> {_unquote_sql('x')}) AS names",
        )
        .selectExpr("*", f"array({positions}) AS positions", "size(names) AS width")
        .selectExpr(
            "*", f"array_min(positions) >= 0 AND width = {len(schema)} AS header_fits"
        )
    )


def _parse_records(
    records: DataFrame, schema: StructType, metadata_cols: list[str]
) -> DataFrame:
    """Parse each non-empty `text` into typed columns and validate the record.

    Empty fields, missing trailing fields and columns absent from the header become null. `reason`
    is 'extra_fields' if there are too many fields, or 'bad_value' if a value is invalid for its type.
    """
    passthrough_cols = [*metadata_cols, "header_line", "header_fits", "record_text"]
    field_exprs = [
        f"get(fields, positions[{i}]) AS field_{name}"
        for i, name in enumerate(schema.names)
    ]
    unquote_exprs = [
        f"{_unquote_sql(f'field_{name}')} AS text_{name}" for name in schema.names
    ]
    reason = when(col("has_surplus"), "extra_fields").when(
        _has_bad_value(schema), "bad_value"
    )
    return (
        records.withColumn("record_text", rtrim("text", lit("\r")))
        .filter("record_text != ''")
        # Wrap in explode(), otherwise a downstream filter would re-split the record for every column.
        .selectExpr(
            "*", f"explode(array({_split_fields_sql('record_text')})) AS fields"
        )
        .selectExpr(
            *passthrough_cols, *field_exprs, "size(fields) > width AS has_surplus"
        )
        .selectExpr("*", *unquote_exprs)
        .selectExpr(
            "*", *(f"{_cast_field_sql(field)} AS {field.name}" for field in schema)
        )
        .withColumn("reason", reason)
        .selectExpr(*passthrough_cols, *schema.names, "reason")
    )


def _split_fields_sql(line_col: str) -> str:
    """Build SQL to split a record into raw fields. Most have no quotes and use a plain split."""
    quote_aware_split = f"regexp_extract_all({line_col} || ',', r'({FIELD_PATTERN}),')"
    return f"""if(contains({line_col}, '"'), {quote_aware_split}, split({line_col}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unquoted}, {field})"""


def _cast_field_sql(field: StructField) -> str:
    text_col = f"text_{field.name}"
    if field.dataType == TEXT:
        return f"nullif({text_col}, '')"
    is_well_formed = rf"{text_col} RLIKE r'\A{VALUE_PATTERNS[type(field.dataType)]}\z'"
    cast_input = (
        f"substring_index({text_col}, '.', 1)" if field.dataType == INT else text_col
    )
    return f"if({is_well_formed}, try_cast({cast_input} AS {field.dataType.simpleString()}), NULL)"


def _has_bad_value(schema: StructType) -> Column:
    """Flag rows where a strict column parsed to null from text that isn't empty or a null marker."""
    null_literals = ", ".join(f"'{marker}'" for marker in ["", *NULL_MARKERS])
    strict_cols = [field.name for field in schema if _is_strict(field)]
    conditions = [
        f"({name} IS NULL AND text_{name} NOT IN ({null_literals}))"
        for name in strict_cols
    ]
    return expr(" OR ".join(conditions) or "false")


def _is_strict(field: StructField) -> bool:
    if field.dataType == TIMESTAMP:
        return not any(keyword in field.name for keyword in LENIENT_TIMESTAMP_NAMES)
    return field.dataType != TEXT
