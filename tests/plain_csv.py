"""Record-by-record reference implementation of the CSV validation rules, using the csv module."""

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import StructField

from retail_mart import schemas


@dataclass(frozen=True)
class ValidationResult:
    table: str
    drop_date: date
    file_name: str
    header_line: str
    record_text: str
    row: dict | None
    reason: str | None


def validate_archive(archive: list[dict]) -> Iterator[ValidationResult]:
    for record in archive:
        match = re.fullmatch(r"([a-z_]+)-.*\.csv", record["file_name"])
        table = match and f"raw_{match[1]}"
        if table in schemas.RAW and record["record_text"]:
            source_columns = ("drop_date", "file_name", "header_line", "record_text")
            source_values = [record[name] for name in source_columns]
            yield ValidationResult(
                table, *source_values, *_validate_record(table, *source_values[2:])
            )


def filter_latest_drop(
    results: list[ValidationResult], table: str
) -> list[ValidationResult]:
    table_results = [result for result in results if result.table == table]
    latest_date = max((result.drop_date for result in table_results), default=None)
    return [result for result in table_results if result.drop_date == latest_date]


def _validate_record(
    table: str, header: str, record: str
) -> tuple[dict | None, str | None]:
    columns, fields = (
        next(csv.reader(io.StringIO(line, newline=""))) for line in (header, record)
    )
    if len(fields) > len(columns):
        return None, "extra_fields"
    raw_row = dict(zip(columns, fields))
    try:
        return {
            f.name: _parse_value(f, raw_row.get(f.name, "")) for f in schemas.RAW[table]
        }, None
    except ValueError:
        return None, "bad_value"


def _parse_value(field: StructField, text: str):
    if field.dataType == schemas.TEXT:
        return text or None
    if text in ("", "NA", "NULL", "nan"):
        return None
    if field.dataType == schemas.TIMESTAMP:
        try:
            timestamp_format = {10: "%Y-%m-%d", 19: "%Y-%m-%d %H:%M:%S"}.get(
                len(text), ""
            )
            return datetime.strptime(text, timestamp_format)
        except ValueError:
            if "timestamp" in field.name or "date" in field.name:
                return None
            raise
    if field.dataType == schemas.INT:
        number = int(text.removesuffix(".0"))
        if not -(2**31) <= number < 2**31:
            raise ValueError(text)
        return number
    if not re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)", text):
        raise ValueError(text)
    amount = Decimal(text).quantize(
        Decimal(1).scaleb(-field.dataType.scale), ROUND_HALF_UP
    )
    if len(amount.as_tuple().digits) > field.dataType.precision:
        raise ValueError(text)
    return amount
