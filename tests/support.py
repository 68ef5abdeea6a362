"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from retail_mart import schemas
from retail_mart.definitions import definitions, resolve_dependencies
from retail_mart.operators.frames import create_local_df
from retail_mart.sources.table import Table

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Get large-data query plans on small inputs by disabling auto broadcast and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_DUCKDB_LOCK = Lock()


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_typed_row(schema: StructType, row: dict) -> dict:
    """Fill missing columns with nulls and parse dates, timestamps and decimals given as strings."""
    assert set(row) <= set(schema.names), set(row) - set(schema.names)
    typed_row = {}
    for field in schema:
        value = row.get(field.name)
        if value is not None and isinstance(field.dataType, DecimalType):
            value = Decimal(str(value))
        elif isinstance(value, str) and field.dataType == schemas.TIMESTAMP:
            value = parse_ts(value)
        elif isinstance(value, str) and field.dataType == schemas.DATE:
            value = parse_ts(value).date()
        typed_row[field.name] = value
    return typed_row


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a source or star table. Omitted columns are null."""
    schema = (schemas.SOURCES | schemas.STAR)[table]
    return create_local_df(
        spark, [make_typed_row(schema, row).values() for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.SOURCES.items():
        rows = [make_typed_row(schema, row) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_updated_orders(data_dir: str, folder: Path) -> str:
    """Copy the raw tables to `folder`, upserting the change feed into the orders."""
    tables = {name: read_table(data_dir, name) for name in schemas.RAW}
    columns = schemas.RAW["raw_orders"].names
    updated_rows = run_sql(data_dir, "SELECT * FROM orders_upsert").rows
    tables["raw_orders"] = [dict(zip(columns, row)) for row in updated_rows]
    return write_tables(folder, **tables)


@contextmanager
def stop_before_publishing(name: str) -> Iterator[None]:
    """Inject and expect a failure after a table's files are written but before they are visible."""
    original_publish = Table._publish

    def fail_before_publish(table: Table, *args) -> None:
        if table.folder.path.endswith(f"/{name}"):
            raise RuntimeError("planted stop")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planted stop"
    ):
        patch.setattr(Table, "_publish", fail_before_publish)
        yield


@contextmanager
def stop_after_publishing(name: str) -> Iterator[None]:
    """Inject and expect a failure immediately after a table's new rows become visible."""
    original_publish = Table._publish

    def fail_after_publish(table: Table, *args) -> None:
        original_publish(table, *args)
        if table.folder.path.endswith(f"/{name}"):
            raise RuntimeError("planted stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planted stop"
    ):
        patch.setattr(Table, "_publish", fail_after_publish)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if `df` has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SqlResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def run_sql(data_dir: str, sql: str) -> SqlResult:
    """Query the sources and SQL definitions in DuckDB, caching definitions per data directory."""
    with _DUCKDB_LOCK:
        conn = sql_database(data_dir)
        for name in resolve_dependencies(sql):
            conn.execute(f"CREATE TABLE IF NOT EXISTS {name} AS {definitions()[name]}")
        result = conn.sql(sql)
        types = [
            DUCKDB_TYPES.get(name, name)
            for name in (str(t).lower() for t in result.types)
        ]
        return SqlResult(list(zip(result.columns, types)), result.fetchall())


@cache
def sql_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in schemas.SOURCES:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def query_definition(data_dir: str, name: str) -> list[dict]:
    dtypes, rows = run_sql(data_dir, f"SELECT * FROM {name}")
    return [dict(zip(dict(dtypes), row)) for row in rows]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected.dtypes, (actual_df.dtypes, expected.dtypes)
    assert_same_rows(actual_df, expected.rows)


def assert_matches_definition(actual_df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(actual_df, data_dir, f"SELECT * FROM {name}")


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert multiset equality, comparing doubles with a tolerance and other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else _sort_key(value) for value in row
        ], floats

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=floats_last_key)


def _sort_key(value) -> str:
    return repr(
        Decimal(value).normalize() if isinstance(value, (int, Decimal)) else value
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
