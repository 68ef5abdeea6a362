"""Helpers for column references and predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def pass_or_fail(condition: Column) -> Column:
    """Return PASS if the condition is true, or FAIL if it is false or null."""
    return when(condition, "PASS").otherwise("FAIL")
