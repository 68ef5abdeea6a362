"""Column profiling and validation against the size limits that downstream consumers expect."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from retail_mart import schemas
from retail_mart.functions.columns import pass_or_fail, all_not_null
from retail_mart.operators.frames import create_local_df, union_all
from retail_mart.schemas import BOOLEAN, TEXT

# Maximum string lengths and monetary amounts for star schema columns in a relational database.
TEXT_LIMITS = {
    "order_id": 32,
    "customer_id": 32,
    "product_id": 32,
    "seller_id": 32,
    "city": 100,
    "category_pt": 100,
    "category_en": 100,
    "state": 2,
    "customer_state": 2,
    "seller_state": 2,
    "zip_code_prefix": 10,
    "payment_type": 50,
}
MONEY_LIMITS = {
    "total_value": Decimal("99999999.99"),
    "total_payment": Decimal("99999999.99"),
}


def declared_type_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that exceed each column's declared size, scanning each table once."""
    return union_all(_count_table_violations(name, df) for name, df in tables.items())


def _count_table_violations(table_name: str, df: DataFrame) -> DataFrame:
    column_checks = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count(column).alias("checked_rows"),
            count_if(_exceeds_limit(column)).alias("violating_rows"),
        )
        for column in df.columns
        if column in TEXT_LIMITS or column in MONEY_LIMITS
    ]
    results = df.agg(array(*column_checks).alias("findings")).select(inline("findings"))
    return results.withColumn("status", pass_or_fail(col("violating_rows") == 0))


def _exceeds_limit(column: str) -> Column:
    if column in MONEY_LIMITS:
        return F.abs(column) > lit(MONEY_LIMITS[column])
    # SQL databases silently truncate excess trailing spaces, so those never fail an insert.
    return length(rtrim(column)) > TEXT_LIMITS[column]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, top frequency and max string length.

    All columns are unpivoted into a single value count, so each table is scanned once.
    """
    column_key = ["table_name", "column_name"]
    unpivoted = union_all(_unpivot_columns(name, df) for name, df in tables.items())
    non_null_frequency = when(all_not_null("value"), col("count"))
    profile = (
        unpivoted.groupBy(*column_key, "value")
        .count()
        .groupBy(*column_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~all_not_null("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(non_null_frequency).alias("top_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    all_columns = create_local_df(
        unpivoted.sparkSession,
        [
            (name, field.name, field.dataType == TEXT)
            for name, df in tables.items()
            for field in df.schema
        ],
        schemas.columns(table_name=TEXT, column_name=TEXT, is_text=BOOLEAN),
    )
    return (
        all_columns.join(profile, column_key, "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_count"])
        .withColumn("max_length", when(col("is_text"), col("max_length")))
        .drop("is_text")
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [col(name).cast(TEXT) for name in df.columns]
    labelled_df = df.select(lit(table_name).alias("table_name"), *string_columns)
    return labelled_df.unpivot("table_name", df.columns, "column_name", "value")
