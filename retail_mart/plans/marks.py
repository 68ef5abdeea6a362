"""First-row flags on the stored fact that let reports count distinct orders without a shuffle.

An order's lines are already colocated while the fact is built, so its first line is flagged at
that point: overall, per category and per seller. A distinct order count is then a count of flags.
The flags are hidden columns. If any are missing, reports fall back to counting distinct order IDs.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructField, StructType

from retail_mart.functions.columns import all_not_null
from retail_mart.operators.skew import find_hot_keys
from retail_mart.schemas import BOOLEAN, STAR
from retail_mart.sources.table import HIDDEN_PREFIX, Table

FIRST_OF_ORDER = f"{HIDDEN_PREFIX}first_of_order"
FIRST_OF_CATEGORY = f"{HIDDEN_PREFIX}first_of_category"
FIRST_OF_SELLER = f"{HIDDEN_PREFIX}first_of_seller"

_FLAG_GROUP_KEYS = {
    FIRST_OF_ORDER: [],
    FIRST_OF_CATEGORY: ["category_en"],
    FIRST_OF_SELLER: ["seller_id", "seller_state"],
}

FLAGGED_FACT_SCHEMA = StructType(
    [
        *STAR["fact_sales"],
        *(StructField(flag_col, BOOLEAN) for flag_col in _FLAG_GROUP_KEYS),
    ]
)


def with_first_row_flags(fact_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add first-row flags to `fact_df`, which must contain complete orders.

    All flags are null if `lines_df` has a hot `order_id` that would overload a task.
    """
    if "order_id" in find_hot_keys(order_id=lines_df.filter(all_not_null("order_id"))):
        return fact_df.withColumns(
            dict.fromkeys(_FLAG_GROUP_KEYS, lit(None).cast(BOOLEAN))
        )
    line_number = col("order_item_id")
    return fact_df.withColumns(
        {
            flag_col: line_number
            == F.min(line_number).over(Window.partitionBy("order_id", *group_keys))
            for flag_col, group_keys in _FLAG_GROUP_KEYS.items()
        }
    )


def read_for_reports(
    fact_table: Table, months: Collection[date] | None = None
) -> DataFrame:
    """Read the fact, with flags if none are null and no upsert could have removed a flagged row."""
    version = fact_table.version()
    if version.number and not version.changes:
        flagged_df = fact_table.read(FLAGGED_FACT_SCHEMA, months)
        if not flagged_df.filter(isnull(FIRST_OF_ORDER)).count():
            return flagged_df
    return fact_table.read(months=months)
