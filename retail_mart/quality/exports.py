"""Change detection between consecutive exports.

Each export fully overwrites its table, so a truncated export would silently delete warehouse
data. A high count of removed keys reveals this before the load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit

from retail_mart import schemas
from retail_mart.functions.columns import all_not_null
from retail_mart.operators.frames import create_empty_df, union_all
from retail_mart.quality.keys import NATURAL_KEYS
from retail_mart.schemas import BIGINT, DATE, TEXT
from retail_mart.sources.landing import Export, LandingFolder, is_accepted

CHANGES_SCHEMA = schemas.columns(
    table_name=TEXT,
    previous_drop_date=DATE,
    drop_date=DATE,
    added_keys=BIGINT,
    removed_keys=BIGINT,
    changed_keys=BIGINT,
    unchanged_keys=BIGINT,
)


def export_changes(landing: LandingFolder) -> DataFrame:
    """Count added, removed, changed and unchanged natural keys in each table's latest export.

    Tables with fewer than two exports are skipped. Only accepted records with no null key columns
    are compared, and exact duplicates are ignored.
    """
    export_pairs = [landing.exports_of(table)[-2:] for table in landing.routes]
    diffs = [_diff_exports(landing, *pair) for pair in export_pairs if len(pair) == 2]
    return union_all([create_empty_df(landing.spark, CHANGES_SCHEMA), *diffs])


def _diff_exports(
    landing: LandingFolder, previous: Export, latest: Export
) -> DataFrame:
    key_columns = NATURAL_KEYS[latest.table]
    is_latest = col("drop_date").eqNullSafe(latest.drop_date)
    in_previous = col("then")
    in_latest = col("now")
    return (
        landing.read([previous, latest])
        .filter(is_accepted() & all_not_null(*key_columns))
        .groupBy(*schemas.RAW[latest.table].names)
        .agg(bool_or(~is_latest).alias("then"), bool_or(is_latest).alias("now"))
        .groupBy(*key_columns)
        .agg(
            bool_or(in_previous).alias("then"),
            bool_or(in_latest).alias("now"),
            bool_and(in_previous & in_latest).alias("same"),
        )
        .agg(
            lit(latest.table).alias("table_name"),
            lit(previous.drop_date).cast(DATE).alias("previous_drop_date"),
            lit(latest.drop_date).alias("drop_date"),
            count_if(~in_previous).alias("added_keys"),
            count_if(~in_latest).alias("removed_keys"),
            count_if(in_previous & in_latest & ~col("same")).alias("changed_keys"),
            count_if("same").alias("unchanged_keys"),
        )
    )
