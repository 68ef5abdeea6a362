"""Backfill of nightly file drops, with a history of check results and alerts.

Both history tables commit the last processed night together with its rows, and the check history
is written last. An interrupted night can therefore be rerun without writing duplicates.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, when

from retail_mart import schemas
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.frames import conform_to_schema
from retail_mart.plans.refresh import refresh
from retail_mart.quality.closing import MIN_FACT_ROWS
from retail_mart.schemas import BIGINT, DATE, TEXT
from retail_mart.sources.landing import LandingFolder
from retail_mart.sources.table import Table
from retail_mart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERTS_SCHEMA = schemas.columns(drop_date=DATE, check_name=TEXT, value=BIGINT)
CHECKS_SCHEMA = schemas.columns(
    drop_date=DATE, check_name=TEXT, value=BIGINT, status=TEXT
)


def backfill_nightly_runs(
    landing: LandingFolder, warehouse: Warehouse, min_fact_rows: int = MIN_FACT_ROWS
) -> DataFrame:
    """Refresh and check the warehouse for each night after the last one processed, oldest first.

    All check results are appended to `history_checks`, and failures also to `history_alerts` for
    downstream alerting. Failed checks do not stop the backfill. Returns the output of
    `get_check_history`.
    """
    checks_table = warehouse.table("history_checks")
    alerts_table = warehouse.table("history_alerts")
    for night in landing.nights:
        if _is_night_processed(checks_table, night):
            continue
        log.info("Catching up on the night of %s", night)
        report = refresh(landing.up_to(night), warehouse, min_fact_rows, resume=True)
        dated_report = report.withColumns(
            {"drop_date": lit(night), "check_name": col("metric")}
        )
        checks = conform_to_schema(
            dated_report.filter(isnotnull("status")), CHECKS_SCHEMA
        ).hint("rebalance")
        if not _is_night_processed(alerts_table, night):
            alerts_table.append(
                conform_to_schema(checks.filter("status = 'FAIL'"), ALERTS_SCHEMA),
                night=night.isoformat(),
            )
        checks_table.append(checks, night=night.isoformat())
    return get_check_history(warehouse)


def get_check_history(warehouse: Warehouse) -> DataFrame:
    """Return nightly check results with their `alerts` count and `failing_since` date."""
    join_keys = ["drop_date", "check_name"]
    alert_counts = (
        warehouse.table("history_alerts").read(ALERTS_SCHEMA).groupBy(join_keys).count()
    )
    window = Window.partitionBy("check_name").orderBy("drop_date")
    is_failing = col("status") == "FAIL"
    failure_start = when(
        is_failing & ~lag(is_failing, 1, False).over(window), col("drop_date")
    )
    return (
        warehouse.table("history_checks")
        .read(CHECKS_SCHEMA)
        .withColumn("began", failure_start)
        .withColumn("failing_since", when(is_failing, F.max("began").over(window)))
        .join(alert_counts, join_keys, "left")
        .select(
            *CHECKS_SCHEMA.names,
            "failing_since",
            coalesce_zero("count").alias("alerts")
        )
    )


def _is_night_processed(table: Table, night: date) -> bool:
    return table.version().notes.get("night", "") >= night.isoformat()
