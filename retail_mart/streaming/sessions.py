"""Sessionize the live order stream to detect split checkouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from retail_mart import schemas
from retail_mart.analytics.buyers import map_accounts_to_buyers
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.timestamps import duration, period_number
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import cached
from retail_mart.schemas import BIGINT, TEXT, TIMESTAMP
from retail_mart.sources.table import DELETED_COLUMN, Table
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming.sink import (
    StreamOptions,
    is_batch_pending,
    write_keyed_snapshot,
    start,
)

SESSION_GAP_MINUTES = 30

PURCHASES_SCHEMA = schemas.columns(buyer_id=TEXT, order_id=TEXT, purchased_at=TIMESTAMP)
SESSIONS_SCHEMA = schemas.columns(
    buyer_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP, purchases=BIGINT
)


def snapshot_buyer_lookup(raw_customers: DataFrame) -> Table:
    """Write a one-time snapshot of the account-to-buyer mapping from the current customers."""
    return write_keyed_snapshot(map_accounts_to_buyers(raw_customers), "customer_id")


def track_buyer_sessions(
    orders: DataFrame,
    buyers: Table,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `live_buyer_sessions`: sequences of a buyer's purchases at most 30 minutes apart.

    Spark's session window either drops late rows or re-emits every session in each batch, so state
    is stored in tables instead. `live_purchases` is used to identify new purchases, and only the
    sessions they create, extend or merge are written.
    """
    sessions_table = warehouse.table("live_buyer_sessions")
    purchases_table = warehouse.table("live_purchases")
    sessions_table.create_if_absent(SESSIONS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accounts = buyers.read(matching=batch_df.select("customer_id"))
        purchases = (
            skew_safe_join(batch_df, accounts, "customer_id")
            .select(PURCHASES_SCHEMA.names)
            .distinct()
        )
        processed = purchases_table.read(
            PURCHASES_SCHEMA, matching=batch_df.select("order_id", "purchased_at")
        )
        with cached(
            purchases.join(processed, PURCHASES_SCHEMA.names, "anti")
        ) as new_purchases:
            if new_purchases.count() == 0:
                return
            # Write the purchases last: until they are committed, a retry still treats them as new.
            if is_batch_pending(sessions_table, batch_id):
                existing_sessions = sessions_table.read(
                    matching=new_purchases.select("buyer_id")
                )
                changes = _compute_session_changes(existing_sessions, new_purchases)
                sessions_table.upsert(
                    changes, ["buyer_id", "session_start"], batch=batch_id
                )
            purchases_table.upsert(
                new_purchases.hint("rebalance"),
                ["order_id", "purchased_at", "buyer_id"],
            )

    valid_orders = orders.select(
        "customer_id", "order_id", col("order_purchase_timestamp").alias("purchased_at")
    ).filter(all_not_null("customer_id", "order_id", "purchased_at"))
    return start(valid_orders, warehouse, "buyer_sessions", write_batch, options)


def _compute_session_changes(
    existing_sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return sessions containing new purchases, plus a tombstone for each superseded session start.

    Purchases in the same 30-minute bucket always share a session, so they are pre-aggregated. This
    leaves at most two intervals per buyer and bucket, regardless of the number of orders.
    """
    new_intervals = (
        purchases.groupBy(
            "buyer_id", period_number("purchased_at", SESSION_GAP_MINUTES * 60)
        )
        .agg(
            F.min("purchased_at").alias("session_start"),
            F.max("purchased_at").alias("session_end"),
            count("*").alias("purchases"),
        )
        .select(*SESSIONS_SCHEMA.names, lit(True).alias("is_new"))
    )
    intervals = new_intervals.unionByName(
        existing_sessions.withColumn("is_new", lit(False))
    )

    buyer_window = Window.partitionBy("buyer_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("session_start") <= max_previous_end + duration(
        minutes=SESSION_GAP_MINUTES
    )
    session_window = Window.partitionBy("buyer_id", "session")
    return (
        intervals.withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(buyer_window))
        .select(
            "buyer_id",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("purchases").over(session_window).alias("purchases"),
            (col("session_start") > F.min("session_start").over(session_window)).alias(
                DELETED_COLUMN
            ),
            F.max("is_new").over(session_window).alias("is_changed"),
            "is_new",
            "opens",
        )
        .filter(
            col("is_changed")
            & ((col("opens") == 1) | (col(DELETED_COLUMN) & ~col("is_new")))
        )
        .select(*SESSIONS_SCHEMA.names, DELETED_COLUMN)
    )
