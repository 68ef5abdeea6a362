"""Streaming jobs over the order change feed, which may contain out-of-order and duplicate events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from retail_mart import schemas
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.timestamps import (
    duration,
    truncate_to_hour,
    timestamp_ntz_literal,
)
from retail_mart.schemas import BIGINT, ORDER_UPDATES, TEXT, TIMESTAMP
from retail_mart.sources.table import DELETED_COLUMN
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming.sink import StreamOptions, is_batch_pending, start

LATE_AFTER_HOURS = 24
DISPATCH_WITHIN_HOURS = 72
RESOLVING_STATUSES = ["shipped", "delivered", "canceled", "unavailable"]

STATUS_COUNTS_SCHEMA = schemas.columns(
    window_start=TIMESTAMP,
    order_status=TEXT,
    timely_updates=BIGINT,
    late_updates=BIGINT,
)
ALERTS_SCHEMA = schemas.columns(
    order_id=TEXT, approved_at=TIMESTAMP, due_at=TIMESTAMP, resolved_at=TIMESTAMP
)


def track_order_states(
    updates: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `live_order_states`: latest update, first update time and update count per order."""
    latest_columns = [
        "changed_at",
        "update_id",
        "order_status",
        "order_delivered_customer_date",
    ]
    changes = updates.filter(all_not_null("order_id")).select(
        "order_id", *latest_columns
    )
    states = (
        changes.dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            F.max(struct(*latest_columns)).alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
            count("*").alias("updates"),
        )
        .select(
            "order_id",
            "latest.update_id",
            "latest.changed_at",
            "latest.order_status",
            "latest.order_delivered_customer_date",
            "first_changed_at",
            "updates",
        )
    )
    table = warehouse.table("live_order_states")
    table.create_if_absent(states.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, ["order_id"])

    return start(states, warehouse, "order_states", write_batch, options, mode="update")


def count_status_changes(
    updates: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `live_status_counts` by hour and status; append late updates to `live_late_updates`.

    Lateness is derived from each row's timestamps rather than a watermark, so a replay produces
    the same counts.
    """
    counts_table = warehouse.table("live_status_counts")
    late_table = warehouse.table("live_late_updates")
    counts_table.create_if_absent(STATUS_COUNTS_SCHEMA)
    late_table.create_if_absent(ORDER_UPDATES)
    is_late = col("received_at") > col("changed_at") + duration(hours=LATE_AFTER_HOURS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(late_table, batch_id):
            late_table.append(
                batch_df.filter(is_late).hint("rebalance"), batch=batch_id
            )
        if is_batch_pending(counts_table, batch_id):
            increments = batch_df.select(
                truncate_to_hour("changed_at").alias("window_start"),
                "order_status",
                (~is_late).cast(BIGINT).alias("timely_updates"),
                is_late.cast(BIGINT).alias("late_updates"),
            )
            grouped = (
                counts_table.read()
                .unionByName(increments)
                .groupBy("window_start", "order_status")
            )
            sums = [
                F.sum(name).alias(name) for name in ("timely_updates", "late_updates")
            ]
            counts_table.replace(grouped.agg(*sums), batch=batch_id)

    return start(
        updates.dropDuplicates(["update_id"]),
        warehouse,
        "status_counts",
        write_batch,
        options,
    )


def raise_dispatch_alerts(
    updates: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `live_dispatch_alerts`: approved orders that were not resolved within 72 hours.

    Deadlines are checked against the maximum event time seen. Orders that are not yet due are
    stored in `live_dispatch_watch`, so they trigger an alert even without further updates.
    A late update can retract an alert.
    """
    alerts = warehouse.table("live_dispatch_alerts")
    watchlist = warehouse.table("live_dispatch_watch")
    alerts.create_if_absent(ALERTS_SCHEMA)

    def first_transition_time(statuses: list[str]) -> Column:
        return F.min(when(col("order_status").isin(statuses), col("changed_at")))

    # Keep updates with a null order_id as their own group, because they still advance event time.
    milestones = updates.groupBy("order_id").agg(
        first_transition_time(["approved"]).alias("approved_at"),
        first_transition_time(RESOLVING_STATUSES).alias("resolved_at"),
        F.max("changed_at").alias("last_changed_at"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(watchlist, batch_id):
            return
        (batch_max,) = batch_df.agg(F.max("last_changed_at")).first()
        previous_max = watchlist.version().notes.get("clock")
        max_event_time = (
            max(batch_max, datetime.fromisoformat(previous_max))
            if previous_max
            else batch_max
        )

        due_at = col("approved_at") + duration(hours=DISPATCH_WITHIN_HOURS)
        approved = batch_df.filter(all_not_null("order_id", "approved_at")).withColumn(
            "due_at", due_at
        )
        unchanged = watchlist.read(ALERTS_SCHEMA).join(approved, "order_id", "anti")
        orders = approved.select(ALERTS_SCHEMA.names).unionByName(unchanged)

        is_due = col("due_at") < timestamp_ntz_literal(max_event_time)
        is_on_time = coalesce(col("resolved_at") <= col("due_at"), lit(False))
        # Write the watchlist last: until it is committed, a retry computes the same alerts.
        alerts.upsert(
            orders.filter(is_due).withColumn(DELETED_COLUMN, is_on_time), ["order_id"]
        )
        watchlist.replace(
            orders.filter(~is_due & ~is_on_time),
            batch=batch_id,
            clock=max_event_time.isoformat(),
        )

    return start(
        milestones, warehouse, "dispatch_alerts", write_batch, options, mode="update"
    )
