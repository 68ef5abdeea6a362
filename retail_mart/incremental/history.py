"""Build an SCD Type 2 order status history from the change feed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    stack,
    to_date,
    when,
)

from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.running import SLICE_ID, with_range_slices

_CHANGE_ORDER_COLUMNS = ["changed_at", "update_id"]


def status_history(updates: DataFrame) -> DataFrame:
    """Return one row per order status period, valid until the next period starts."""
    changes = updates.filter(all_not_null("order_id")).select(
        "order_id", *_CHANGE_ORDER_COLUMNS, "order_status"
    )
    periods = (
        _with_version(changes.distinct())
        .groupBy("order_id", "version", "order_status")
        .agg(F.min("changed_at").alias("valid_from"), count("*").alias("updates"))
    )
    # Also emit each period under the previous version to set that version's `valid_to`.
    is_own_version = col("target") == col("version")
    return (
        periods.withColumn("target", explode(array("version", col("version") - 1)))
        .filter(col("target") > 0)
        .groupBy("order_id", "target")
        .agg(
            F.max(when(is_own_version, col("order_status"))).alias("order_status"),
            F.min("valid_from").alias("valid_from"),
            F.max(when(~is_own_version, col("valid_from"))).alias("valid_to"),
            bool_and(is_own_version).alias("is_current"),
            F.max(when(is_own_version, col("updates"))).alias("updates"),
        )
        .withColumnRenamed("target", "version")
    )


def daily_status_counts(history: DataFrame) -> DataFrame:
    """Return end-of-day order counts by status for every day from the first change to the last.

    Each period contributes +1 on its start date and -1 on its end date, so periods are aggregated
    to one delta per day and status before they are joined to the date spine.
    """
    boundaries = stack(
        lit(2), to_date("valid_from"), lit(1), to_date("valid_to"), lit(-1)
    )
    deltas = history.select("order_status", boundaries.alias("day", "step")).filter(
        all_not_null("day")
    )
    deltas = materialize(
        deltas.groupBy("order_status", "day").agg(F.sum("step").alias("step"))
    )

    date_range = deltas.agg(sequence(F.min("day"), F.max("day"))).scalar()
    statuses = deltas.select("order_status").distinct().withColumn("days", date_range)
    date_spine = statuses.select("order_status", explode("days").alias("day"))
    order_count = F.sum(coalesce_zero("step")).over(
        Window.partitionBy("order_status").orderBy("day")
    )
    daily_deltas = skew_safe_join(
        date_spine, deltas, ["order_status", "day"], "left", nulls_match=True
    )
    return daily_deltas.select("day", "order_status", order_count.alias("orders"))


def _with_version(changes: DataFrame) -> DataFrame:
    """Add a `version` that numbers each order's runs of consecutive rows with the same status.

    Runs are numbered within range slices to avoid sorting an entire order in one task. If an order
    spans multiple slices, its run numbers are offset by the run count of the preceding slices,
    minus one for each slice boundary that a run crosses.
    """
    slices = with_range_slices(changes, ["order_id"], _CHANGE_ORDER_COLUMNS)
    slice_window = Window.partitionBy("order_id", SLICE_ID).orderBy(
        *_CHANGE_ORDER_COLUMNS
    )
    same_status = _same_status_flag("order_status", "order_status", slice_window)
    numbered = slices.withColumn("starts", 1 - same_status).withColumn(
        "run", F.sum("starts").over(slice_window)
    )

    order_window = Window.partitionBy("order_id").orderBy(SLICE_ID)
    run_offset = F.sum(col("runs") - col("crossed")).over(order_window) - col("runs")
    offsets = (
        numbered.groupBy("order_id", SLICE_ID)
        .agg(
            F.max("run").alias("runs"),
            min_by("order_status", "run").alias("first_status"),
            max_by("order_status", "run").alias("last_status"),
        )
        .withColumn(
            "crossed", _same_status_flag("first_status", "last_status", order_window)
        )
        .select("order_id", SLICE_ID, run_offset.alias("offset"))
        .filter(col("offset") > 0)
    )
    # Only the first order in a slice can have an offset, so the broadcast has at most one row per
    # shuffle partition.
    joined = numbered.join(broadcast(offsets), ["order_id", SLICE_ID], "left")
    return joined.withColumn(
        "version", (col("run") + coalesce_zero("offset")).cast("int")
    )


def _same_status_flag(
    status_col: str, previous_status_col: str, window: WindowSpec
) -> Column:
    """Return 1 if a previous row exists and its `previous_status_col` equals `status_col`, else 0."""
    is_same_status = col(status_col).eqNullSafe(lag(previous_status_col).over(window))
    return ((row_number().over(window) > 1) & is_same_status).cast("int")
