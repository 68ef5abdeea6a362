"""Entry points for the streaming jobs, each taking a Spark session and a data directory.

Each replays stored tables through its job in several batches, restarting the job between them,
writes to a new warehouse in the shared scratch directory, and returns the final state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retail_mart import scratch
from retail_mart.operators.batches import split_by_arrival_time
from retail_mart.plans.tables import Tables
from retail_mart.sources import landing
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming import orders, reviews, sales, sessions
from retail_mart.streaming.replay import replay

NUM_BATCHES = 3

# The column that best approximates a row's arrival time in each table.
ARRIVAL_TIME_COLUMNS = {
    "order_updates": "received_at",
    "raw_orders": "order_approved_at",
    "raw_order_items": "shipping_limit_date",
    "raw_order_reviews": "review_answer_timestamp",
}


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived order-line files as they land and return per-file totals."""
    warehouse = Warehouse.in_scratch(spark)
    landing_path = scratch.new_folder(spark, "landing")
    routes = {"raw_order_items": landing.ROUTES["raw_order_items"]}
    archive = landing.filter_routed_records(
        Tables(spark, data_dir)["landing_records"], routes
    )
    (first_file,) = archive.agg(F.min("file_name")).first()
    is_first_file = col("file_name") == lit(first_file)
    for batch_filter in (is_first_file, ~is_first_file):
        landing.restore_archive(archive.filter(batch_filter), landing_path)
        sales.ingest_order_lines(landing_path, warehouse).awaitTermination()
    return sales.summarize_ingestion(warehouse)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines into the live fact table and return revenue per seller and month."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    lookups = sales.snapshot_fact_lookups(tables)
    job = partial(sales.load_sales_fact, lookups=lookups, warehouse=warehouse)
    replay(job, _build_feed_batches(tables, "raw_order_items"))
    return sales.seller_revenue_by_month(warehouse.read("live_fact_sales"))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status according to the change feed."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    job = partial(orders.track_order_states, warehouse=warehouse)
    replay(job, _build_feed_batches(tables, "order_updates"))
    return warehouse.read("live_order_states")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late order updates per hour and status."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    job = partial(orders.count_status_changes, warehouse=warehouse)
    replay(job, _build_feed_batches(tables, "order_updates"))
    return warehouse.read("live_status_counts")


def stream_dispatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved orders that were neither shipped nor canceled within 72 hours."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    job = partial(orders.raise_dispatch_alerts, warehouse=warehouse)
    replay(job, _build_feed_batches(tables, "order_updates"))
    return warehouse.read("live_dispatch_alerts")


def stream_delivery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries left-joined to the reviews answered within a week of delivery."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    job = partial(reviews.match_delivery_reviews, warehouse=warehouse)
    replay(
        job,
        _build_feed_batches(tables, "order_updates"),
        _build_feed_batches(tables, "raw_order_reviews"),
    )
    return warehouse.read("live_delivery_reviews")


def stream_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each buyer's orders into shopping sessions."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    buyers = sessions.snapshot_buyer_lookup(tables["raw_customers"])
    job = partial(sessions.track_buyer_sessions, buyers=buyers, warehouse=warehouse)
    replay(job, _build_feed_batches(tables, "raw_orders"))
    return warehouse.read("live_buyer_sessions")


def _build_feed_batches(tables: Tables, name: str) -> list[DataFrame]:
    return split_by_arrival_time(tables[name], ARRIVAL_TIME_COLUMNS[name], NUM_BATCHES)
