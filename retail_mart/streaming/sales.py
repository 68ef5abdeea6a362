"""Stream order lines from landed CSV files into a table, and from there into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retail_mart import schemas
from retail_mart.concurrency import run_concurrently
from retail_mart.functions.numeric import money_sum
from retail_mart.functions.timestamps import month_of
from retail_mart.operators.joins import broadcast_if_small, is_small
from retail_mart.operators.lineage import cached, materialize
from retail_mart.operators.skew import HotKeys
from retail_mart.plans import direct, reports
from retail_mart.schemas import FACT_KEY, TEXT
from retail_mart.sources import landing
from retail_mart.sources.files import Folder, literal_path
from retail_mart.sources.table import Table
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming.sink import (
    FILES_PER_BATCH,
    StreamOptions,
    is_batch_pending,
    write_keyed_snapshot,
    start,
)

LANDED_LINES_SCHEMA = StructType(list(schemas.RAW["raw_order_items"])).add(
    "file_name", TEXT
)

# Join key between the order lines and each lookup table.
_LOOKUP_KEYS = {"products": "product_id", "sellers": "seller_id", "orders": "order_id"}

# Raw order-line columns retained in the fact table, which are enough to rebuild a fact row.
_LINE_COLUMNS = [*FACT_KEY, "product_id", "seller_id", "price", "freight_value"]


def ingest_order_lines(
    landing_path: str,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each landed order-line file to `live_order_items` exactly once.

    Invalid records are quarantined in `rejected_live_order_items`. The stream only discovers
    files; each batch is read with the declared schema by the same code as the nightly load.
    """
    spark = warehouse.spark
    target = warehouse.table("live_order_items")
    quarantine = warehouse.table("rejected_live_order_items")
    target.create_if_absent(LANDED_LINES_SCHEMA)
    quarantine.create_if_absent(landing.QUARANTINE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(target, batch_id):
            return
        source = landing.LandingFolder(
            spark, landing_path, only=[f.path for f in batch_df.collect()]
        )
        exports = source.exports_of("raw_order_items")
        with cached(source.read(exports)) as lines:
            if is_batch_pending(quarantine, batch_id):
                rejected = lines.filter(landing.is_rejected()).select(
                    landing.QUARANTINE_SCHEMA.names
                )
                quarantine.append(rejected.hint("rebalance"), batch=batch_id)
            target.append(
                lines.filter(landing.is_accepted()).select(LANDED_LINES_SCHEMA.names),
                batch=batch_id,
            )

    folder = Folder(spark, landing_path)
    folder.make()
    is_order_line_file = landing.LandingFolder(spark, landing_path).feeds(
        "raw_order_items"
    )
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp_ltz, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(literal_path(folder.path))
        .filter(is_order_line_file & (col("length") > 0))
        .select("path")
    )
    return start(files, warehouse, "landed_order_lines", write_batch, options)


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Return the loaded row count, rejected row count and loaded revenue per ingested file."""
    loaded = warehouse.read("live_order_items").select("file_name", "price")
    rejected = warehouse.read("rejected_live_order_items").select("file_name", "reason")
    return (
        loaded.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(isnull("reason")).alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
            money_sum("price").alias("revenue"),
        )
    )


def snapshot_fact_lookups(raw_tables: direct.RawTables) -> dict[str, Table]:
    """Write a one-time snapshot of the fact table's static lookups from the current raw tables."""
    lookups = direct.build_fact_lookups(raw_tables)

    def write_lookup(name: str) -> tuple[str, Table]:
        max_rows = raw_tables[f"raw_{name}"].count()
        return name, write_keyed_snapshot(
            getattr(lookups, name), _LOOKUP_KEYS[name], max_rows
        )

    return dict(
        run_concurrently(lookups.orders.sparkSession, write_lookup, _LOOKUP_KEYS)
    )


def load_sales_fact(
    lines: DataFrame,
    lookups: dict[str, Table],
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `live_fact_sales` so that it matches a full refresh of all order lines so far.

    A line whose key already exists is deduplicated against the stored line by the same code as in
    a full refresh. A small batch reads only the fact and lookup buckets that contain its keys.
    A large batch joins the full lookups, because prefiltering them would shuffle the rows twice.
    """
    fact = warehouse.table("live_fact_sales")
    fact.create_if_absent(schemas.STAR["fact_sales"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Few keys recur, so match on the key columns first to avoid shuffling the other columns.
        existing_keys = fact.read(matching=batch_df.select(FACT_KEY)).select(FACT_KEY)
        existing_lines = materialize(
            fact.read(matching=broadcast_if_small(existing_keys)).select(_LINE_COLUMNS)
        )
        candidates = batch_df.select(_LINE_COLUMNS).unionByName(existing_lines)
        if is_small(candidates):
            lookup_ids = {
                name: broadcast(candidates).select(key)
                for name, key in _LOOKUP_KEYS.items()
            }
            hot_keys = HotKeys()
        else:
            lookup_ids, hot_keys = {}, direct.find_line_hot_keys(candidates)
        lookup_dfs = {
            name: lookups[name].read(matching=lookup_ids.get(name))
            for name in _LOOKUP_KEYS
        }
        fact_df = direct.build_fact_from_lines(
            candidates, direct.FactLookups(**lookup_dfs), hot_keys
        )
        fact.upsert(fact_df, FACT_KEY, expected_rows=batch_df.count())

    return start(lines, warehouse, "fact_sales", write_batch, options)


def seller_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate line count, order count and revenue by seller and purchase month."""
    return fact.groupBy("seller_id", month_of("purchased_at").alias("month")).agg(
        reports.total_items(),
        reports.total_orders(),
        money_sum("price").alias("revenue"),
    )
