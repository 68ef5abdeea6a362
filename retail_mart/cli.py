"""Build, update and read a marketplace warehouse."""

import argparse
import logging
import os
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from retail_mart import schemas
from retail_mart.catalog import QUERIES
from retail_mart.incremental.feed import apply_order_changes
from retail_mart.plans import load, refresh, reports, totals
from retail_mart.plans.publish import PUBLISHED, publish
from retail_mart.plans.tables import Tables
from retail_mart.quality import alerts, closing
from retail_mart.quality.exports import export_changes
from retail_mart.session import build_session
from retail_mart.sources.database import BATCH_ROWS, MAX_CONNECTIONS, Database
from retail_mart.sources.landing import (
    FILE_NAME_TEMPLATE,
    ROUTES,
    LandingFolder,
    build_routes,
)
from retail_mart.sources.views import get_view_name, register_views
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming import orders, reviews, sales, sessions
from retail_mart.streaming.replay import read_parquet_stream
from retail_mart.streaming.sink import FILES_PER_BATCH, StreamOptions

# Credentials come from the environment, which keeps them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {
    "user": "RETAIL_MART_DB_USER",
    "password": "RETAIL_MART_DB_PASSWORD",
}

STREAMS = [
    "order-lines",
    "sales-fact",
    "order-states",
    "status-counts",
    "dispatch-alerts",
    "delivery-reviews",
    "buyer-sessions",
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a check failed under `--strict`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("retail_mart").setLevel(logging.INFO)

    result = args.run(Warehouse(spark or build_session(), args.warehouse), args)
    if result is None:
        return 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return int(args.strict and not result.filter(col("status") == "FAIL").isEmpty())


def _refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the landed exports, rebuild every layer and run the closing checks."""
    return refresh.refresh(
        _get_landing_folder(warehouse, args), warehouse, args.min_fact_rows, args.resume
    )


def _catch_up(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Refresh for each night not yet handled, and record its checks and alerts."""
    history = alerts.backfill_nightly_runs(
        _get_landing_folder(warehouse, args), warehouse, args.min_fact_rows
    )
    return history.orderBy(desc("drop_date"), "check_name")


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the landed CSV exports into the raw layer."""
    load.load_raw(_get_landing_folder(warehouse, args), warehouse, args.resume)
    return load.summarize_load(warehouse)


def _validate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Quarantine the unloadable records of every drop, without loading any."""
    return load.validate_landing(_get_landing_folder(warehouse, args), warehouse)


def _compare(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare each table's latest export with the one before, without loading either."""
    return export_changes(_get_landing_folder(warehouse, args))


def _attach(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Use a folder of Parquet extracts as the raw layer."""
    warehouse.attach_raw(args.extracts)
    return closing.raw_row_counts(Tables(warehouse.spark, warehouse.path))


def _stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the staging layer from the raw layer."""
    refresh.write_staging(warehouse, args.resume)
    return totals.staging_totals(warehouse)


def _star(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the dimensions and the fact from the staging layer."""
    refresh.write_star(warehouse, args.resume)
    return totals.star_totals(warehouse)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the six reports from the star schema."""
    refresh.write_reports(warehouse, args.resume)
    return totals.report_totals(warehouse)


def _check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the closing checks and the summary on the stored tables."""
    fact = warehouse.read("fact_sales")
    monthly = warehouse.read("agg_monthly_revenue")
    return closing.build_post_load_report(fact, monthly, args.min_fact_rows)


def _update(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply Parquet files of order changes without a full refresh."""
    updates = warehouse.spark.read.schema(schemas.ORDER_UPDATES).parquet(args.changes)
    return apply_order_changes(warehouse, updates).orderBy("month")


def _publish(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the fact and the reports in a relational database."""
    properties = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(
        warehouse.spark, args.url, properties, args.batch_rows, args.connections
    )
    return publish(warehouse, database, args.tables)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a live table current from the files that arrive in a folder."""
    _start_stream(warehouse, args).awaitTermination()


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a ready-made query on a warehouse or on a folder of Parquet extracts."""
    result = QUERIES[args.name](warehouse.spark, warehouse.path)
    is_report = args.name in reports.DISPLAY_ORDER
    return reports.sort_for_display(args.name, result) if is_report else result


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run SQL on tables named like reporting.agg_state_revenue."""
    words = set(re.findall(r"\w+", args.statement.lower()))
    mentioned = [
        name for name in warehouse.table_names() if get_view_name(name) in words
    ]
    register_views(warehouse, mentioned)
    return warehouse.spark.sql(args.statement)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the tables that updates and streams have left in pieces. Stop the streams first."""
    for name in warehouse.table_names():
        warehouse.table(name).compact()


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders and version files that have been out of use for a while."""
    min_age = timedelta(hours=args.min_age_hours)
    for table in map(warehouse.table, warehouse.table_folders()):
        for path in table.unused_folders(min_age) + table.superseded_versions(min_age):
            print(path)


def _get_landing_folder(warehouse: Warehouse, args: Namespace) -> LandingFolder:
    return LandingFolder(
        warehouse.spark, args.landing, build_routes(args.names) | dict(args.route)
    )


def _route(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in ROUTES or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATTERN with one of {', '.join(ROUTES)}"
        )
    return table, pattern


def _start_stream(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    def arriving(table: str) -> DataFrame:
        folder = f"{args.inbox}/{table}"
        schema = schemas.SOURCES[table]
        return read_parquet_stream(
            warehouse.spark, folder, schema, args.files_per_batch
        )

    stored = Tables(warehouse.spark, warehouse.path)
    target = warehouse, StreamOptions(every=args.every)
    match args.job:
        case "order-lines":
            return sales.ingest_order_lines(args.inbox, *target, args.files_per_batch)
        case "sales-fact":
            lookups = sales.snapshot_fact_lookups(stored)
            return sales.load_sales_fact(arriving("raw_order_items"), lookups, *target)
        case "order-states":
            return orders.track_order_states(arriving("order_updates"), *target)
        case "status-counts":
            return orders.count_status_changes(arriving("order_updates"), *target)
        case "dispatch-alerts":
            return orders.raise_dispatch_alerts(arriving("order_updates"), *target)
        case "delivery-reviews":
            feeds = arriving("order_updates"), arriving("raw_order_reviews")
            return reviews.match_delivery_reviews(*feeds, *target)
        case _:
            buyers = sessions.snapshot_buyer_lookup(stored["raw_customers"])
            return sessions.track_buyer_sessions(
                arriving("raw_orders"), buyers, *target
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retail-mart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        summary = run.__doc__
        parents = [common, *shared]
        sub = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        sub.set_defaults(run=run, strict=False)
        return sub

    common, landed, resumable, checked = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("warehouse", help="a folder that every executor can reach")
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    landed.add_argument("landing", help="the folder in which the CSV exports land")
    landed.add_argument(
        "--names", default=FILE_NAME_TEMPLATE, help="how files are named: %(default)s"
    )
    landed.add_argument(
        "--route",
        type=_route,
        action="append",
        default=[],
        metavar="TABLE=PATTERN",
        help="other file names for one table, such as raw_orders='*_orders.csv'",
    )
    resumable.add_argument(
        "--resume", action="store_true", help="skip tables that are up to date"
    )
    checked.add_argument("--min-fact-rows", type=int, default=closing.MIN_FACT_ROWS)
    checked.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )

    command(_refresh, landed, resumable, checked)
    command(_catch_up, landed, checked)
    command(_load, landed, resumable)
    command(_validate, landed)
    command(_compare, landed)
    command(_attach).add_argument(
        "extracts", help="a folder with raw_orders.parquet and so on"
    )
    for stage in (_stage, _star, _report):
        command(stage, resumable)
    command(_check, checked)
    command(_update).add_argument(
        "changes", help="Parquet files of the order change feed"
    )

    publishing = command(_publish)
    publishing.add_argument(
        "url", help=f"JDBC address; set {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    )
    publishing.add_argument("--batch-rows", type=int, default=BATCH_ROWS)
    publishing.add_argument("--connections", type=int, default=MAX_CONNECTIONS)
    publishing.add_argument(
        "--tables", nargs="+", default=PUBLISHED, help="publish these instead"
    )

    streaming = command(_stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "inbox", help="the landing folder, or one Parquet folder per table"
    )
    streaming.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    streaming.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    command(_query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command(_sql).add_argument("statement")
    command(_compact)
    command(_unused).add_argument(
        "--min-age-hours",
        type=float,
        default=24,
        help="longer than any job runs: %(default)s",
    )
    return parser
