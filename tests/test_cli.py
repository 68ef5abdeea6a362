import re
from decimal import Decimal

import pytest

from retail_mart import cli
from retail_mart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df

# Synthetic CSV exports for a storefront with a single sale.
EXPORTS = {
    "shop_orders.csv": "order_id,customer_id,order_status,order_purchase_timestamp,"
    "order_delivered_customer_date,order_estimated_delivery_date\n"
    "o,c,delivered,2022-01-01,2022-01-03,2022-01-05\n",
    "shop_order_items.csv": "order_id,order_item_id,product_id,seller_id,price\no,1,p,s,12.34\n",
    "shop_customers.csv": "customer_id,customer_state\nc, sp\n",
    "shop_products.csv": "product_id\np\nq,surplus\n",
    "merchants-1.csv": "seller_id\ns\n",
}
ROUTING_ARGS = ["--names", "*_{source}.csv", "--route", "raw_sellers=merchants-*.csv"]


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: cli.main(list(map(str, args)), spark)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, content in EXPORTS.items():
        (landing_dir / name).write_text(content)
    return landing_dir


@pytest.fixture(scope="module")
def refreshed(run, landing, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    assert run("refresh", warehouse_dir, landing, *ROUTING_ARGS) == 0
    return warehouse_dir


def test_failed_check_exits_nonzero_only_in_strict_mode(run, refreshed):
    assert run("check", refreshed) == 0
    assert run("check", refreshed, "--strict") == 1
    assert run("check", refreshed, "--strict", "--min-fact-rows", 0) == 0


def test_query_and_sql_commands_read_stored_tables(
    spark, run, refreshed, tmp_path, capsys
):
    run("query", refreshed, "agg_state_revenue", "--output", tmp_path / "out")
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(report_df, [("SP", "Sudeste", 1, 1, Decimal("12.34"), 2)])

    statement = (
        "SELECT price * quarter FROM dw.fact_sales JOIN dw.dim_time USING (time_id)"
    )
    run("sql", refreshed, statement)
    assert "12.34" in capsys.readouterr().out


def test_validate_and_compare_inspect_exports_without_loading(
    run, landing, warehouse, capsys
):
    run("validate", warehouse.path, landing, *ROUTING_ARGS)
    assert "extra_fields" in capsys.readouterr().out
    run("compare", warehouse.path, landing, *ROUTING_ARGS)
    assert "removed_keys" in capsys.readouterr().out
    assert warehouse.table_names() == ["rejected_landing_records"]


def test_runs_stages_individually_then_applies_update(
    spark, run, landing, warehouse, tmp_path, capsys
):
    run("load", warehouse.path, landing, *ROUTING_ARGS)
    for stage in ("stage", "star", "report"):
        run(stage, warehouse.path)
    assert warehouse.read("agg_seller_performance").count() == 1

    cancellation = dict(
        update_id=1, changed_at="2022-02-01", order_id="o", order_status="canceled"
    )
    make_df(spark, "order_updates", [cancellation]).write.parquet(
        str(tmp_path / "changes")
    )
    run("update", warehouse.path, tmp_path / "changes")
    assert warehouse.read("agg_seller_performance").isEmpty()

    run("compact", warehouse.path)
    assert warehouse.table("raw_orders").version().changes == {}
    run("unused", warehouse.path)
    assert "/dw/fact_sales/" not in capsys.readouterr().out
    run("unused", warehouse.path, "--min-age-hours", "0")
    assert "/dw/fact_sales/data/" in capsys.readouterr().out


@pytest.mark.parametrize("job", cli.STREAMS)
def test_every_stream_starts_and_creates_its_table(
    spark, run, messy_dir, tmp_path, job
):
    run("attach", tmp_path / "warehouse", messy_dir)
    run("stream", tmp_path / "warehouse", job, tmp_path / "inbox")
    table_names = Warehouse(spark, str(tmp_path / "warehouse")).table_names()
    assert any(name.startswith("live_") for name in table_names)
