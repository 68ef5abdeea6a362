from datetime import date

import pytest
from pyspark.sql.functions import col, month

from retail_mart.incremental import fact
from retail_mart.incremental.history import status_history
from retail_mart.incremental.orders import upsert_orders
from retail_mart.plans.tables import Tables
from retail_mart.sources.table import Table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    parse_ts,
    get_physical_plan,
    stop_before_publishing,
    write_tables,
)


def order(name: str, bought: str, status: str = "delivered") -> dict:
    return dict(
        order_id=name,
        customer_id="c",
        order_status=status,
        order_purchase_timestamp=bought,
        order_delivered_customer_date="2022-09-01",
        order_estimated_delivery_date="2022-09-02",
    )


@pytest.fixture(scope="module")
def corrections_dir(tmp_path_factory) -> str:
    """Write a dataset of orders named by purchase month, plus a batch of updates.

    January is unchanged, February is canceled, March moves to April, May is resent and June is new.
    """
    purchase_dates = {
        "jan": "2022-01-05",
        "feb": "2022-02-05",
        "mar": "2022-03-05",
        "may": "2022-05-05",
    }
    updates = [
        order("feb", purchase_dates["feb"], "canceled"),
        order("mar", "2022-04-05"),
        order("may", purchase_dates["may"]),
        order("jun", "2022-06-05"),
    ]
    update_times = dict(changed_at="2022-10-02", received_at="2022-10-02")
    line_item = dict(order_item_id=1, product_id="p", seller_id="s", price=10)
    return write_tables(
        tmp_path_factory.mktemp("corrections"),
        raw_orders=[
            order(order_id, purchased_at)
            for order_id, purchased_at in purchase_dates.items()
        ],
        order_updates=[
            update | update_times | {"update_id": n} for n, update in enumerate(updates)
        ],
        raw_order_items=[
            line_item | {"order_id": order_id} for order_id in [*purchase_dates, "jun"]
        ],
        raw_customers=[{"customer_id": "c"}],
        raw_products=[{"product_id": "p"}],
        raw_sellers=[{"seller_id": "s"}],
    )


@pytest.fixture
def corrected(spark, corrections_dir):
    tables = Tables(spark, corrections_dir)
    warehouse = tables.working_copy("fact_sales")
    return warehouse, upsert_orders(warehouse, tables["order_updates"])


def test_upsert_handles_out_of_order_and_replayed_batches(warehouse, messy_dir):
    warehouse.attach_raw(messy_dir)
    updates_df = warehouse.read("order_updates")
    is_newer = col("changed_at") > "2017-10-15"
    for batch_filter in (is_newer, ~is_newer, is_newer):
        upsert_orders(warehouse, updates_df.filter(batch_filter))

    assert_matches_definition(warehouse.read("raw_orders"), messy_dir, "orders_upsert")
    null_key_df = updates_df.filter("order_id IS NULL").distinct()
    assert not null_key_df.isEmpty()
    assert_same_rows(warehouse.read("rejected_order_updates"), null_key_df)


def test_merge_shuffles_only_changed_orders(corrected, as_if_large, monkeypatch):
    plans, original_write = [], Table._write_folder

    def capture_plan(table, df, **options):
        plans.append(get_physical_plan(df))
        return original_write(table, df, **options)

    monkeypatch.setattr(Table, "_write_folder", capture_plan)
    fact.merge_changed_orders(*corrected)
    (plan,) = plans
    unshuffled, shuffled = plan.split("- Exchange ")
    assert "FileScan" in unshuffled and "FileScan" not in shuffled


def test_append_preserves_existing_rows_and_is_idempotent(corrected):
    warehouse, changed_orders = corrected
    table = warehouse.table("fact_sales")
    original_files = set(table.read().inputFiles())
    with stop_before_publishing("fact_sales"):
        fact.append_new_lines(warehouse, changed_orders)

    appended_df = fact.append_new_lines(warehouse, changed_orders)
    assert_same_rows(appended_df.select("order_id"), [("jun",)])
    assert fact.append_new_lines(warehouse, changed_orders).isEmpty()
    assert original_files < set(table.read().inputFiles())
    order_months_df = table.read().select("order_id", month("time_id"))
    assert_same_rows(
        order_months_df, [("jan", 1), ("feb", 2), ("mar", 3), ("may", 5), ("jun", 6)]
    )


def test_status_history_collapses_repeated_statuses_across_slices(
    spark, tmp_path, as_if_large
):
    statuses = ["approved"] * 3 + [None] * 400 + ["shipped", "approved"] * 30
    updates = [
        dict(update_id=n, order_id="o", order_status=status)
        | dict(changed_at=parse_ts(f"2022-10-{1 + n // 99:02}"))
        for n, status in enumerate(statuses)
    ]
    data_dir = write_tables(tmp_path, order_updates=updates)
    history_df = status_history(Tables(spark, data_dir)["order_updates"])
    assert history_df.filter("version = 2").first().updates == 400
    assert_matches_definition(history_df, data_dir, "order_status_history")
