"""Tests for alerts when backfilling the file drops of a synthetic storefront with a single sale."""

from datetime import date

from retail_mart.quality.alerts import backfill_nightly_runs
from retail_mart.quality.queries import dq_alerts
from retail_mart.sources.landing import LandingFolder
from tests.support import assert_same_rows, stop_after_publishing, write_tables

ORDERS_CSV = (
    "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,"
    "order_estimated_delivery_date\no,c,delivered,2022-01-01,2022-01-03,2022-01-05\n"
)
ORDER_ITEMS_CSV_PREFIX = "order_id,order_item_id,product_id,seller_id,price\no,1,p,s,"

# Nightly files by day of October. Sellers are missing until the 7th; the price is zero on the 9th.
FILE_DROPS = {
    1: {
        "orders-1.csv": ORDERS_CSV,
        "order_items-1.csv": ORDER_ITEMS_CSV_PREFIX + "12.50",
        "customers-1.csv": "customer_id\nc",
        "products-1.csv": "product_id\np",
    },
    4: {"notes.txt": "feeds no table"},
    7: {"sellers-1.csv": "seller_id\ns"},
    9: {"order_items-2.csv": ORDER_ITEMS_CSV_PREFIX + "0"},
}


def october_date(day: int | None) -> date | None:
    return day and date(2022, 10, day)


def test_alerts_once_per_failure_across_runs_and_crash_recovery(
    spark, warehouse, tmp_path
):
    def land_and_backfill(*days: int):
        for day in days:
            drop_dir = tmp_path / "landing" / str(october_date(day))
            drop_dir.mkdir(parents=True)
            for name, content in FILE_DROPS[day].items():
                (drop_dir / name).write_text(content)
        return backfill_nightly_runs(
            LandingFolder(spark, str(tmp_path / "landing")), warehouse, min_fact_rows=0
        )

    with stop_after_publishing("history_alerts"):
        land_and_backfill(1)
    land_and_backfill(4, 7, 9)

    values_and_first_failures = {
        "fact_sales_count": [(0, 1), (0, 1), (1, None), (1, None)],
        "null_order_id": [(0, None)] * 4,
        "max_monthly_revenue": [(None, 1), (None, 1), (13, None), (0, 9)],
    }
    expected = [
        (
            october_date(day),
            name,
            value,
            "FAIL" if failing_since else "PASS",
            october_date(failing_since),
            int(bool(failing_since)),
        )
        for name, nightly_results in values_and_first_failures.items()
        for day, (value, failing_since) in zip(FILE_DROPS, nightly_results)
    ]
    assert_same_rows(land_and_backfill(), expected)


def test_archived_drop_is_checked_even_if_its_files_are_ignored(
    spark, tmp_path, empty_dir
):
    record = dict(
        record_id=1,
        drop_date=october_date(1),
        file_name="x",
        header_line="",
        record_text="",
    )
    history_df = dq_alerts(spark, write_tables(tmp_path, landing_records=[record]))
    assert_same_rows(
        history_df.groupBy("drop_date").sum("alerts"), [(october_date(1), 2)]
    )
    empty_df = dq_alerts(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == history_df.dtypes
