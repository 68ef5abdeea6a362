from collections import Counter
from datetime import date

from retail_mart import schemas
from retail_mart.plans.tables import Tables
from retail_mart.quality import queries
from retail_mart.quality.exports import export_changes
from retail_mart.quality.reconciliation import reconcile_lines, reconcile_payments
from retail_mart.quality.values import price_outliers
from retail_mart.sources.landing import LandingFolder
from tests.support import assert_same_rows, make_df, read_table, run_sql


def test_column_profile_matches_python_reference(spark, any_dir):
    expected = []
    for table, schema in schemas.RAW.items():
        rows = read_table(any_dir, table)
        for field in schema:
            value_counts = Counter(row[field.name] for row in rows)
            null_count = value_counts.pop(None, 0)
            is_text = field.dataType == schemas.TEXT
            max_length = max(map(len, value_counts), default=None) if is_text else None
            max_frequency = max(value_counts.values(), default=0)
            expected.append(
                (
                    table,
                    field.name,
                    len(rows),
                    null_count,
                    len(value_counts),
                    max_frequency,
                    max_length,
                )
            )
    assert len(expected) == 47
    assert_same_rows(queries.raw_column_profile(spark, any_dir), expected)


def test_run_summary_returns_single_row(spark, any_dir):
    aggregates = (
        "count(*), count(DISTINCT order_id), sum(price), count(DISTINCT seller_id)"
    )
    (expected,) = run_sql(any_dir, f"SELECT {aggregates} FROM fact_sales").rows
    (summary,) = queries.run_summary(spark, any_dir).collect()
    assert summary[:4] == expected
    assert summary.completed_at is not None


def test_every_raw_line_is_loaded_or_quarantined(spark, messy_dir, warehouse):
    tables = Tables(spark, messy_dir)
    quarantine = warehouse.table("rejected_fact_lines")
    reconcile_lines(tables, quarantine)
    line_cols = [*schemas.FACT_KEY, "product_id", "seller_id", "price", "freight_value"]
    combined_df = (
        quarantine.read()
        .select(line_cols)
        .union(tables["fact_sales"].select(line_cols))
    )
    assert_same_rows(combined_df, tables["raw_order_items"].select(line_cols))
    assert quarantine.read().filter("outcome IS NULL OR outcome = 'loaded'").isEmpty()


def test_reconcile_payments_allows_one_cent_tolerance(spark):
    paid_by_order = {"close": "12.01", "over": "12.02", "under": "11.98"}
    items = [
        dict(order_id=order_id, price=10, freight_value=2) for order_id in paid_by_order
    ] * 2
    payments = [
        dict(order_id=order_id, payment_value=amount)
        for order_id, amount in paid_by_order.items()
    ]
    findings_df = reconcile_payments(
        make_df(spark, "raw_order_items", items),
        make_df(spark, "raw_order_payments", payments),
    )
    expected = [("over", "overpaid"), ("under", "underpaid")]
    assert_same_rows(findings_df.select("order_id", "finding"), expected)


def test_price_at_exactly_three_times_median_is_not_an_outlier(spark):
    prices = ["2.99", "3.00", "9.00", "9.00", "27.00", "27.01"]
    items = [
        dict(order_item_id=i, product_id="p", price=price)
        for i, price in enumerate(prices)
    ]
    outliers_df = price_outliers(make_df(spark, "raw_order_items", items * 2))
    assert_same_rows(
        outliers_df.select("order_item_id", "direction"), [(0, "low"), (5, "high")]
    )


def test_export_changes_reports_removed_keys_for_truncated_export(spark, tmp_path):
    # Synthetic exports; the first has no export date.
    (tmp_path / "2022-11-01").mkdir()
    (tmp_path / "sellers-1.csv").write_text(
        "seller_id,seller_city\na,x\nb,x\nc,x\nd,x\n"
    )
    (tmp_path / "2022-11-01/sellers-1.csv").write_text(
        "seller_city,seller_id\nx,a\nx,a\ny,b\nx,e"
    )
    (tmp_path / "2022-11-01/orders-1.csv").write_text("order_id\nonly once\n")
    changes_df = export_changes(LandingFolder(spark, str(tmp_path)))
    assert_same_rows(changes_df, [("raw_sellers", None, date(2022, 11, 1), 1, 2, 1, 1)])
