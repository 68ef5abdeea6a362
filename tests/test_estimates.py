"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from retail_mart.analytics import estimates, queries
from tests.support import read_table, query_definition, run_sql


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0), (
        estimate,
        exact,
    )


def aggregate_by_state(data_dir: str) -> dict:
    rows_by_state = defaultdict(list)
    for row in query_definition(data_dir, "fact_sales"):
        rows_by_state[row["customer_state"]].append(row)
    return rows_by_state


def test_distinct_counts_per_state(spark, data_dir):
    groups = {
        (False, state): rows for state, rows in aggregate_by_state(data_dir).items()
    }
    if groups:
        groups[True, None] = [row for rows in groups.values() for row in rows]
    result = queries.approx_state_counts(spark, data_dir).collect()

    assert Counter((row.is_total, row.state) for row in result) == Counter(
        groups.keys()
    )
    for row in result:
        lines = groups[row.is_total, row.state]
        assert row.total_items == len(lines)
        for kind in ("customer", "order", "product"):
            assert_close(
                row[f"approx_{kind}s"], len({line[f"{kind}_id"] for line in lines})
            )


def test_delivery_percentiles(spark, data_dir):
    rows_by_state = aggregate_by_state(data_dir)
    result = queries.approx_delivery_percentiles(spark, data_dir).collect()

    assert Counter(row.state for row in result) == Counter(rows_by_state.keys())
    for state, count, *percentiles in result:
        days = sorted(line["delivery_days"] for line in rows_by_state[state])
        assert count == len(days)
        for probability, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert days[min_rank - 1] <= estimate <= days[max_rank - 1]


def test_rolling_buyers(spark, data_dir):
    buyer_by_customer = dict(
        run_sql(data_dir, "SELECT customer_id, buyer_id FROM account_buyers").rows
    )
    daily_buyers = defaultdict(list)
    for line in query_definition(data_dir, "fact_sales"):
        if line["customer_id"] in buyer_by_customer:
            daily_buyers[line["time_id"]].append(buyer_by_customer[line["customer_id"]])
    result = sorted(queries.approx_rolling_buyers(spark, data_dir).collect())

    assert len(result) == (
        (max(daily_buyers) - min(daily_buyers)).days + 1 if daily_buyers else 0
    )
    cumulative_buyers = set()
    for row in result:
        cumulative_buyers.update(daily_buyers[row.time_id])
        rolling_buyers = {
            buyer
            for lag in range(30)
            for buyer in daily_buyers[row.time_id - timedelta(lag)]
        }
        assert row.total_items == len(daily_buyers[row.time_id])
        assert_close(row.buyers_1d, len(set(daily_buyers[row.time_id])))
        assert_close(row.buyers_30d, len(rolling_buyers))
        assert_close(row.buyers_to_date, len(cumulative_buyers))


def assert_heavy_hitters(result: list, lines: list) -> None:
    for kind in ("product", "seller"):
        counts = Counter(
            line[f"{kind}_id"] for line in lines if line[f"{kind}_id"] is not None
        )
        total = counts.total()
        reported = {row.member_id: row for row in result if row.kind == kind}
        assert {
            member_id for member_id, n in counts.items() if n >= 0.002 * total
        } <= reported.keys()
        for member_id, row in reported.items():
            assert counts[member_id] >= 0.001 * total
            assert abs(row.approx_lines - counts[member_id]) <= 0.001 * total
            assert row.total_lines == total


def test_heavy_hitters(spark, data_dir):
    result = queries.approx_heavy_hitters(spark, data_dir).collect()
    assert_heavy_hitters(result, read_table(data_dir, "raw_order_items"))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    lines_df = spark.range(0, 300_000, 1, 6).select(
        when(row_id % 500 < 100, row_id % 500)
        .otherwise(-row_id)
        .cast("string")
        .alias("product_id"),
        when(row_id < 600, 0)
        .when(row_id < 899, 1)
        .otherwise(row_id)
        .cast("string")
        .alias("seller_id"),
    )
    result = estimates.heavy_hitters(lines_df).collect()
    assert len(result) == 101
    assert_heavy_hitters(result, lines_df.toArrow().to_pylist())
