"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when, xxhash64

from retail_mart.catalog import QUERIES
from retail_mart.operators import skew
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join
from retail_mart.plans import direct, reports
from retail_mart.plans.tables import Tables
from retail_mart.schemas import RAW
from retail_mart.sources.table import Table
from tests.support import (
    assert_matches_definition,
    get_physical_plan,
    read_table,
    write_tables,
)


def count_shuffles_by_keys(df: DataFrame) -> Counter:
    shuffles = re.findall(r"(?:hash|range)partitioning\((.*)\)", get_physical_plan(df))
    return Counter(tuple(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles)


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "128k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def test_aqe_splits_skew_safe_join_but_not_standard_join(spark, small_skew_limits):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 90_000, 1, 8).select(key, xxhash64("id").alias("value"))
    lookup_df = spark.range(90_000).groupBy((col("id") + 0).alias("key")).count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        result_df = (
            joined_df.groupBy("key", "count")
            .agg(F.max("value").alias("top"))
            .agg(F.min("top"))
        )
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(skew_safe_join(df, lookup_df, "key"))
    assert not uses_skew_join(df.join(lookup_df, "key"))


def test_fact_salts_each_skewed_join_key(spark, large_dir, tmp_path, small_skew_limits):
    tables = Tables(spark, large_dir)
    hot_key_row = tables["raw_order_items"].dropna().first()
    row_id = monotonically_increasing_id()
    skewed_df = tables["raw_order_items"].withColumns(
        {
            column: when(row_id % 3 == index, hot_key_row[column]).otherwise(
                col(column)
            )
            for index, column in enumerate(["product_id", "seller_id", "order_id"])
        }
        | {"order_item_id": F.hash(row_id)}
    )
    skewed_df.repartition(8).write.parquet(str(tmp_path / "lines"))
    raw_tables = {name: tables[name] for name in RAW}
    raw_tables["raw_order_items"] = spark.read.parquet(str(tmp_path / "lines"))

    report_df = reports.monthly_revenue(direct.sales_fact(raw_tables))
    report_df.collect()
    salted_keys = re.findall(
        r"hashpartitioning\((\w+)#\d+, _salt", get_physical_plan(report_df)
    )
    assert set(salted_keys) == {"product_id", "seller_id", "order_id"}


def test_unskewed_fact_shuffles_each_table_once_by_order_id(
    spark, large_dir, as_if_large
):
    shuffles = count_shuffles_by_keys(QUERIES["fact_sales"](spark, large_dir))
    assert shuffles["order_id",] == len(["lines", "orders", "reviews", "payments"])
    assert (
        shuffles["product_id",]
        == shuffles["seller_id",]
        == shuffles["customer_id",]
        == 2
    )
    assert not any("order_item_id" in key or "_salt" in key for key in shuffles)


@pytest.mark.parametrize("name, added", [("payment_allocation", 0), ("star_cube", 3)])
def test_analytics_query_adds_expected_shuffles_to_fact_plan(
    spark, large_dir, as_if_large, name, added
):
    result_df = QUERIES[name](spark, large_dir)
    fact_df = QUERIES["fact_sales"](spark, large_dir)
    assert (
        count_shuffles_by_keys(result_df) - count_shuffles_by_keys(fact_df)
    ).total() == added
    assert "ExistingRDD" not in get_physical_plan(result_df)


def test_reconciliation_shuffles_lines_once_per_join(
    spark, sample_dir, as_if_large, monkeypatch
):
    written_dfs, original_replace = [], Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda *args: written_dfs.append(args[1]) or original_replace(*args),
    )
    QUERIES["fact_row_reconciliation"](spark, sample_dir)
    join_keys = ["product_id", "seller_id", "order_id", "customer_id"]
    assert count_shuffles_by_keys(*written_dfs) == {(key,): 2 for key in join_keys}
    assert "ExistingRDD" not in get_physical_plan(*written_dfs)


def test_skewed_order_is_sliced_and_aggregated_exactly(
    spark, messy_dir, tmp_path, as_if_large
):
    tables = {name: read_table(messy_dir, name) for name in RAW}
    paid_order_id = QUERIES["payment_allocation"](spark, messy_dir).first().order_id
    for i, line in enumerate(tables["raw_order_items"][::2]):
        line.update(order_id=paid_order_id, order_item_id=i // 2)
    data_dir = write_tables(tmp_path, **tables)

    assert "_slice" in get_physical_plan(QUERIES["payment_allocation"](spark, data_dir))
    for name in ("payment_allocation", "fact_row_reconciliation", "star_cube"):
        assert_matches_definition(QUERIES[name](spark, data_dir), data_dir, name)


def test_materialized_fact_joins_small_dimensions_without_shuffle(
    spark, messy_dir, as_if_large
):
    star_tables = ["fact_sales", "dim_customer", "dim_seller", "dim_product"]
    cube_df = QUERIES["star_cube"](
        spark, Tables(spark, messy_dir).working_copy(*star_tables).path
    )
    assert count_shuffles_by_keys(cube_df).total() == 3
    assert_matches_definition(cube_df, messy_dir, "star_cube")


def test_hot_keys_are_detected_only_above_row_threshold(spark, large_dir, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "20000",
            skew.HOT_KEY_ROWS_CONF: str(skew.DEFAULT_HOT_KEY_ROWS),
        }
    )
    hot_keys = Tables(spark, large_dir).hot_keys()
    assert not hot_keys.parts and Tables(spark, large_dir).hot_keys() is hot_keys
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert "id" in skew.find_hot_keys(id=skewed_df)


def test_broadcast_hint_applies_only_below_threshold(spark, as_if_large):
    def is_broadcast(threshold: int) -> bool:
        lookup_df = broadcast_if_small(spark.range(99), threshold)
        return "Broadcast" in get_physical_plan(spark.range(9).join(lookup_df, "id"))

    assert is_broadcast(10_000) and not is_broadcast(100)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(QUERIES["fact_sales"](spark, sample_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert plan.count("FileScan") == len(RAW)
    for unused_column in (
        "review_comment",
        "shipping_limit_date",
        "customer_city",
        "product_weight_g",
    ):
        assert unused_column not in plan


@pytest.mark.parametrize(
    "name, unread",
    [
        ("agg_category_performance", ["payment_value"]),
        ("agg_monthly_revenue", ["payment_value", "name_english"]),
        ("agg_payment_analysis", ["review_creation_date", "name_english"]),
        (
            "agg_state_revenue",
            ["payment_value", "review_creation_date", "name_english"],
        ),
    ],
)
def test_report_does_not_scan_unused_tables(spark, sample_dir, name, unread):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == len(RAW) - len(unread)
    assert not any(column in plan for column in unread)


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["stg_reviews"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name", ["dim_customer", "dim_seller", "stg_reviews", "stg_payments"]
)
def test_one_row_per_key_queries_use_single_shuffle(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange") == 1
