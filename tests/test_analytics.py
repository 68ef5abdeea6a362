"""Tests for analytics edge cases that the comparisons against SQL definitions rarely cover."""

import random
from decimal import Decimal

from pyspark.sql.functions import col, floor, lit, month

from retail_mart.analytics import payments, products, sellers
from retail_mart.plans.tables import Tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_df,
    write_tables,
)


def test_large_overlapping_baskets_are_counted_exactly(spark, tmp_path, as_if_large):
    rng = random.Random(4)
    basket_sizes = [90, 90, 60, 30] + [rng.randrange(1, 5) for _ in range(80)]
    order_items = [
        dict(order_id=f"o{order}", product_id=f"p{product}")
        for order, size in enumerate(basket_sizes)
        for product in rng.sample(range(120), size)
    ]
    data_dir = write_tables(tmp_path, raw_order_items=order_items)
    pairs_df = products.frequent_product_pairs(
        Tables(spark, data_dir)["raw_order_items"], tile_products=16
    )
    assert_matches_definition(pairs_df, data_dir, "products_bought_together")


def test_huge_basket_is_counted_without_generating_all_pairs(spark):
    products_df = spark.range(100_000).withColumn(
        "product_id", col("id").cast("string")
    )
    huge_basket_df = products_df.withColumn("order_id", lit("huge"))
    two_item_baskets_df = products_df.withColumn(
        "order_id", floor(col("id") / 2).cast("string")
    )
    pairs_df = products.frequent_product_pairs(
        huge_basket_df.union(two_item_baskets_df)
    )
    assert_same_rows(pairs_df.groupBy("shared_orders").count(), [(2, 50_000)])


def test_payments_are_allocated_to_the_cent(spark):
    orders = {
        "thirds": ("10.00", [1, 1, 1]),
        "refund": ("-0.01", [5, 5]),
        "free": ("1.00", [None, -4, 0]),
    }
    order_items = [
        dict(
            order_id=order_id,
            order_item_id=item_id,
            total_payment=payment,
            total_value=value,
        )
        for order_id, (payment, values) in orders.items()
        for item_id, value in enumerate(values)
    ]
    allocated = sorted(
        payments.allocate_payments(make_df(spark, "fact_sales", order_items)).collect()
    )
    expected = "0.33 0.34 0.33 -0.01 0.00 3.33 3.34 3.33"
    assert [row.allocated_payment for row in allocated] == list(
        map(Decimal, expected.split())
    )


def test_top_seller_previous_rank_can_be_outside_top_n(spark):
    january = [
        dict(seller_id=f"s{n:03}", purchased_at="2022-01-09", price=5)
        for n in range(300)
    ]
    february = [
        dict(seller_id=seller_id, purchased_at="2022-02-09", price=5)
        for seller_id in ("s250", "t")
    ]
    april = [dict(seller_id="s250", purchased_at="2022-04-09", price=5)]
    top_sellers_df = sellers.rank_top_sellers_by_month(
        make_df(spark, "fact_sales", january + february + april)
    )
    after_january_df = top_sellers_df.filter("month(month) > 1").select(
        month("month"), "seller_id", "previous_rank"
    )
    assert_same_rows(
        after_january_df, [(2, "s250", 251), (2, "t", None), (4, "s250", None)]
    )


def test_core_sellers_end_with_seller_reaching_80_percent_of_revenue(spark):
    sales = [
        dict(seller_id=seller_id, price=price)
        for seller_id, price in zip("abcd", (50, 30, 10, 10))
    ]
    ranked_df = sellers.revenue_concentration(make_df(spark, "fact_sales", sales))
    assert_same_rows(ranked_df.filter("is_core").select("seller_id"), [("a",), ("b",)])
