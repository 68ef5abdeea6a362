"""Tests for staging, the star schema and reports, using small inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from retail_mart import schemas
from retail_mart.plans import recipes, reports, staging, star
from retail_mart.plans.tables import Tables
from retail_mart.quality import closing
from tests.support import assert_same_rows, parse_ts, make_df

DELIVERED_ORDER = dict(
    customer_id="c",
    order_status="delivered",
    order_purchase_timestamp="2017-01-01 00:00",
    order_delivered_customer_date="2017-01-02 12:00",
    order_estimated_delivery_date="2017-01-02 12:00",
)


@pytest.fixture
def fact_of(spark):
    def build(*rows: dict):
        defaults = dict(purchased_at="2017-01-15", delivery_days=1.0, is_on_time=True)
        fact_rows = [
            defaults | {"order_id": f"o{i}"} | row for i, row in enumerate(rows)
        ]
        return make_df(spark, "fact_sales", fact_rows)

    return build


@pytest.fixture
def stage_orders(spark):
    customers_df = staging.customers(
        make_df(spark, "raw_customers", [{"customer_id": "c"}])
    )
    return lambda *rows: staging.orders(
        make_df(spark, "raw_orders", [DELIVERED_ORDER | row for row in rows]),
        customers_df,
    )


def test_address_cleaning_only_normalizes_case_and_trims_spaces(spark):
    raw_rows = [
        dict(customer_id="a", customer_city="  SÃO Paulo ", customer_state=" sp "),
        dict(customer_id="a", customer_city="são paulo", customer_state="SP"),
        dict(
            customer_id="a",
            customer_city="\tlins\N{NO-BREAK SPACE}",
            customer_state=" ",
        ),
        dict(customer_city="nobody"),
    ]
    staged_df = staging.customers(make_df(spark, "raw_customers", raw_rows)).select(
        "city", "state"
    )
    assert_same_rows(staged_df, [("são paulo", "SP"), ("\tlins\N{NO-BREAK SPACE}", "")])


def test_category_falls_back_from_translation_to_original_to_unknown(spark):
    categories = {"twice": "cama", "untranslated": "mesa", "empty": "", "none": None}
    raw_rows = [
        dict(product_id=key, product_category_name=name)
        for key, name in categories.items()
    ]
    translation_pairs = [
        ("cama", "bed"),
        ("cama", "cot"),
        (None, "nothing"),
        ("Mesa", "table"),
    ]
    columns = schemas.RAW["raw_category_translation"].names
    translations = [dict(zip(columns, pair)) for pair in translation_pairs]
    staged_df = staging.products(
        make_df(spark, "raw_products", raw_rows),
        make_df(spark, "raw_category_translation", translations),
    )
    assert_same_rows(
        staged_df.select("product_id", "category_en"),
        [
            ("twice", "bed"),
            ("twice", "cot"),
            ("untranslated", "mesa"),
            ("empty", ""),
            ("none", "unknown"),
        ],
    )


def test_only_complete_delivered_orders_are_staged(stage_orders):
    staged_df = stage_orders(
        dict(order_id="just in time"),
        dict(order_id="just late", order_estimated_delivery_date="2017-01-02 11:59:59"),
        dict(order_id="backwards", order_delivered_customer_date="2016-12-31 18:00"),
        dict(order_status="Delivered"),
        dict(order_estimated_delivery_date=None),
        dict(customer_id="stranger"),
    )
    assert_same_rows(
        staged_df.select("order_id", "delivery_days", "is_on_time"),
        [
            ("just in time", 1.5, True),
            ("just late", 1.5, False),
            ("backwards", -0.25, True),
        ],
    )


def test_reviews_are_deduplicated_per_order(spark):
    rows = [
        ("latest", "r1", 1, "2017-01-01"),
        ("latest", "r2", 2, "2017-01-02"),
        ("latest", "r3", None, "2017-01-03"),
        ("undated", "r4", 3, "2017-01-09"),
        ("undated", "r5", 4, None),
        ("tied", None, 1, "2017-01-01"),
        ("tied", "r6", 5, "2017-01-01"),
    ]
    columns = ["order_id", "review_id", "review_score", "review_creation_date"]
    raw_df = make_df(
        spark, "raw_order_reviews", [dict(zip(columns, row)) for row in rows]
    )
    staged_df = staging.reviews(raw_df)
    expected = [("latest", "r2"), ("undated", "r5"), ("tied", "r6")]
    assert_same_rows(staged_df.select("order_id", "review_id"), expected)


def test_payments_are_summed_per_order(spark):
    rows = [("a", "voucher", 1, 5), ("a", "credit_card", 3, 10), ("a", "voucher", 1, 5)]
    rows += [("a", None, None, -1), ("b", None, None, None)]
    columns = ["order_id", "payment_type", "payment_installments", "payment_value"]
    raw_df = make_df(
        spark, "raw_order_payments", [dict(zip(columns, row)) for row in rows]
    )
    expected = [("a", "credit_card+voucher", 19, 3), ("b", None, None, None)]
    assert_same_rows(staging.payments(raw_df), expected)


def test_weeks_are_iso_weeks_and_sunday_is_day_zero(stage_orders):
    days = ["2016-01-01 23:59", "2016-01-02", "2016-01-03", "2016-01-03 10:00"]
    orders_df = stage_orders(*({"order_purchase_timestamp": day} for day in days))
    assert_same_rows(
        star.time_dimension(orders_df),
        [
            (date(2016, 1, day), 2016, 1, 1, 53, weekday)
            for day, weekday in [(1, 5), (2, 6), (3, 0)]
        ],
    )


def test_region_dimension_has_27_unique_states(spark):
    regions = star.region_dimension(spark).collect()
    assert len(regions) == len({row.state for row in regions}) == 27
    assert ("DF", "Centro-Oeste", "Brazil") in regions


def test_fact_from_staging_matches_fact_from_raw(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    staged_fact_df = recipes.derive_table(spark, "fact_sales", tables.__getitem__)
    assert staged_fact_df.dtypes == make_df(spark, "fact_sales", []).dtypes
    assert_same_rows(staged_fact_df, tables["fact_sales"])


def test_averages_exclude_missing_reviews_and_round_half_up(fact_of):
    scores = [4] * 7 + [5, 0]
    january = [
        dict(review_score=score, delivery_days=12.25, price=1) for score in scores
    ]
    february = dict(
        purchased_at="2017-02-28 23:59",
        review_score=0,
        delivery_days=-1.05,
        is_on_time=False,
    )
    assert_same_rows(
        reports.monthly_revenue(fact_of(*january, february)),
        [
            (
                parse_ts("2017-01-01"),
                9,
                9,
                9,
                None,
                None,
                Decimal("4.13"),
                Decimal("12.3"),
                100,
            ),
            (parse_ts("2017-02-01"), 1, 1, None, None, None, None, Decimal("-1.1"), 0),
        ],
    )


def test_state_revenue_keeps_states_without_matching_region(spark, fact_of):
    fact_df = fact_of(*({"customer_state": state} for state in ("SP", "XX", None)))
    report_df = reports.state_revenue(fact_df, star.region_dimension(spark))
    expected = [("SP", "Sudeste"), ("XX", None), (None, None)]
    assert_same_rows(report_df.select("state", "region"), expected)


def test_payment_report_counts_each_order_once(fact_of):
    boleto_row = dict(
        order_id="large", payment_type="boleto", total_payment=30, max_installments=1
    )
    card_rows = [
        dict(payment_type="credit_card", total_payment=5, max_installments=n)
        for n in (2, 3)
    ]
    assert_same_rows(
        reports.payment_analysis(
            fact_of(
                boleto_row, boleto_row, boleto_row, *card_rows, dict(total_payment=99)
            )
        ),
        [
            ("boleto", 1, 30, 1, Decimal("33.3")),
            ("credit_card", 2, 10, Decimal("2.5"), Decimal("66.7")),
        ],
    )


def test_median_delivery_time_is_interpolated(fact_of):
    fact_df = fact_of(
        *(dict(delivery_days=n, is_on_time=n < 5) for n in (1.0, 2.0, 4.0, 10.0))
    )
    assert_same_rows(
        reports.delivery_analysis(fact_df), [(None, Decimal("4.3"), 1, 10, 3, 75, 4)]
    )


def test_sort_for_display_puts_nulls_first_when_descending(fact_of):
    prices = {"low": 1, "none": None, "high": 9}
    fact_df = fact_of(
        *(dict(category_en=name, price=price) for name, price in prices.items())
    )
    categories_df = reports.category_performance(fact_df)
    report_df = reports.sort_for_display("agg_category_performance", categories_df)
    assert [row.category for row in report_df.collect()] == ["none", "high", "low"]


@pytest.mark.parametrize(
    "price, value, status",
    [
        ("2.50", 3, "PASS"),
        ("0.01", 0, "PASS"),
        ("-2.50", -3, "FAIL"),
        (None, None, "FAIL"),
    ],
)
def test_post_load_checks(fact_of, price, value, status):
    fact_df = fact_of(dict(price=price), dict(order_id=None))
    assert_same_rows(
        closing.run_post_load_checks(
            fact_df, reports.monthly_revenue(fact_df), min_fact_rows=1
        ),
        [
            ("fact_sales_count", 2, "PASS"),
            ("null_order_id", 1, "FAIL"),
            ("max_monthly_revenue", value, status),
        ],
    )
