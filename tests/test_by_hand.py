"""Boundary tests for queries on small synthetic datasets, with hand-computed expected results."""

from collections import defaultdict
from datetime import date, timedelta
from math import radians

import pytest

from retail_mart.catalog import QUERIES
from tests.support import assert_same_rows, parse_ts, write_tables

START_TIMESTAMP = parse_ts("2022-03-01")
START_DATE = START_TIMESTAMP.date()
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class RawTablesBuilder:
    """Build raw tables, creating any missing customers, sellers and products a sale references."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = defaultdict(list)

    def add(self, table: str, **row) -> None:
        self.tables[f"raw_{table}"].append(row)

    def party(self, entity: str, name: str, **attributes) -> None:
        """Add a customer, seller or product. Pass column names without the entity prefix."""
        row = {
            f"{entity}_{column}": value
            for column, value in {"id": name, **attributes}.items()
        }
        self.add(f"{entity}s", **row)

    def order(
        self,
        name,
        bought=START_TIMESTAMP,
        took=DAY,
        promised=9 * DAY,
        customer="c",
        **overrides,
    ) -> None:
        row = dict(
            id=name,
            status="delivered",
            purchase_timestamp=bought,
            delivered_customer_date=None if took is None else bought + took,
            estimated_delivery_date=None if promised is None else bought + promised,
        )
        row = {f"order_{column}": value for column, value in (row | overrides).items()}
        self.add("orders", customer_id=customer, **row)

    def line(self, order_id, price=10, product="p", seller="s", **overrides) -> None:
        item_id = len(self.tables["raw_order_items"])
        ids = dict(
            order_id=order_id,
            order_item_id=item_id,
            product_id=product,
            seller_id=seller,
        )
        self.add(
            "order_items", **ids, **{"price": price, "freight_value": 0} | overrides
        )

    def sale(self, price=10, product="p", seller="s", freight=0, **order_kwargs) -> str:
        """Add an order with a single line item and return its ID."""
        order_id = f"o{len(self.tables['raw_orders'])}"
        self.order(order_id, **order_kwargs)
        self.line(order_id, price, product, seller, freight_value=freight)
        return order_id

    def place(self, zip_prefix: str, lat: float, lng: float) -> None:
        coordinates = dict(geolocation_lat=lat, geolocation_lng=lng)
        self.add("geolocation", geolocation_zip_code_prefix=zip_prefix, **coordinates)

    def ask(self, query_name: str, create_missing: bool = True):
        referencing_rows = self.tables["raw_orders"] + self.tables["raw_order_items"]
        for entity in ("customer", "seller", "product") if create_missing else ():
            existing_ids = {
                row[f"{entity}_id"] for row in self.tables[f"raw_{entity}s"]
            } | {None}
            for entity_id in {
                row.get(f"{entity}_id") for row in referencing_rows
            } - existing_ids:
                self.party(entity, entity_id)
        return QUERIES[query_name](self.spark, write_tables(self.folder, **self.tables))


@pytest.fixture
def shop(spark, tmp_path) -> RawTablesBuilder:
    return RawTablesBuilder(spark, tmp_path)


def test_monthly_and_yearly_growth_require_nonzero_prior_revenue(shop):
    for purchased_at, price in [
        ("2021-01-31 23:59:59", 100),
        ("2021-02-01", 150),
        ("2022-01-01", 50),
    ]:
        shop.sale(price, bought=parse_ts(purchased_at))
    monthly_rows = sorted(shop.ask("revenue_growth").collect())
    expected = [(100, 100, None, None), (150, 250, 0.5, None), (0, 250, -1, None)]
    expected += [(0, 250, None, None)] * 9 + [(50, 300, None, -0.5)]
    assert [row[1:] for row in monthly_rows] == expected


def test_peak_requires_28_prior_days_and_more_than_twice_their_mean(shop):
    for day, price in [(1, 1), (28, 279), (29, 20), (30, "21.36")]:
        shop.sale(price, bought=START_TIMESTAMP + (day - 1) * DAY)
    daily_df = shop.ask("daily_revenue_peaks").filter("day(time_id) >= 27")
    assert_same_rows(
        daily_df.selectExpr("day(time_id)", "total_orders", "baseline", "is_peak"),
        [
            (27, 0, None, False),
            (28, 1, None, False),
            (29, 1, 10.0, False),
            (30, 1, 299 / 28, True),
        ],
    )


def test_tied_categories_rank_by_name_and_previous_rank_is_null_after_gap(shop):
    for name in "aB":
        shop.party("product", name, category_name=name)
    for year, product, price in [
        (2019, "a", 5),
        (2019, "B", 5),
        (2020, "a", 3),
        (2020, "B", 1),
    ]:
        shop.sale(price, product, bought=START_TIMESTAMP.replace(year=year))
    shop.sale(0, "a")
    expected = [(2019, "B", 5, 1, 0.5, 0.5, None), (2019, "a", 5, 2, 0.5, 1.0, None)]
    expected += [(2020, "a", 3, 1, 0.75, 0.75, 2), (2020, "B", 1, 2, 0.25, 1.0, 1)]
    expected += [(2022, "a", 0, 1, None, None, None)]
    assert_same_rows(shop.ask("category_revenue_share"), expected)


def test_rollup_distinguishes_null_state_from_null_region_subtotal(shop):
    for state, price in [("SP", 40), ("RJ", 30), ("XX", 20), (None, 10)]:
        shop.party("customer", str(state), state=state)
        shop.sale(price, customer=str(state))
    expected = [
        ("state", "Sudeste", "SP", 1, 1, 40, 0.4),
        ("state", "Sudeste", "RJ", 1, 1, 30, 0.3),
        ("state", None, "XX", 1, 1, 20, 0.2),
        ("state", None, None, 1, 1, 10, 0.1),
        ("region", "Sudeste", None, 2, 1, 70, 0.7),
        ("region", None, None, 2, 1, 30, 0.3),
        ("total", None, None, 4, 1, 100, 1.0),
    ]
    assert_same_rows(shop.ask("region_revenue_rollup"), expected)


def test_cube_uses_dimension_values_and_counts_distinct_orders(shop):
    for entity, entity_id in [("customer", "c"), ("seller", "s")]:
        shop.party(entity, entity_id, city="a", state="SP")
        shop.party(entity, entity_id, city="b", state="AC")
    shop.line(shop.sale(7), 3, seller="stateless")
    cube_rows = shop.ask("star_cube").collect()
    expected = [
        (0, 2022, "SP", "SP", "unknown", 1, 1, 7),
        (0, 2022, "SP", None, "unknown", 1, 1, 3),
        (2, 2022, "SP", None, "unknown", 2, 1, 10),
        (15, None, None, None, None, 2, 1, 10),
    ]
    assert len(cube_rows) == 24
    assert_same_rows(
        [row for row in cube_rows if row.rolled_up in (0, 2, 15)], expected
    )


def test_dispatch_exactly_at_earliest_deadline_is_on_time(shop):
    for order_id, hours_late, delivery_days in [
        ("just", 0, 10),
        ("missed", 1, 9),
        ("late", 4, 10),
    ]:
        shop.order(
            order_id,
            took=delivery_days * DAY,
            delivered_carrier_date=START_TIMESTAMP + hours_late * HOUR,
        )
        for deadline in (START_TIMESTAMP, START_TIMESTAMP + DAY):
            shop.line(order_id, shipping_limit_date=deadline)
    assert_same_rows(shop.ask("seller_dispatch_compliance"), [("s", 3, 2, 2.5, 1)])


def test_track_record_90_day_window_includes_start_and_excludes_end(shop):
    earlier_purchase = START_TIMESTAMP - 100 * DAY
    for actual_duration, estimated_duration in [
        (10 * DAY - TICK, DAY),
        (10 * DAY, DAY),
        (100 * DAY, 100 * DAY),
    ]:
        shop.sale(
            bought=earlier_purchase, took=actual_duration, promised=estimated_duration
        )
    shop.sale(bought=earlier_purchase, took=100 * DAY - TICK, promised=100 * DAY - TICK)
    target_order_id = shop.sale(took=-DAY)
    track_record_df = shop.ask("seller_track_record").filter(
        f"order_id = '{target_order_id}'"
    )
    assert_same_rows(
        track_record_df, [("s", target_order_id, START_TIMESTAMP, 2, 1, 0.5)]
    )


def test_top_products_rank_by_units_then_revenue_then_id(shop):
    for product, price in zip("abcdeff", (5, 5, 5, 5, 9, 1, 1)):
        shop.sale(price, product)
    ranked = [
        ("f", 1, 2, 2),
        ("e", 2, 1, 9),
        ("a", 3, 1, 5),
        ("b", 4, 1, 5),
        ("c", 5, 1, 5),
    ]
    expected = [("unknown", *row, 1, row[2] / 7) for row in ranked]
    assert_same_rows(shop.ask("top_products_by_category"), expected)


def test_payment_mix_keeps_duplicates_and_uses_earliest_order_month(shop):
    shop.order("o")
    shop.order("o", START_TIMESTAMP + 31 * DAY)
    payments = [
        ("boleto", 2, 9),
        ("boleto", 2, 9),
        ("boleto", None, -3),
        ("Boleto", None, None),
    ]
    for method, installments, value in payments:
        payment = dict(
            payment_type=method, payment_installments=installments, payment_value=value
        )
        shop.add("order_payments", order_id="o", **payment)
    shop.add("order_payments", order_id="o", payment_value=99)
    expected = [
        (START_DATE, "boleto", 3, 1, 15, 2.0, 0.75),
        (START_DATE, "Boleto", 1, 1, 0, None, 0.25),
    ]
    assert_same_rows(shop.ask("payment_method_mix"), expected)


def test_delay_bands_include_upper_bounds_of_0_72_and_168_hours(shop):
    delays = [hours * HOUR + ticks * TICK for hours in (0, 72, 168) for ticks in (0, 1)]
    for delay, score in zip(delays, (5, 3, 2, 1, 0, None)):
        shop.add(
            "order_reviews",
            order_id=shop.sale(took=9 * DAY + delay),
            review_score=score,
        )
    expected = [("on_time", 1, 1, 5.0, 0.0), ("late_to_3_days", 2, 2, 2.5, 0.5)]
    expected += [
        ("late_to_7_days", 2, 1, 1.0, 1.0),
        ("late_over_7_days", 1, 0, None, None),
    ]
    assert_same_rows(shop.ask("review_by_lateness"), expected)


def test_route_quantiles_are_interpolated_over_line_items(shop):
    shop.sale(took=-DAY, freight=None)
    shop.line(shop.sale(took=9 * DAY, freight=6))
    shop.sale(took=19 * DAY)
    assert_same_rows(
        shop.ask("delivery_routes"), [(None, None, 4, 3, 9.0, 16.0, 0.75, 2.0)]
    )


def test_safe_delivery_estimate_is_quantile_over_distinct_orders(shop):
    for order_id, days in [("a", 2), ("a", 2), ("b", 9), ("c", 19)]:
        shop.order(order_id, took=days * DAY)
    assert_same_rows(
        shop.ask("delivery_promise_accuracy"), [(None, 3, 9.0, 10.0, 2 / 3, 18.0)]
    )


def test_first_weight_band_includes_exactly_one_kilogram(shop):
    shop.party("customer", "c", state="SP")
    shop.party("seller", "near", state="SP")
    for grams, price, seller in [
        ("0", 9, "near"),
        ("1000", 20, "near"),
        ("1000.0001", 0, "s"),
    ]:
        shop.party("product", grams, weight_g=grams)
        shop.sale(price, grams, seller, freight=5)
    expected = [(1, True, 1, 5, 5.0, 0.25), (2, None, 1, 5, 5 / 1.0000001, None)]
    assert_same_rows(shop.ask("freight_by_weight"), expected)


def test_funnel_uses_earliest_timestamps_and_counts_steps_independently(shop):
    shop.order(
        "a",
        approved_at=START_TIMESTAMP + 5 * HOUR,
        delivered_carrier_date=START_TIMESTAMP + HOUR,
    )
    shop.order(
        "a", took=None, approved_at=START_TIMESTAMP + 2 * HOUR, status="unavailable"
    )
    shop.order("b", status="Canceled")
    assert_same_rows(
        shop.ask("order_funnel"), [(START_DATE, 2, 1, 1, 2, 1, 2.0, -1.0, 23.0)]
    )


def test_order_is_overdue_on_estimated_date_and_closed_on_delivery_date(shop):
    shop.order("slow", took=2 * DAY + 23 * HOUR, promised=DAY + 23 * HOUR)
    shop.order("same day", START_TIMESTAMP + DAY, took=HOUR)
    shop.order("no promise", START_TIMESTAMP + 3 * DAY, took=None, promised=None)
    shop.order("called off", START_TIMESTAMP + 9 * DAY, took=None, status="canceled")
    counts = [(1, 0), (1, 1), (0, 0), (1, 0)]
    expected = [
        (START_DATE + n * DAY, *day_counts) for n, day_counts in enumerate(counts)
    ]
    assert_same_rows(shop.ask("open_order_backlog"), expected)


def test_daily_status_counts_from_midnight_and_excludes_statuses_superseded_same_day(
    shop,
):
    changes = [(-TICK, "created"), (DAY, "approved"), (DAY + HOUR, None)]
    shop.tables["order_updates"] = [
        dict(
            update_id=update_id,
            order_id="o",
            changed_at=START_TIMESTAMP + offset,
            order_status=status,
        )
        for update_id, (offset, status) in enumerate(changes)
    ]
    counts = {"created": (1, 1, 0), "approved": (0, 0, 0), None: (0, 0, 1)}
    days = [START_DATE - DAY, START_DATE, START_DATE + DAY]
    expected = [
        (day, status, n) for status in counts for day, n in zip(days, counts[status])
    ]
    assert_same_rows(shop.ask("order_status_as_of"), expected)


def test_cohorts_use_calendar_months_and_count_distinct_buyers(shop):
    for customer_id, unique_id, ticks in [
        ("a1", "a", -1),
        ("a2", "a", 0),
        ("a3", "a", 1),
        ("b", "b", -1),
    ]:
        shop.party("customer", customer_id, unique_id=unique_id)
        shop.sale(customer=customer_id, bought=START_TIMESTAMP + ticks * TICK)
    shop.sale(customer="nobody")
    february = date(2022, 2, 1)
    expected = [(february, 0, 2, 2, 1.0, 20), (february, 1, 1, 2, 0.5, 20)]
    assert_same_rows(shop.ask("buyer_cohorts"), expected)


def test_buyers_tied_at_quintile_boundary_share_lower_score(shop):
    for days_ago, (customer_id, price) in enumerate(zip("abcde", (1, 2, 2, 3, 4))):
        shop.party("customer", customer_id, unique_id=customer_id)
        shop.sale(price, customer=customer_id, bought=START_TIMESTAMP - days_ago * DAY)
    expected = [
        ("a", 0, 1, 1, 5, 1, 1),
        ("b", 1, 1, 2, 4, 1, 2),
        ("c", 2, 1, 2, 3, 1, 2),
    ]
    expected += [("d", 3, 1, 3, 2, 1, 4), ("e", 4, 1, 4, 1, 1, 5)]
    assert_same_rows(shop.ask("buyer_rfm"), expected)


def test_identity_groups_link_transitively_and_keep_id_namespaces_separate(shop):
    for customer_id, unique_id in [
        "cx",
        "bx",
        "by",
        "ay",
        "da",
        ("e", None),
        ("f", None),
    ]:
        shop.party("customer", customer_id, unique_id=unique_id)
    expected = [(customer_id, "a", 3, 2) for customer_id in "abc"]
    expected += [("d", "d", 1, 1), ("e", "e", 1, 0), ("f", "f", 1, 0)]
    assert_same_rows(shop.ask("buyer_identity_groups"), expected)


def test_map_cells_round_down_and_short_prefixes_are_padded(shop):
    shop.place("00123", -22.3, -46.0)
    shop.party("customer", "c", zip_code_prefix="123")
    shop.sale(took=DAY)
    shop.sale(took=2 * DAY)
    shop.sale(None, customer="unplaced")
    expected = [(-23, -46, 2, 1, 20, 1.5), (None, None, 1, 1, 0, 1.0)]
    assert_same_rows(shop.ask("revenue_map_grid"), expected)


def test_distance_bands_change_at_250_km(shop):
    shop.party("seller", "s", zip_code_prefix="1")
    for zip_prefix, degrees in [("00001", 0.0), ("00002", 2.248), ("00003", 2.249)]:
        shop.place(zip_prefix, -degrees, -50.0)
        shop.party("customer", zip_prefix, zip_code_prefix=zip_prefix)
        shop.sale(customer=zip_prefix)
    shop.sale(customer="unplaced")
    expected = [
        (0, 2, 6371 * radians(2.248) / 2),
        (250, 1, 6371 * radians(2.249)),
        (None, 1, None),
    ]
    bands_df = shop.ask("shipping_distance_bands")
    assert_same_rows(bands_df.select("band_km", "total_items", "avg_km"), expected)


def test_value_exactly_at_declared_type_limit_passes(shop):
    for zip_prefix in ("😀" * 10 + "  ", "1" * 10 + "\t", None):
        shop.party("customer", str(zip_prefix), zip_code_prefix=zip_prefix)
    shop.sale("-99999999.99")
    shop.sale("-99999999.99", freight="-0.01")
    checks = shop.ask("declared_type_violations").collect()
    expected = [
        ("dim_customer", "zip_code_prefix", 2, 1),
        ("fact_sales", "total_value", 2, 1),
    ]
    assert len(checks) == 20
    assert_same_rows([row[:4] for row in checks if row.status == "FAIL"], expected)


def test_timeline_allows_equal_timestamps_and_rounds_gaps_down(shop):
    shop.order(
        "sound",
        took=0 * DAY,
        approved_at=START_TIMESTAMP,
        delivered_carrier_date=START_TIMESTAMP,
    )
    for offset in (TICK, HOUR - TICK):
        shop.order("early", approved_at=START_TIMESTAMP - offset)
    shop.order("undated", promised=None)
    shop.order("other status", promised=None, status="Delivered")
    expected = [("early", "approved_before_purchase", 2, 3599)]
    expected += [("undated", "missing_time", 1, None)]
    assert_same_rows(shop.ask("order_timeline_violations"), expected)


def test_city_cleanup_prefers_most_frequent_spelling_per_state(shop):
    cities = [("SP", "são josé")] * 2 + [("SP", "sao-jose\t")]
    cities += [("SC", "são josé"), ("SC", "sao jose")]
    for index, (state, city) in enumerate(cities):
        shop.party("customer", str(index), state=state, city=city)
    preferred = {"SP": "são josé", "SC": "sao jose"}
    expected = [
        (*row, cities.count(row), "sao jose", preferred[row[0]]) for row in set(cities)
    ]
    assert_same_rows(shop.ask("city_name_cleanup"), expected)
