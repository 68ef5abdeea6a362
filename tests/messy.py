"""Synthetic source tables with a high rate of every kind of data quality issue.

Values are drawn from small pools to produce duplicate keys, sort ties and exact boundary values.
Keys are skewed: a third of the rows of each table share one key. Some timestamps fall into the
daylight saving gap on 2017-10-15 in the test session's time zone.
"""

import random
from datetime import datetime, timedelta

from retail_mart import schemas

CITIES = [
    "São Paulo",
    "  SAO PAULO ",
    "sa\N{COMBINING TILDE}o paulo",
    "são-paulo\t",
    "\N{NO-BREAK SPACE}Niterói",
    "niteroi",
    "",
    "--",
    "vila " * 25,
]
STATES = ["SP", " sp ", "RJ", "rj", "AM", "RS", "XX", "SPX", ""]
PREFIXES = [
    "01001",
    "1001",
    "01002",
    "01003",
    "20040",
    "69005",
    "90010",
    "123456",
    "77777",
    "",
]
CATEGORIES = ["cama", "mesa", "banho", "Cama", " mesa", "", "sem_nome"]
STATUSES = ["delivered"] * 9 + [
    "Delivered",
    "approved",
    "shipped",
    "canceled",
    "unavailable",
]
AMOUNTS = [
    "10.00",
    "10.00",
    "10.01",
    "30.00",
    "33.33",
    "3.33",
    "0.00",
    "-5.55",
    "99999999.99",
]
PAYMENT_METHODS = [
    "credit_card",
    "boleto",
    "voucher",
    "VOUCHER",
    " boleto",
    "",
    "transfer_" * 6,
]
WORDS = "ótimo O\N{COMBINING ACUTE ACCENT}TIMO péssimo não veio é 2x 😠 bom!".split()
ZIP_COORDINATES = {
    "01001": (-23.55, -46.63),
    "1001": (-23.56, -46.64),
    "01002": (-23.0, -46.0),
    "01003": (-23.4, -46.5),
    "20040": (-22.9, -43.2),
    "69005": (-3.1, -60.0),
    "90010": (-34.0, -51.2),
    "123456": (5.5, -33.0),
}

# Boundary values for each data type.
BOUNDARY_VALUES = {
    schemas.TEXT: [
        "",
        " ",
        "\0",
        "a,b",
        "\N{REPLACEMENT CHARACTER}",
        "😀",
        "'\"\\",
        "x" * 40_000,
    ],
    schemas.INT: [-(2**31), 2**31 - 1],
    schemas.MONEY: ["-99999999.99", "99999999.99", "0.01"],
    schemas.MEASURE: ["99999999999999.9999", "0.0001"],
    schemas.DOUBLE: [float("inf"), -0.0, 0.0, 1e-300],
    schemas.TIMESTAMP: [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 1, 1, 2, 3, 4),
    ],
}

# Daily series span the full purchase date range, so limit that range to decades.
BOUNDARY_PURCHASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2040, 2, 29),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def generate_rows(count: int, make_row, non_nullable=()) -> list[dict]:
        rows = [make_row(index) for index in range(count)]
        for row in rows:
            for column in row:
                if column not in non_nullable and rng.random() < 0.06:
                    row[column] = None
        rows += rng.choices(rows, k=count // 6)
        rng.shuffle(rows)
        return rows

    def random_purchase_time() -> datetime:
        day = pick([0, 0, 0, 1, 2, 17, 29, 47, 78, 90, 91, 140, 365, 444])
        return datetime(2017, 10, 15) + timedelta(
            days=day, minutes=pick([0, 15, 30, 60, 91, 1439])
        )

    def make_order(index: int) -> dict:
        purchased_at = random_purchase_time()
        estimated_delivery = datetime.combine(
            purchased_at, datetime.min.time()
        ) + timedelta(days=pick([1, 8]))
        delay = timedelta(hours=pick([-200, -30, -1.2, 0, 0, 6, 72, 168]))
        delay += timedelta(microseconds=pick([0, 0, 1]))
        return dict(
            order_id=skewed_key("o", 130),
            customer_id=skewed_key("c", 64),
            order_status=pick(STATUSES),
            order_purchase_timestamp=purchased_at,
            order_approved_at=purchased_at
            + timedelta(seconds=pick([-0.5, -90, 0, 600])),
            order_delivered_carrier_date=purchased_at
            + timedelta(hours=pick([-1, 24, 48])),
            order_delivered_customer_date=estimated_delivery + delay,
            order_estimated_delivery_date=estimated_delivery,
        )

    def make_update(index: int) -> dict:
        hours = pick([0, 1, 24, 72, 73, 96, 144, 200])
        changed_at = datetime(2017, 10, 12, 0, 30) + timedelta(hours=hours)
        received_at = changed_at + timedelta(hours=pick([0, 1, 24, 25, 300]))
        status = pick(["approved", "approved", "delivered", "delivered", *STATUSES[8:]])
        change = dict(update_id=index, changed_at=changed_at, received_at=received_at)
        return (
            change
            | make_order(index)
            | dict(order_id=skewed_key("o", 150), order_status=status)
        )

    def make_order_item(index: int) -> dict:
        order_id = skewed_key("o", 150)
        return dict(
            order_id=order_id,
            order_item_id=rng.randrange(-1, 120 if order_id == "o0" else 4),
            product_id=skewed_key("p", 26),
            seller_id=skewed_key("s", 22),
            shipping_limit_date=random_purchase_time() + timedelta(days=1),
            price=pick(AMOUNTS),
            freight_value=pick(AMOUNTS[2:8]),
        )

    def make_customer(index: int) -> dict:
        return dict(
            customer_id=skewed_key("c", 60),
            customer_unique_id=f"c{rng.randrange(150)}",
            customer_zip_code_prefix=pick(PREFIXES),
            customer_city=pick(CITIES),
            customer_state=pick(STATES),
        )

    def make_seller(index: int) -> dict:
        return dict(
            seller_id=skewed_key("s", 20),
            seller_zip_code_prefix=pick(PREFIXES[:-1]),
            seller_city=pick(CITIES),
            seller_state=pick(STATES),
        )

    def make_product(index: int) -> dict:
        return dict(
            product_id=skewed_key("p", 24),
            product_category_name=pick(CATEGORIES),
            product_name_lenght=pick([0, 40]),
            product_description_lenght=pick([-1, 500]),
            product_photos_qty=pick([1, 2]),
            product_weight_g=pick(["0", "-1", "1000", "1000.0001", "250.5"]),
            product_length_cm=pick(["10", "20"]),
            product_height_cm="5",
            product_width_cm=pick(["7", "9"]),
        )

    def make_translation(index: int) -> dict:
        return dict(
            product_category_name=pick(CATEGORIES[:3]),
            product_category_name_english=pick(["bed", "table", "bath", "home"]),
        )

    def make_review(index: int) -> dict:
        created_at = datetime(2017, 10, 15) + timedelta(days=pick([0, 1, 2, 8, 9, 25]))
        return dict(
            review_id=skewed_key("r", 200),
            order_id=skewed_key("o", 150),
            review_score=pick([0, 1, 2, 3, 4, 5, 5, 10]),
            review_comment_title=pick(["NA", "", "bom"]),
            review_comment_message=" ".join(rng.choices(WORDS, k=rng.randrange(5))),
            review_creation_date=created_at,
            review_answer_timestamp=created_at + timedelta(hours=pick([0, 6, 168])),
        )

    def make_payment(index: int) -> dict:
        return dict(
            order_id=skewed_key("o", 160),
            payment_sequential=pick([1, 1, 2]),
            payment_type=pick(PAYMENT_METHODS),
            payment_installments=pick([0, 1, 2, 10]),
            payment_value=pick(AMOUNTS),
        )

    def make_geolocation(index: int) -> dict:
        prefix = pick(list(ZIP_COORDINATES))
        lat, lng = ZIP_COORDINATES[prefix]
        return dict(
            geolocation_zip_code_prefix=prefix,
            geolocation_lat=pick([lat, lat, lat, lng, float("nan")]),
            geolocation_lng=pick([lng, lng + 0.125, lng + 0.25, 0.0]),
            geolocation_city=pick(CITIES),
            geolocation_state=pick(STATES),
        )

    return dict(
        raw_orders=generate_rows(260, make_order),
        raw_order_items=generate_rows(700, make_order_item),
        raw_customers=generate_rows(170, make_customer),
        raw_sellers=generate_rows(60, make_seller),
        raw_products=generate_rows(70, make_product),
        raw_category_translation=generate_rows(6, make_translation),
        raw_order_reviews=generate_rows(240, make_review),
        raw_order_payments=generate_rows(300, make_payment),
        raw_geolocation=generate_rows(90, make_geolocation),
        order_updates=generate_rows(
            200, make_update, non_nullable=("update_id", "changed_at", "received_at")
        ),
    )


def generate_boundary_tables(seed: int) -> dict[str, list[dict]]:
    """Generate messy tables with about 5% of values replaced by boundary values of their type."""
    rng = random.Random(seed)

    def inject_boundary_values(table: str, row: dict) -> dict:
        sampled_fields = [
            field for field in schemas.SOURCES[table] if rng.random() < 0.05
        ]
        pools = {
            field.name: BOUNDARY_VALUES.get(field.dataType) for field in sampled_fields
        }
        if "order_purchase_timestamp" in pools:
            pools["order_purchase_timestamp"] = BOUNDARY_PURCHASE_TIMES
        return row | {name: rng.choice(pool) for name, pool in pools.items() if pool}

    tables = generate_messy_tables(seed)
    tables = {
        name: [inject_boundary_values(name, row) for row in rows]
        for name, rows in tables.items()
    }
    updates_by_id = {update["update_id"]: update for update in tables["order_updates"]}
    return tables | {"order_updates": list(updates_by_id.values())}
