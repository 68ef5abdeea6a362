"""Schemas and keys for the source tables and the star schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MEASURE = DecimalType(18, 4)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ORDER_FIELDS = dict(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIMESTAMP,
    order_approved_at=TIMESTAMP,
    order_delivered_carrier_date=TIMESTAMP,
    order_delivered_customer_date=TIMESTAMP,
    order_estimated_delivery_date=TIMESTAMP,
)

# The eight storefront exports. Column names match the source, including its misspellings.
RAW = {
    "raw_orders": columns(**_ORDER_FIELDS),
    "raw_order_items": columns(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    "raw_customers": columns(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_products": columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=MEASURE,
        product_length_cm=MEASURE,
        product_height_cm=MEASURE,
        product_width_cm=MEASURE,
    ),
    "raw_sellers": columns(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    "raw_order_reviews": columns(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    "raw_order_payments": columns(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "raw_category_translation": columns(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

GEOLOCATION = columns(
    geolocation_zip_code_prefix=TEXT,
    geolocation_lat=DOUBLE,
    geolocation_lng=DOUBLE,
    geolocation_city=TEXT,
    geolocation_state=TEXT,
)

# Each change feed record contains the full order row after the change.
ORDER_UPDATES = columns(
    update_id=BIGINT, changed_at=TIMESTAMP, received_at=TIMESTAMP, **_ORDER_FIELDS
)

# A stored order with the ID and timestamp of its last applied update, if any.
TRACKED_ORDERS = columns(**_ORDER_FIELDS, update_id=BIGINT, changed_at=TIMESTAMP)

# Landed CSV files archived as a table, one row per record.
LANDING_RECORDS = columns(
    record_id=BIGINT, drop_date=DATE, file_name=TEXT, header_line=TEXT, record_text=TEXT
)

SOURCES = {
    **RAW,
    "raw_geolocation": GEOLOCATION,
    "order_updates": ORDER_UPDATES,
    "landing_records": LANDING_RECORDS,
}

STAR = {
    "dim_customer": columns(
        customer_id=TEXT, city=TEXT, state=TEXT, zip_code_prefix=TEXT
    ),
    "dim_seller": columns(seller_id=TEXT, city=TEXT, state=TEXT),
    "dim_product": columns(
        product_id=TEXT,
        category_pt=TEXT,
        category_en=TEXT,
        weight_g=MEASURE,
        length_cm=MEASURE,
        height_cm=MEASURE,
        width_cm=MEASURE,
        photos_qty=INT,
    ),
    "dim_time": columns(
        time_id=DATE, year=INT, quarter=INT, month=INT, week=INT, day_of_week=INT
    ),
    "dim_region": columns(state=TEXT, region=TEXT, country=TEXT),
    "fact_sales": columns(
        order_id=TEXT,
        order_item_id=INT,
        customer_id=TEXT,
        product_id=TEXT,
        seller_id=TEXT,
        time_id=DATE,
        customer_state=TEXT,
        purchased_at=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
        total_value=DecimalType(11, 2),
        delivery_days=DOUBLE,
        is_on_time=BOOLEAN,
        review_score=INT,
        payment_type=TEXT,
        total_payment=MONEY_TOTAL,
        max_installments=INT,
        category_en=TEXT,
        seller_state=TEXT,
    ),
}

FACT_KEY = ["order_id", "order_item_id"]

PRIMARY_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "dim_time": ["time_id"],
    "dim_region": ["state"],
    "fact_sales": FACT_KEY,
}
