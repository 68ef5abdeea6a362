"""Stream-stream join of deliveries and their subsequent reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from retail_mart import schemas
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.timestamps import duration, period_number
from retail_mart.plans import staging
from retail_mart.schemas import INT, TEXT, TIMESTAMP
from retail_mart.sources.table import DELETED_COLUMN
from retail_mart.sources.warehouse import Warehouse
from retail_mart.streaming.sink import StreamOptions, start

ANSWER_WITHIN_HOURS = 168

MATCHES_SCHEMA = schemas.columns(
    order_id=TEXT, delivered_at=TIMESTAMP, answered_at=TIMESTAMP, review_score=INT
)


def match_delivery_reviews(
    updates: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `live_delivery_reviews`: each delivery with the reviews answered within a week.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, each
    delivery is written immediately as an unmatched row, which is deleted on its first match.
    """
    deliveries = (
        updates.filter(staging.is_delivered())
        .select("order_id", col("order_delivered_customer_date").alias("delivered_at"))
        .filter(all_not_null("order_id", "delivered_at"))
        .dropDuplicates()
    )
    valid_reviews = (
        reviews.selectExpr(
            "order_id", "review_answer_timestamp AS answered_at", "review_score"
        )
        .filter(all_not_null("order_id", "answered_at", "review_score"))
        .dropDuplicates()
    )

    # A matching review falls in the delivery's week bucket or the next. Adding the bucket to the
    # join key spreads out skewed orders and limits comparisons to rows that are close in time.
    weeks = explode(
        array(_week_bucket("delivered_at"), _week_bucket("delivered_at") + 1)
    )
    deadline = col("delivered_at") + duration(hours=ANSWER_WITHIN_HOURS)
    matches = (
        deliveries.withColumn("week", weeks)
        .join(
            valid_reviews.withColumn("week", _week_bucket("answered_at")),
            ["order_id", "week"],
        )
        .filter(col("answered_at").between(col("delivered_at"), deadline))
        .select(MATCHES_SCHEMA.names)
    )

    table = warehouse.table("live_delivery_reviews")
    table.create_if_absent(MATCHES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched = batch_df.filter(all_not_null("answered_at")).withColumn(
            DELETED_COLUMN, lit(False)
        )
        unmatched = batch_df.groupBy("order_id", "delivered_at").agg(
            (count("answered_at") > 0).alias(DELETED_COLUMN)
        )
        table.upsert(
            matched.unionByName(unmatched, allowMissingColumns=True),
            MATCHES_SCHEMA.names,
        )

    events = matches.unionByName(deliveries, allowMissingColumns=True)
    return start(events, warehouse, "delivery_reviews", write_batch, options)


def _week_bucket(timestamp_column: str) -> Column:
    return period_number(timestamp_column, ANSWER_WITHIN_HOURS * 3600)
