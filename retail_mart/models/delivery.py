"""Delivery time and late-delivery risk models, using features available at checkout.

Delays are multiplicative, so the target is log delivery time. A ridge regression fits the route
features in a single pass, and its residuals are averaged per seller. Seller cardinality is
unbounded, so these effects are stored in a table rather than as coefficients. Late-delivery risk
is then modelled from the margin between promised and predicted delivery time.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dayofweek,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
)

from retail_mart.analytics.geography import with_distance
from retail_mart.analytics.orders import order_milestones
from retail_mart.functions.numeric import coalesce_zero
from retail_mart.functions.timestamps import days_between
from retail_mart.models import training
from retail_mart.models.training import HOLDOUT_START_DATE, EvaluationResult
from retail_mart.operators.lineage import materialize
from retail_mart.operators.skew import HotKeys, find_hot_keys

# Shrink each seller's effect toward zero by adding this many pseudo-orders with zero residual.
SELLER_PRIOR_ORDERS = 3

# Upper bound that keeps predictions finite for extreme inputs.
MAX_DELIVERY_DAYS = 365

_NUMERIC_FEATURES = [
    "distance",
    "root_distance",
    "unplaced",
    "same_state",
    "log_promise",
    "log_freight",
]
_CATEGORICAL_FEATURES = ["customer_state", "seller_state", "weekday"]


def checkout_features(
    fact: DataFrame,
    raw_orders: DataFrame,
    customers: DataFrame,
    raw_sellers: DataFrame,
    zip_centroids: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per order with checkout features and the labels `actual_days`, `is_late`."""
    delivery_estimates = order_milestones(raw_orders).select(
        "order_id", "estimated_delivery_at"
    )
    orders = training.first_line_per_order(fact).join(delivery_estimates, "order_id")
    distance = coalesce_zero("distance_km") / 1000
    return with_distance(
        orders, customers, raw_sellers, zip_centroids, hot_keys
    ).select(
        "order_id",
        "seller_id",
        "purchased_at",
        "customer_state",
        "seller_state",
        dayofweek("time_id").cast("string").alias("weekday"),
        distance.alias("distance"),
        sqrt(distance).alias("root_distance"),
        isnull("distance_km").alias("unplaced"),
        col("seller_state").eqNullSafe(col("customer_state")).alias("same_state"),
        _safe_log1p(days_between("purchased_at", "estimated_delivery_at")).alias(
            "log_promise"
        ),
        _safe_log1p(col("freight_value")).alias("log_freight"),
        col("delivery_days").alias("actual_days"),
        (~col("is_on_time")).alias("is_late"),
    )


@dataclass(frozen=True)
class DeliveryModel:
    """The fitted route regression and each seller's summed residuals."""

    route: PipelineModel
    sellers: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, folder: str) -> "DeliveryModel":
        """Fit on `checkout_features` rows, save to `folder`, and return the reloaded model."""
        stages = [
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES, outputCol="hashed", numFeatures=512
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"
            ),
            LinearRegression(
                predictionCol="log_route", regParam=0.001, solver="normal"
            ),
        ]
        train_df = orders.withColumn("label", _safe_log1p(col("actual_days")))
        route_model = Pipeline(stages=stages).fit(train_df)
        route_model.save(f"{folder}/route")
        route_model.transform(train_df).groupBy("seller_id").agg(
            F.sum(col("label") - col("log_route")).alias("seller_residual"),
            F.count("*").alias("seller_orders"),
        ).write.parquet(f"{folder}/sellers")
        return cls.load(orders.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DeliveryModel":
        return cls(
            PipelineModel.load(f"{folder}/route"),
            spark.read.parquet(f"{folder}/sellers"),
        )

    def expect(self, orders: DataFrame, seen_in_training: bool = False) -> DataFrame:
        """Add the prediction columns `log_expected` and `predicted_days`.

        With `seen_in_training`, each order is excluded from its seller's effect (leave-one-out),
        so target leakage does not make training orders look more predictable than new ones.
        """
        residual = coalesce_zero("seller_residual")
        count = coalesce_zero("seller_orders")
        if seen_in_training:
            residual = residual - _safe_log1p(col("actual_days")) + col("log_route")
            count = count - 1
        log_days = col("log_route") + residual / (count + SELLER_PRIOR_ORDERS)
        clipped = least(
            greatest(log_days, lit(0.0)), lit(math.log1p(MAX_DELIVERY_DAYS))
        )
        route_predictions = self.route.transform(orders).select(
            *orders.columns, "log_route"
        )
        return (
            find_hot_keys(seller_id=orders)
            .join(route_predictions, self.sellers, "seller_id", "left")
            .withColumn("log_expected", clipped)
            .withColumn(
                "predicted_days", F.round(expm1("log_expected"), training.DECIMALS)
            )
        )


def predict_delivery_days(
    orders: DataFrame, folder: str, holdout_start: date = HOLDOUT_START_DATE
) -> EvaluationResult:
    """Predict delivery time for holdout orders and compare with a training-median baseline."""
    train_df, test_df = _train_test_split(orders, holdout_start)
    (median,) = train_df.agg(percentile_approx("actual_days", 0.5)).first()
    if median is None:
        scored = test_df.withColumn("predicted_days", training.null_prediction())
    else:
        scored = DeliveryModel.fit(train_df, folder).expect(test_df)
    scored = materialize(scored.select("order_id", "actual_days", "predicted_days"))

    actual = col("actual_days")
    metrics = scored.agg(
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("baseline_error"),
    )
    return training.report_metrics(scored, folder, **metrics.first().asDict())


def predict_late_delivery(
    orders: DataFrame, folder: str, holdout_start: date = HOLDOUT_START_DATE
) -> EvaluationResult:
    """Predict the probability that each holdout order arrives after its promised date."""
    train_df, test_df = _train_test_split(orders, holdout_start)
    if training.has_both_classes(train_df, "is_late"):
        model = DeliveryModel.fit(train_df, folder)
        margin = array_to_vector(array(col("log_promise") - col("log_expected")))
        risk_train_df = model.expect(train_df, seen_in_training=True).select(
            margin.alias("features"), col("is_late").cast("double").alias("label")
        )
        risk_model = LogisticRegression(regParam=0.0001).fit(materialize(risk_train_df))
        risk_model = training.save_and_reload(risk_model, f"{folder}/risk")
        scored = risk_model.transform(
            model.expect(test_df).withColumn("features", margin)
        )
        probability = training.positive_probability()
    else:
        scored = test_df
        probability = training.null_prediction()
    scored = materialize(
        scored.select("order_id", "is_late", probability.alias("late_probability"))
    )
    auc = training.area_under_roc(scored, "is_late", "late_probability")
    return training.report_metrics(scored, folder, area_under_roc=auc)


def _train_test_split(
    orders: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    orders = materialize(orders)
    is_train = training.is_before("purchased_at", holdout_start)
    return orders.filter(is_train), orders.filter(~is_train)


def _safe_log1p(value: Column) -> Column:
    """Return log(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))
