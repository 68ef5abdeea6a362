"""Product category imputation from dimensions, listing attributes and price."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, percentile_approx, pmod, xxhash64

from retail_mart.functions.columns import all_not_null
from retail_mart.models import training
from retail_mart.models.training import EvaluationResult
from retail_mart.operators.lineage import materialize
from retail_mart.plans.staging import PRODUCT_MEASURES
from retail_mart.schemas import TEXT

# One in this many labelled products is held out from training to measure accuracy.
HOLDOUT_MODULUS = 5

_FEATURES = [*PRODUCT_MEASURES, "name_length", "description_length", "price"]


def impute_categories(
    products: DataFrame, raw_products: DataFrame, raw_items: DataFrame, folder: str
) -> EvaluationResult:
    """Predict `category_pt` for every row of the product dimension.

    Features are roughly log-normal within a category, so the model is Gaussian naive Bayes on
    log-transformed features, which trains in a single pass.
    """
    is_labelled = all_not_null("category_pt")
    in_holdout_bucket = pmod(xxhash64("product_id"), lit(HOLDOUT_MODULUS)) == 0
    features_df = _build_log_features(products, raw_products, raw_items)
    features_df = materialize(
        features_df.withColumn("held_out", is_labelled & in_holdout_bucket)
    )
    train_df = features_df.filter(is_labelled & ~col("held_out"))

    if train_df.isEmpty():
        scored = features_df.withColumn("predicted_category", lit(None).cast(TEXT))
        majority_class = None
    else:
        model = training.save_and_reload(_fit(train_df), f"{folder}/model")
        scored = model.transform(features_df)
        majority_class = model.stages[-1].getLabels()[0]
    scored = materialize(
        scored.select("product_id", "category_pt", "held_out", "predicted_category")
    )

    actual = col("category_pt")
    metrics = scored.filter("held_out").agg(
        avg((actual == col("predicted_category")).cast("int")).alias("accuracy"),
        avg((actual == lit(majority_class)).cast("int")).alias("baseline_accuracy"),
    )
    return training.report_metrics(scored, folder, **metrics.first().asDict())


def _build_log_features(
    products: DataFrame, raw_products: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Return log-transformed product features. Missing or non-positive values become null."""
    listings = raw_products.groupBy("product_id").agg(
        F.max("product_name_lenght").alias("name_length"),
        F.max("product_description_lenght").alias("description_length"),
    )
    median_price = percentile_approx("price", 0.5, 100).alias("price")
    prices = raw_items.filter(col("price") > 0).groupBy("product_id").agg(median_price)
    return (
        products.join(listings, "product_id", "left")
        .join(prices, "product_id", "left")
        .select(
            "product_id", "category_pt", *(log(name).alias(name) for name in _FEATURES)
        )
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that can score unlabelled rows, imputing nulls with the training means."""
    means = train_df.agg(*map(avg, _FEATURES)).first()
    impute_exprs = [
        f"coalesce({name}, {mean or 0.0}D) AS {name}_filled"
        for name, mean in zip(_FEATURES, means)
    ]
    indexer = StringIndexer(inputCol="category_pt", outputCol="label").fit(train_df)
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{name}_filled" for name in _FEATURES], outputCol="features"
        ),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))
