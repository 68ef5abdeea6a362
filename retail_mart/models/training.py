"""Shared model utilities: the holdout date, model persistence and evaluation metrics."""

import json
import logging
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retail_mart.functions.timestamps import timestamp_ntz_literal
from retail_mart.operators.ranking import min_row_per_key
from retail_mart.sources.files import Folder

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2022, 6, 1)

# Predictions are rounded to this many decimals; further digits depend on summation order.
DECIMALS = 6

AnyModel = TypeVar("AnyModel", bound=Model)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on the holdout set."""

    predictions: DataFrame
    quality: dict[str, float | None]


def report_metrics(
    predictions: DataFrame, folder: str, **metrics: float | None
) -> EvaluationResult:
    """Log the metrics and write them to `quality.json` in the model folder."""
    Folder(predictions.sparkSession, folder).create_text(
        "quality.json", json.dumps(metrics)
    )
    log.info("Held-out quality of %s: %s", folder, metrics)
    return EvaluationResult(predictions, metrics)


def save_and_reload(model: AnyModel, path: str) -> AnyModel:
    """Save and reload the model, so that scoring verifies the saved artifact is complete."""
    model.save(path)
    return type(model).load(path)


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    return col(timestamp_col) < timestamp_ntz_literal(cutoff_date)


def first_line_per_order(fact: DataFrame) -> DataFrame:
    """Keep the first fact row per order, so that large orders don't outweigh small ones."""
    return min_row_per_key(fact, ["order_id"], ["order_item_id"])


def has_both_classes(df: DataFrame, label_col: str) -> bool:
    return df.select(label_col).distinct().count() == 2


def positive_probability() -> Column:
    """Extract the positive-class probability from a binary classifier's output."""
    return F.round(vector_to_array(col("probability"))[1], DECIMALS)


def null_prediction() -> Column:
    """Return a null prediction, used when there is not enough training data to fit a model."""
    return lit(None).cast("double")


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC, or None unless both classes have rows with a non-null probability."""
    eval_df = scored.select(
        col(label_col).cast("double").alias("label"), probability_col
    ).dropna()
    if not has_both_classes(eval_df, "label"):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        eval_df
    )
