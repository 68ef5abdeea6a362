"""Short-term forecast of daily revenue per state.

The forecast multiplies each state's linear trend by a day-of-week seasonality factor shared by all
states. Outliers from sales spikes and mistyped prices are clipped first so they distort neither.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from retail_mart.analytics.revenue import revenue
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide, coalesce_zero
from retail_mart.models import training
from retail_mart.models.training import EvaluationResult
from retail_mart.operators.lineage import materialize

HISTORY_END_DATE = date(2022, 7, 31)
HORIZON_DAYS = 28

# The trend is fitted on the last year of history. With less than eight weeks, its slope is zero.
TREND_DAYS = 364
MIN_TREND_DAYS = 56
CLIP_AT_QUANTILE = 0.99

_STATE_DAY_KEY = ["state", "time_id"]


def forecast_revenue(
    fact: DataFrame,
    folder: str,
    history_end: date = HISTORY_END_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> EvaluationResult:
    """Forecast daily revenue after `history_end` and compare with a per-state mean baseline."""
    # Aggregating to one row per state and day bounds the size of every later group and window.
    daily_revenue = materialize(
        fact.filter(all_not_null("customer_state"))
        .groupBy(col("customer_state").alias("state"), "time_id")
        .agg(revenue())
    )
    history = materialize(_clipped_history(daily_revenue, history_end))
    day_offset = datediff("time_id", lit(history_end))
    weekday = dayofweek("time_id").alias("weekday")

    recent_revenue = when(day_offset > -TREND_DAYS, col("clipped"))
    has_trend = count(recent_revenue) >= MIN_TREND_DAYS
    trends = history.groupBy("state").agg(
        when(has_trend, regr_intercept(recent_revenue, day_offset))
        .otherwise(avg(recent_revenue))
        .alias("level"),
        when(has_trend, regr_slope(recent_revenue, day_offset))
        .otherwise(0.0)
        .alias("slope"),
        avg("revenue").alias("baseline"),
    )
    weekday_means = history.groupBy(weekday).agg(avg("clipped").alias("usual"))
    seasonality = weekday_means.select(
        "weekday",
        safe_divide("usual", avg("usual").over(Window.partitionBy())).alias("factor"),
    )

    forecast_dates = sequence(
        lit(history_end + timedelta(1)), lit(history_end + timedelta(horizon_days))
    )
    predicted = (col("level") + col("slope") * day_offset) * coalesce(
        "factor", lit(1.0)
    )
    forecasts = materialize(
        trends.withColumn("time_id", explode(forecast_dates))
        .select("*", weekday)
        .join(seasonality, "weekday", "left")
        .join(daily_revenue, _STATE_DAY_KEY, "left")
        .select(
            *_STATE_DAY_KEY,
            coalesce_zero("revenue").alias("actual_revenue"),
            F.round(greatest(predicted, lit(0.0)), 2).alias("forecast_revenue"),
            "baseline",
        )
    )
    actual = col("actual_revenue")
    metrics = forecasts.agg(
        F.sum((actual - col("forecast_revenue")) ** 2).alias("squared_error"),
        F.sum((actual - col("baseline")) ** 2).alias("baseline_error"),
    )
    return training.report_metrics(
        forecasts.drop("baseline"), folder, **metrics.first().asDict()
    )


def _clipped_history(daily_revenue: DataFrame, history_end: date) -> DataFrame:
    """Return `revenue` and `clipped` revenue per state and day, filling missing days with zero."""
    as_double = col("revenue").cast("double")
    observed = daily_revenue.filter(col("time_id") <= history_end).withColumn(
        "revenue", as_double
    )
    clipped = greatest(least("revenue", "ceiling"), lit(0.0))
    first_day = observed.agg(F.min("time_id")).scalar()
    return (
        observed.groupBy("state")
        .agg(percentile("revenue", CLIP_AT_QUANTILE).alias("ceiling"))
        .withColumn("first_day", first_day)
        .withColumn("time_id", explode(sequence("first_day", lit(history_end))))
        .join(observed, _STATE_DAY_KEY, "left")
        .fillna({"revenue": 0.0})
        .select(*_STATE_DAY_KEY, "revenue", clipped.alias("clipped"))
    )
