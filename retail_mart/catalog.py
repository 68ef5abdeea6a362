"""Registry of predefined queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retail_mart.analytics import queries as analytics
from retail_mart.incremental import queries as incremental
from retail_mart.models import queries as models
from retail_mart.plans import queries as plans
from retail_mart.quality import queries as quality
from retail_mart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, incremental, streaming, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
