"""Split a stored feed into batches to simulate incremental arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from retail_mart.functions.timestamps import period_number


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` batches of similar size, in arrival order.

    Every row is in exactly one batch. Rows with a null timestamp go in the last one.
    """
    arrival_second = period_number(arrival_col, seconds=1)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = sorted(
        set(
            df.select(arrival_second.alias("second")).approxQuantile(
                "second", quantiles, 0.01
            )
        )
    )
    batch_index = sum(
        (when(arrival_second <= bound, 0).otherwise(1) for bound in bounds), lit(0)
    )
    return [df.filter(batch_index == index) for index in range(len(bounds) + 1)]
