"""Revenue aggregations by time period and dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
    year,
)

from retail_mart.functions.numeric import safe_divide, money_sum_or_zero
from retail_mart.functions.timestamps import month_of
from retail_mart.operators.series import fill_gaps, cumulative_window
from retail_mart.plans.reports import total_items, total_orders
from retail_mart.schemas import MONEY_TOTAL


def revenue(amount_col: str = "price") -> Column:
    """Sum prices, excluding freight, as `revenue`. Defaults to 0 if there are no values."""
    return money_sum_or_zero(amount_col).alias("revenue")


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute monthly and cumulative revenue with month-over-month and year-over-year growth."""
    monthly_revenue = fact.groupBy(month_of("purchased_at").alias("month")).agg(
        revenue()
    )

    def growth_rate(lag_months: int) -> Column:
        previous_revenue = lag("revenue", lag_months).over(Window.orderBy("month"))
        return safe_divide(col("revenue") - previous_revenue, previous_revenue)

    return fill_gaps(monthly_revenue, "month", "month").select(
        "month",
        "revenue",
        F.sum("revenue")
        .over(cumulative_window("month"))
        .cast(MONEY_TOTAL)
        .alias("cumulative_revenue"),
        growth_rate(1).alias("monthly_growth"),
        growth_rate(12).alias("yearly_growth"),
    )


def daily_peaks(fact: DataFrame, baseline_days: int = 28, factor: int = 2) -> DataFrame:
    """Compute daily revenue and flag days that exceed `factor` times the trailing average."""
    daily_sales = fill_gaps(
        fact.groupBy("time_id").agg(total_orders(), revenue()), "time_id", "day"
    )
    window = Window.orderBy("time_id").rowsBetween(-baseline_days, -1)
    trailing_sum = when(
        count("*").over(window) == baseline_days, F.sum("revenue").over(window)
    )
    # Compare totals instead of averages to avoid rounding errors.
    is_peak = (trailing_sum > 0) & (
        col("revenue") * baseline_days > trailing_sum * factor
    )
    return daily_sales.withColumns(
        {
            "baseline": safe_divide(trailing_sum, lit(baseline_days)),
            "is_peak": coalesce(is_peak, lit(False)),
        }
    )


def category_shares(fact: DataFrame) -> DataFrame:
    """Rank categories by yearly revenue, with share, cumulative share and prior-year rank."""
    category_revenue = fact.groupBy(
        year("purchased_at").alias("year"), col("category_en").alias("category")
    ).agg(revenue())
    rank_window = Window.partitionBy("year").orderBy(desc("revenue"), "category")
    yearly_total = F.sum("revenue").over(Window.partitionBy("year"))
    previous_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return category_revenue.withColumns(
        {
            "revenue_rank": row_number().over(rank_window),
            "share": safe_divide("revenue", yearly_total),
            "cumulative_share": safe_divide(
                F.sum("revenue").over(rank_window), yearly_total
            ),
        }
    ).withColumn("previous_rank", F.max("revenue_rank").over(previous_year_window))


def region_rollup(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up revenue to state, region and grand total, with each row's share of the total.

    Each order belongs to one state, so order counts are additive across levels. A seller can sell
    to many states, so seller IDs are retained for a distinct count at each level.
    """
    sales = fact.withColumnRenamed("customer_state", "state")
    grouping_sets = [["state", "order_id"], ["state", "seller_id"]]
    state_seller_totals = (
        sales.groupingSets(grouping_sets, "state", "order_id", "seller_id")
        .agg(when(grouping("seller_id") == 0, F.sum("price")).alias("price"))
        .groupBy("state", "seller_id")
        .agg(count("order_id").alias("orders"), F.sum("price").alias("price"))
    )
    level = when(grouping("state") == 0, "state").when(
        grouping("region") == 0, "region"
    )
    rollup_totals = (
        state_seller_totals.join(regions, "state", "left")
        .rollup("region", "state")
        .agg(
            level.otherwise("total").alias("level"),
            F.sum("orders").alias("total_orders"),
            count_distinct("seller_id").alias("total_sellers"),
            revenue(),
        )
    )
    total = F.max(when(col("level") == "total", col("revenue"))).over(
        Window.partitionBy()
    )
    share = safe_divide("revenue", total).alias("share")
    return rollup_totals.select("level", *rollup_totals.drop("level").columns, share)


def star_cube(fact: DataFrame) -> DataFrame:
    """Aggregate sales over all 16 grouping sets of year, customer state, seller state and category.

    `rolled_up` is a bitmask of the rolled-up dimensions, from 8 for year down to 1 for category.
    Year and customer state are order-level dimensions, so order counts are additive across them.
    Only the other two need distinct counts, so each line is expanded to 4 rows instead of 16.
    """
    order_dims = ["year", "customer_state"]
    line_dims = ["seller_state", "category"]
    lines = fact.withColumns({"year": year("time_id"), "category": col("category_en")})

    order_keys = ["order_id", *order_dims]
    grouping_sets = [
        [*order_keys, *dims] for dims in (line_dims, line_dims[:1], line_dims[1:], [])
    ]
    line_keys = ["line_bits", *line_dims]
    partial_cube = (
        lines.groupingSets(grouping_sets, *order_keys, *line_dims)
        .agg(grouping_id().alias("line_bits"), total_items(), revenue())
        .groupBy(*line_keys, *order_dims)
        .agg(
            F.sum("total_items").alias("items"),
            count("*").alias("orders"),
            revenue("revenue"),
        )
    )
    grouping_sets = [
        [*line_keys, *dims] for dims in (order_dims, order_dims[:1], order_dims[1:], [])
    ]
    return (
        partial_cube.groupingSets(grouping_sets, *line_keys, *order_dims)
        .agg(
            grouping_id().alias("order_bits"),
            F.sum("items").alias("total_items"),
            F.sum("orders").alias("total_orders"),
            revenue("revenue"),
        )
        .withColumn("rolled_up", (col("order_bits") * 4 + col("line_bits")).cast("int"))
        .select(
            "rolled_up",
            *order_dims,
            *line_dims,
            "total_items",
            "total_orders",
            "revenue"
        )
    )
