"""Buyer analytics and identity resolution. The storefront creates a new account for most orders.

The analyses take `account_buyers`, the output of `map_accounts_to_buyers`. They pre-aggregate the
fact table by account before joining, so high-volume accounts do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    unix_date,
)

from retail_mart.analytics.revenue import revenue
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide, money_sum_or_zero
from retail_mart.functions.timestamps import calendar_months_between, month_of
from retail_mart.operators.components import connected_components
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.quantiles import GROUP_SIZE, value_at, with_positions
from retail_mart.operators.skew import find_hot_keys
from retail_mart.plans.reports import total_orders
from retail_mart.schemas import MONEY_TOTAL

RFM_SCORE_LEVELS = 5


def map_accounts_to_buyers(raw_customers: DataFrame) -> DataFrame:
    """Map each account to its minimum person ID as `buyer_id`, excluding accounts without one."""
    return (
        raw_customers.filter(all_not_null("customer_id", "customer_unique_id"))
        .groupBy("customer_id")
        .agg(F.min("customer_unique_id").alias("buyer_id"))
    )


def with_buyer_id(fact: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add `buyer_id` to the fact table, dropping rows with no known buyer."""
    return skew_safe_join(fact, map_accounts_to_buyers(raw_customers), "customer_id")


def cohort_retention(fact: DataFrame, account_buyers: DataFrame) -> DataFrame:
    """Compute retention and revenue by monthly cohort and months since first purchase."""
    monthly_activity = (
        fact.groupBy("customer_id", month_of("purchased_at").alias("month"))
        .agg(revenue())
        .join(account_buyers, "customer_id")
        .groupBy("buyer_id", "month")
        .agg(revenue("revenue"))
    )
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("buyer_id"))
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return (
        monthly_activity.withColumn("cohort", first_month)
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .agg(count("*").alias("active_buyers"), revenue("revenue"))
        .select(
            "cohort",
            "months_since",
            "active_buyers",
            cohort_size.alias("cohort_size"),
            safe_divide("active_buyers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def rfm_scores(fact: DataFrame, account_buyers: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for every 20% of buyers with a strictly worse value. This needs only
    four exact quintile cutoffs per measure, which avoids a global sort of the buyers.
    """
    buyer_metrics = materialize(
        fact.groupBy("customer_id")
        .agg(F.max("time_id").alias("time_id"), total_orders(), revenue())
        .join(account_buyers, "customer_id")
        .groupBy("buyer_id")
        .agg(
            unix_date(F.max("time_id")).alias("last_day"),
            F.sum("total_orders").alias("total_orders"),
            money_sum_or_zero("revenue").alias("spend"),
        )
    )
    measures = ["last_day", "total_orders", "spend"]
    value_counts = (
        buyer_metrics.select([col(name).cast(MONEY_TOTAL) for name in measures])
        .unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )

    def quintile_cutoff(quintile: int) -> Column:
        return value_at(
            "value", ceil(col(GROUP_SIZE) * quintile / RFM_SCORE_LEVELS) - 1
        )

    measure_stats = (
        with_positions(value_counts, ["measure"], "value", "count")
        .groupBy("measure")
        .agg(
            F.max("value").alias("best"),
            array(*map(quintile_cutoff, range(1, RFM_SCORE_LEVELS))).alias("cuts"),
        )
        .collect()
    )
    cutoffs = {row.measure: row.cuts for row in measure_stats}
    latest_day = next(
        (int(row.best) for row in measure_stats if row.measure == "last_day"), 0
    )

    def quintile_score(measure: str) -> Column:
        exceeded_flags = (
            (col(measure) > lit(cutoff)).cast("int")
            for cutoff in cutoffs.get(measure, [])
        )
        return sum(exceeded_flags, lit(1))

    return buyer_metrics.select(
        "buyer_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "total_orders",
        "spend",
        quintile_score("last_day").alias("recency_score"),
        quintile_score("total_orders").alias("frequency_score"),
        quintile_score("spend").alias("spend_score"),
    )


def resolve_account_identities(raw_customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared person IDs.

    Only accounts with multiple person IDs create edges between persons, so connected components
    runs on that small graph. Each account is then assigned to the group of its minimum person ID.
    """
    valid_customers = raw_customers.filter(all_not_null("customer_id"))
    account_persons = valid_customers.select(
        "customer_id", col("customer_unique_id").alias("person")
    )
    hot_keys = find_hot_keys(
        customer_id=account_persons,
        person=account_persons.filter(all_not_null("person")),
    )
    accounts = materialize(
        account_persons.groupBy("customer_id").agg(F.min("person").alias("person"))
    )
    edges = hot_keys.join(valid_customers, accounts, "customer_id")
    components = connected_components(edges, "person", "customer_unique_id").toDF(
        "person", "root"
    )

    persons = (
        accounts.filter(all_not_null("person"))
        .groupBy("person")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("accounts"))
        .join(components, "person", "full")
        .withColumn("root", coalesce("root", "person"))
    )
    groups = persons.groupBy("root").agg(
        F.min("group_id").alias("group_id"),
        F.sum("accounts").alias("accounts"),
        count("*").alias("person_ids"),
    )
    person_groups = skew_safe_join(
        persons.select("person", "root"), groups, "root"
    ).drop("root")
    unlinked_accounts = accounts.filter(isnull("person")).select(
        "customer_id",
        col("customer_id").alias("group_id"),
        lit(1).alias("accounts"),
        lit(0).alias("person_ids"),
    )
    return (
        hot_keys.join(accounts, person_groups, "person")
        .drop("person")
        .unionByName(unlinked_accounts)
    )
