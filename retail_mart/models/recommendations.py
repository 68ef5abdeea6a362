"""Product recommendations based on co-purchases and category popularity.

Most purchase histories are too sparse for matrix factorization. Instead, a product's score is the
maximum of two simpler signals:

- Co-purchases. Products that appear in a large enough share of an owned product's orders. Shared
  orders are counted exactly, over all order lines.
- Popularity. Each category is a ranking scope (the `shelf` column), weighted by the number of
  products the buyer owns in it, and the whole catalogue is an additional scope. A product scores
  that weight times its share of the scope's buyers.

If a buyer owns n products in a scope, its top ten unowned products are within the top n + 10. The
overall top products are therefore exact, with a candidate count linear in the number of purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    stack,
    when,
)

from retail_mart.analytics.products import frequent_product_pairs
from retail_mart.concurrency import run_concurrently
from retail_mart.functions.numeric import safe_divide, coalesce_zero
from retail_mart.models import training
from retail_mart.models.training import HOLDOUT_START_DATE, EvaluationResult
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join, semi_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.ranking import top_per_key
from retail_mart.operators.running import running_totals
from retail_mart.schemas import TEXT
from retail_mart.sources.table import Table

RECOMMENDATIONS_PER_BUYER = 10

# The next three hyperparameters were tuned on hit rate over the last four training months.
# Weight of the catalogue-wide scope (null `shelf`), as an equivalent number of owned products.
CATALOGUE_WEIGHT = 8.0

# A co-purchase must appear in at least two of a product's orders, and in at least this share of
# them. Each product's order count is increased by SMOOTHING_ORDERS to damp chance co-occurrences.
MIN_COPURCHASE_SHARE = 0.05
SMOOTHING_ORDERS = 1

# Rankings are split into buckets of this many ranks to spread a reseller across many tasks.
_RANK_BUCKET_SIZE = 64

# Input rows fan out into many candidates, so partitions are sized by candidate count, not bytes.
_CANDIDATES_PER_TASK = 500_000

_PURCHASE_KEY = ["buyer_id", "product_id"]


def recommend_products(
    sales: DataFrame,
    table: Table,
    folder: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> EvaluationResult:
    """Overwrite `table` with recommendations trained on sales before `holdout_start`.

    Reports the hit rate (the share of returning buyers who bought a recommended product in the
    holdout period) alongside a bestseller baseline.
    """
    is_train = training.is_before("purchased_at", holdout_start).alias("is_past")
    order_lines = materialize(
        sales.select("order_id", *_PURCHASE_KEY, "category_en", is_train)
    )
    train_df = order_lines.filter("is_past")
    owned = materialize(train_df.select(*_PURCHASE_KEY, "category_en").distinct())
    rankings = materialize(_rank_by_popularity(owned))

    copurchases = skew_safe_join(
        owned, _score_copurchases(train_df), "product_id"
    ).select("buyer_id", col("companion").alias("product_id"), "score")
    extra_candidates = copurchases.unionByName(_as_owned_candidates(owned))
    table.replace(
        _build_recommendations(
            _explode_ranking_scopes(owned), rankings, extra_candidates
        )
    )

    test_df = order_lines.filter(~col("is_past")).select(_PURCHASE_KEY).distinct()
    return training.report_metrics(
        table.read(),
        folder,
        **_compute_hit_rates(table.read(), rankings, owned, test_df),
    )


def _score_copurchases(order_lines: DataFrame) -> DataFrame:
    """Score each product's co-purchases by the smoothed share of its orders that contain them."""
    directed_pairs = stack(
        lit(2),
        "product_a",
        "product_b",
        "orders_a",
        "product_b",
        "product_a",
        "orders_b",
    )
    return (
        frequent_product_pairs(order_lines)
        .select(
            "shared_orders", directed_pairs.alias("product_id", "companion", "orders")
        )
        .withColumn(
            "score", safe_divide("shared_orders", col("orders") + SMOOTHING_ORDERS)
        )
        .filter(col("score") >= MIN_COPURCHASE_SHARE)
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("category_en", lit(None).cast(TEXT))))


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Rank products by buyer count per scope (`place`), with category and catalogue shares."""
    popularity = owned.groupBy("product_id", "category_en").agg(
        count("*").alias("buyers")
    )
    ranked = running_totals(
        _explode_ranking_scopes(popularity),
        ["shelf"],
        [desc("buyers"), "product_id"],
        running={"place": lit(1)},
        overall={"shelf_buyers": "buyers"},
    )
    return ranked.select(
        "shelf",
        "place",
        "product_id",
        when(isnotnull("shelf"), safe_divide("buyers", "shelf_buyers")).alias(
            "category_share"
        ),
        safe_divide("buyers", owned.agg(count("*")).scalar()).alias("catalogue_share"),
    )


def _as_owned_candidates(owned: DataFrame) -> DataFrame:
    """Convert purchases to candidate rows with a null `score`, which marks them as owned."""
    return owned.select(*_PURCHASE_KEY, lit(None).cast("double").alias("score"))


def _build_recommendations(
    scoped_purchases: DataFrame, rankings: DataFrame, extra_candidates: DataFrame
) -> DataFrame:
    """Select each buyer's top products from their scopes' rankings and `extra_candidates`.

    Most buyers need only the first rank bucket of each scope and are processed in a single task.
    Resellers need deeper ranks and may have too many candidates for one task.
    """
    buyer_scopes = materialize(
        scoped_purchases.groupBy("buyer_id", "shelf").agg(count("*").alias("owns"))
    )
    top_ranked = broadcast_if_small(rankings.filter(col("place") <= _RANK_BUCKET_SIZE))
    multi_bucket_scopes = buyer_scopes.filter(
        col("owns") + RECOMMENDATIONS_PER_BUYER > _RANK_BUCKET_SIZE
    )
    resellers = broadcast_if_small(multi_bucket_scopes.select("buyer_id").distinct())

    def join_resellers(df: DataFrame, how: str) -> DataFrame:
        return skew_safe_join(df, resellers, "buyer_id", how, nulls_match=True)

    regular_candidates = _get_head_candidates(
        join_resellers(buyer_scopes, "anti"),
        top_ranked,
        join_resellers(extra_candidates, "anti"),
    )
    reseller_candidates = _get_extended_candidates(
        join_resellers(buyer_scopes, "semi"), top_ranked, rankings
    )
    reseller_candidates = reseller_candidates.unionByName(
        join_resellers(extra_candidates, "semi")
    )
    return _select_top_unowned(regular_candidates).unionByName(
        _select_top_unowned(reseller_candidates)
    )


def _get_head_candidates(
    buyer_scopes: DataFrame, top_ranked: DataFrame, extra_candidates: DataFrame
) -> DataFrame:
    """Return the top products in each buyer's scopes plus `extra_candidates`, partitioned by buyer.

    Rows are shuffled before each buyer-scope pair is exploded into candidates, and never after.
    """
    max_rank = col("owns") + RECOMMENDATIONS_PER_BUYER
    (num_candidates,) = buyer_scopes.agg(coalesce_zero(F.sum(max_rank))).first()
    parallelism = buyer_scopes.sparkSession.sparkContext.defaultParallelism
    buyer_ranks = (
        buyer_scopes.unionByName(extra_candidates, allowMissingColumns=True)
        .repartition(
            max(parallelism, num_candidates // _CANDIDATES_PER_TASK), "buyer_id"
        )
        .withColumn("place", explode_outer(sequence(lit(1), max_rank)))
    )
    lookup_df = top_ranked.withColumnRenamed("product_id", "shelved_id")
    candidates = skew_safe_join(
        buyer_ranks, lookup_df, ["shelf", "place"], "left", nulls_match=True
    )
    return candidates.filter(isnull("place") | isnotnull("catalogue_share")).select(
        "buyer_id",
        coalesce("product_id", "shelved_id").alias("product_id"),
        coalesce("score", _popularity_score()).alias("score"),
    )


def _get_extended_candidates(
    buyer_scopes: DataFrame, top_ranked: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return scored candidates from each buyer's scopes, across as many rank buckets as needed.

    The first bucket is small enough to broadcast. Only the remaining buckets are shuffled.
    """
    max_rank = col("owns") + RECOMMENDATIONS_PER_BUYER

    def join_rank_bucket(
        start_rank: Column, buyers: DataFrame, lookup_df: DataFrame
    ) -> DataFrame:
        ranks = sequence(
            start_rank, least(start_rank + (_RANK_BUCKET_SIZE - 1), max_rank)
        )
        buyer_ranks = buyers.withColumn("place", explode(ranks))
        return skew_safe_join(
            buyer_ranks, lookup_df, ["shelf", "place"], nulls_match=True
        )

    start_ranks = explode(
        sequence(lit(_RANK_BUCKET_SIZE + 1), max_rank, lit(_RANK_BUCKET_SIZE))
    )
    buckets = buyer_scopes.filter(max_rank > _RANK_BUCKET_SIZE).withColumn(
        "start", start_ranks
    )
    tail_candidates = join_rank_bucket(
        col("start"), buckets.repartition("buyer_id", "start"), rankings
    )
    candidates = join_rank_bucket(lit(1), buyer_scopes, top_ranked).unionByName(
        tail_candidates.drop("start")
    )
    return candidates.select(*_PURCHASE_KEY, _popularity_score().alias("score"))


def _popularity_score() -> Column:
    return col("owns") * coalesce_zero("category_share") + CATALOGUE_WEIGHT * col(
        "catalogue_share"
    )


def _select_top_unowned(candidates: DataFrame) -> DataFrame:
    unowned = (
        candidates.groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    sort_order = [desc("score"), "product_id"]
    top_products = top_per_key(
        unowned, ["buyer_id"], sort_order, RECOMMENDATIONS_PER_BUYER, "product_rank"
    )
    return top_products.select("buyer_id", "product_rank", "product_id", "score")


def _compute_hit_rates(
    recommendations: DataFrame,
    rankings: DataFrame,
    owned: DataFrame,
    test_df: DataFrame,
) -> dict[str, float | None]:
    test_df = materialize(semi_join(test_df, owned, "buyer_id"))
    returning_buyers = broadcast_if_small(test_df.select("buyer_id").distinct())
    recommendations = skew_safe_join(
        recommendations, returning_buyers, "buyer_id", "semi"
    )
    owned = materialize(
        skew_safe_join(
            owned.select(_PURCHASE_KEY), returning_buyers, "buyer_id", "semi"
        )
    )
    catalogue_purchases = owned.withColumn("shelf", lit(None).cast(TEXT))
    bestsellers = _build_recommendations(
        catalogue_purchases, rankings, _as_owned_candidates(owned)
    )

    def compute_hit_rate(predictions: DataFrame) -> float | None:
        joined = test_df.join(predictions, _PURCHASE_KEY, "left")
        buyer_hits = joined.groupBy("buyer_id").agg(
            (count("score") > 0).cast("int").alias("hit")
        )
        return buyer_hits.agg(avg("hit")).first()[0]

    hit_rate, baseline = run_concurrently(
        test_df.sparkSession, compute_hit_rate, [recommendations, bestsellers]
    )
    return {"hit_rate": hit_rate, "baseline_hit_rate": baseline}
