"""Product sales rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from retail_mart.analytics.revenue import revenue
from retail_mart.functions.columns import all_not_null
from retail_mart.functions.numeric import safe_divide, coalesce_zero
from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize
from retail_mart.operators.ranking import top_per_key
from retail_mart.operators.skew import find_hot_keys

PRODUCTS_PER_TILE = 256


def category_leaders(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each category's top products by units sold, with their share of category units."""
    product_sales = materialize(
        fact.groupBy(col("category_en").alias("category"), "product_id").agg(
            count("*").alias("units"),
            revenue(),
            count_distinct("seller_id").alias("sellers"),
        )
    )
    sort_order = [desc("units"), desc("revenue"), "product_id"]
    top_products = top_per_key(
        product_sales, ["category"], sort_order, top_n, "product_rank"
    )
    category_totals = product_sales.groupBy("category").agg(
        F.sum("units").alias("category_units")
    )
    return top_products.join(category_totals, "category").select(
        "category",
        "product_id",
        "product_rank",
        "units",
        "revenue",
        "sellers",
        safe_divide("units", "category_units").alias("unit_share"),
    )


def frequent_product_pairs(
    raw_items: DataFrame, tile_products: int = PRODUCTS_PER_TILE
) -> DataFrame:
    """Find all product pairs that co-occur in at least two baskets, with confidence and lift.

    This is a set-overlap join with a prefix filter (Chaudhuri et al., ICDE 2006). With baskets
    ranked by size, two products that share two baskets must share one that is not the largest for
    either. Candidate generation therefore excludes each product's largest basket, so the baskets
    that would produce the most pairs produce few or none. A pair can share only the smaller of its
    two excluded baskets, which is checked with a single lookup. The counts are exact.
    """
    basket_items = materialize(
        raw_items.filter(all_not_null("order_id", "product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    baskets = basket_items.groupBy("order_id").agg(count("*").alias("size"))
    hot_keys = find_hot_keys(order_id=basket_items, product_id=basket_items)
    items_with_size = hot_keys.join(basket_items, baskets, "order_id")
    product_stats = items_with_size.groupBy("product_id").agg(
        count("*").alias("orders"), F.max(struct("size", "order_id")).alias("largest")
    )
    prefix_items = (
        hot_keys.join(
            items_with_size, product_stats.filter(col("orders") > 1), "product_id"
        )
        .filter(col("order_id") != col("largest.order_id"))
        .select(
            "order_id",
            "size",
            struct("largest", "product_id", "orders").alias("product"),
        )
    )

    pair_counts = (
        _generate_candidate_pairs(materialize(prefix_items), tile_products)
        .groupBy("a", "b")
        .count()
    )
    # The structs compare by their largest basket first.
    probes = pair_counts.withColumns(
        {
            "order_id": least("a", "b")["largest"]["order_id"],
            "product_id": greatest("a", "b")["product_id"],
        }
    )
    probe_results = skew_safe_join(
        probes,
        basket_items.withColumn("hit", lit(1)),
        ["order_id", "product_id"],
        "left",
    )
    confidence = safe_divide("shared_orders", "orders_a")
    return (
        probe_results.select(
            col("a.product_id").alias("product_a"),
            col("b.product_id").alias("product_b"),
            (col("count") + coalesce_zero("hit")).alias("shared_orders"),
            col("a.orders").alias("orders_a"),
            col("b.orders").alias("orders_b"),
        )
        .filter(col("shared_orders") > 1)
        .withColumn("confidence", confidence)
        .withColumn(
            "lift",
            confidence * safe_divide(baskets.agg(count("*")).scalar(), "orders_b"),
        )
    )


def _generate_candidate_pairs(prefix_items: DataFrame, tile_products: int) -> DataFrame:
    """Generate candidate pairs (`a`, `b`), tiling large baskets to spread the join across tasks."""
    num_tiles = ceil(col("size") / tile_products)
    tile_id = pmod(xxhash64("product.product_id"), num_tiles)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    left = prefix_items.select(
        "order_id",
        col("product").alias("a"),
        tile_id.alias("row"),
        all_tile_ids.alias("column"),
    )
    right = prefix_items.select(
        "order_id",
        col("product").alias("b"),
        all_tile_ids.alias("row"),
        tile_id.alias("column"),
    )
    is_canonical_pair = col("a.product_id") < col("b.product_id")
    return left.join(right.hint("merge"), ["order_id", "row", "column"]).filter(
        is_canonical_pair
    )
