import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from retail_mart import schemas
from retail_mart.operators.batches import split_by_arrival_time
from retail_mart.operators.components import connected_components
from retail_mart.operators.frames import create_local_df
from retail_mart.operators.joins import skew_safe_join, semi_join
from retail_mart.operators.nearest import nearest_sites
from retail_mart.operators.quantiles import quantile, twice_median, with_positions
from retail_mart.operators.ranking import min_row_per_key, min_full_row_per_key
from retail_mart.operators.running import SLICE_ID, running_totals, with_range_slices
from retail_mart.operators.series import fill_gaps
from retail_mart.operators.skew import find_hot_keys
from retail_mart.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, parse_ts


def rows_of(spark, rows, **column_types):
    return create_local_df(spark, rows, schemas.columns(**column_types))


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", None, None, "a", "b"]
    return [
        (rng.choice([*keys, f"k{n}"]), n, rng.randrange(-9, 30)) for n in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_matches_standard_join(spark, how):
    df = rows_of(
        spark, [("a", 1), ("a", 2), ("", 3), (None, 4), ("z", 5)], key=TEXT, x=BIGINT
    )
    lookup_df = rows_of(
        spark, [("a", 7), ("a", 8), (None, 9), ("b", 0)], key=TEXT, y=BIGINT
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, how):
    df = rows_of(
        spark, generate_skewed_rows(400), key=TEXT, position=BIGINT, value=BIGINT
    )
    lookup_df = rows_of(
        spark, [("hot", 7), ("hot", 8), (None, 9), ("b", 0)], key=TEXT, y=BIGINT
    )
    hot_keys = find_hot_keys(key=df, position=df)
    assert "key" in hot_keys and "position" not in hot_keys
    assert_same_rows(
        hot_keys.join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_value", [0, None])
def test_salting_distributes_duplicate_rows_without_aqe(spark, configure, hot_value):
    configure(LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"})
    configure({"spark.sql.adaptive.enabled": "false"})
    key = when(col("id") % 3 == 0, lit(hot_value)).otherwise(col("id"))
    df = spark.range(0, 60_000, 1, 32).select(key.alias("id"))

    joined_df = find_hot_keys(id=df).join(df, spark.range(60_000), "id", "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    df = rows_of(spark, [("",), (None,)], key=TEXT)
    lookup_df = rows_of(spark, [(None, 9)], key=TEXT, y=BIGINT)
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", nulls_match=True), [(None, 9)]
    )


def test_semi_join_keeps_each_matching_row_once(spark):
    keys_df = spark.range(3, 6, 2)
    assert_same_rows(
        semi_join(spark.range(9), keys_df.union(keys_df), "id"), [(3,), (5,)]
    )
    assert semi_join(spark.range(9), spark.range(0), "id").isEmpty()


def test_min_row_per_key_keeps_one_full_row_with_nulls_last(spark):
    duplicates = [("k", None, "a"), ("k", "é", "b"), ("k", "z", None), ("k", "z", "y")]
    df = rows_of(spark, [*duplicates, (None, None, None)], key=TEXT, x=TEXT, y=TEXT)
    expected = [("k", "z", "y"), (None, None, None)]
    assert_same_rows(min_row_per_key(df, ["key"], ["x", "y"]), expected)
    assert_same_rows(min_full_row_per_key(df, ["key"]), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_slices(spark, as_if_large, keys):
    rows = generate_skewed_rows(600)
    group_totals = Counter()
    running_sums = Counter()
    expected = []
    for key, _, value in rows:
        group_totals[key if keys else ""] += value
    for key, position, value in reversed(rows):
        group = key if keys else ""
        running_sums[group] += value
        expected.append(
            (key, position, value, running_sums[group], group_totals[group])
        )

    df = rows_of(spark, rows, key=TEXT, position=BIGINT, value=BIGINT)
    totals_df = running_totals(
        df, keys, [desc("position")], {"sum": "value"}, {"all": "value"}
    )
    assert_same_rows(totals_df, expected)


def test_hot_key_is_distributed_across_slices(spark, as_if_large):
    df = spark.range(5000).withColumn("key", lit("hot"))
    slice_sizes_df = with_range_slices(df, ["key"], ["id"]).groupBy(SLICE_ID).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 5000 / 3


def test_quantiles_are_exact(spark, as_if_large):
    rows = generate_skewed_rows(500)
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value)
    expected = [
        (key, int(2 * np.median(values)), *map(float, np.quantile(values, [0, 0.9, 1])))
        for key, values in groups.items()
    ]

    df = rows_of(spark, rows, key=TEXT, n=BIGINT, value=BIGINT)
    counts_df = df.groupBy("key", "value").count()
    agg_exprs = [
        twice_median("value"),
        *(quantile("value", q) for q in ("0", "0.9", "1")),
    ]
    ranked_df = with_positions(counts_df, ["key"], "value", "count")
    assert_same_rows(ranked_df.groupBy("key").agg(*agg_exprs), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(2050, spoke) for spoke in range(2000, 2100)]
    edges += [(1, 2), (2, 3), (3, 1), (1, 2), (7, 7), (8, None)]
    expected = [(node, 1000) for node in range(1001, 1300)]
    expected += [(node, 2000) for node in range(2001, 2100)] + [(2, 1), (3, 1)]

    edges_df = rows_of(spark, edges, a=BIGINT, b=BIGINT)
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_nearest_sites_matches_brute_force_search(spark):
    rng = random.Random(5)

    def generate_points(count: int) -> list[tuple[float, float]]:
        clusters = [
            (-23.5, -46.6, 0.3),
            (-23.5, -46.6, 0.01),
            (-8, -40, 6),
            (60, 179.9, 0.05),
        ]
        sampled = rng.choices(clusters, k=count)
        return [
            (lat + rng.uniform(-r, r), lng + rng.uniform(-r, r))
            for lat, lng, r in sampled
        ]

    def haversine_km(a, b) -> float:
        (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
        lng_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
        )

    sites = generate_points(400)
    sites += sites[:40]
    points = generate_points(150) + sites[:10] + [(60.0, -179.95), (-80.0, 100.0)]
    expected = []
    for point_id, point in enumerate(points):
        distances = [
            (haversine_km(point, site), site_id) for site_id, site in enumerate(sites)
        ]
        distance, site_id = min(distances)
        expected.append(
            (point_id, site_id, distance, sum(d <= 50 for d, _ in distances))
        )

    def make_coords_df(id_column, coords):
        rows = [(i, *coord) for i, coord in enumerate(coords)]
        return rows_of(spark, rows, **{id_column: BIGINT}, lat=DOUBLE, lng=DOUBLE)

    assert_same_rows(
        nearest_sites(
            make_coords_df("point", points), make_coords_df("site", sites), 50
        ),
        expected,
    )


def test_fill_gaps_adds_missing_months(spark):
    months = [(date(2017, 10, 1), 5, "x"), (date(2018, 1, 1), 7, "y")]
    filled_df = fill_gaps(
        rows_of(spark, months, month=DATE, n=BIGINT, label=TEXT), "month", "month"
    )
    assert_same_rows(
        filled_df, [*months, (date(2017, 11, 1), 0, None), (date(2017, 12, 1), 0, None)]
    )


def test_split_by_arrival_time_returns_each_row_once_in_order(spark):
    times = [(parse_ts(f"2022-10-{day:02}"),) for day in range(1, 31)] + [(None,)]
    batches = [
        batch_df.collect()
        for batch_df in split_by_arrival_time(
            rows_of(spark, times, t=TIMESTAMP), "t", 3
        )
    ]
    assert [len(batch) for batch in batches] == [10, 10, 11]
    assert [tuple(row) for batch in batches for row in batch] == times
