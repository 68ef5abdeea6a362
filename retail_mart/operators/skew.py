"""Hot key detection and selective salting for skewed joins.

Adaptive query execution detects skew only by size in bytes, and rows with the same key compress
very well. Counting rows in the stored tables is a cheap alternative. Joins without hot keys stay
unsalted, so they can share shuffles with adjacent operators.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from retail_mart.operators.frames import union_all
from retail_mart.session import get_shuffle_partitions

# Keys are counted per hash bucket to keep the shuffle small and bound the collected result.
BUCKETS_PER_TASK = 32
MAX_BUCKETS = 65_536

# A key at or below this row count cannot overload a task, however skewed the distribution is.
HOT_KEY_ROWS_CONF = "spark.retail_mart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. `parts` maps each skewed column to its per-value salt count expression."""

    parts: Mapping[str, Column] = field(default_factory=dict)

    def __contains__(self, key: str) -> bool:
        return key in self.parts

    def is_hot(self, key: str) -> Column | None:
        """Return a predicate matching the hot values of column `key`, or None if it has none."""
        return self.parts[key] > 1 if key in self else None

    def join(
        self, left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join on `key`, salting hot keys on the left and replicating their matches on the right.

        Supports inner, left, semi and anti joins.
        """
        if key not in self:
            return left_df.join(right_df, key, how)
        # Salt by partition ID: unlike a row hash it spreads exact duplicates, and unlike a random
        # salt it is stable across task retries.
        salted_df = left_df.withColumn(_SALT, spark_partition_id() % self.parts[key])
        replicated_df = right_df.withColumn(
            _SALT, explode(sequence(lit(0), self.parts[key] - 1))
        )
        return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)


def find_hot_keys(**dfs_by_key: DataFrame) -> HotKeys:
    """Find key values, including null, with enough rows to overload a task.

    Each keyword argument maps a key column to the DataFrame to scan.
    """
    spark = next(iter(dfs_by_key.values())).sparkSession
    num_tasks, min_threshold = get_task_limits(spark)
    num_buckets = min(num_tasks * BUCKETS_PER_TASK, MAX_BUCKETS)
    bucket_exprs = {key: f"pmod(xxhash64({key}), {num_buckets})" for key in dfs_by_key}
    hashed_df = union_all(
        df.selectExpr(f"'{key}' AS key", f"{bucket_exprs[key]} AS bucket")
        for key, df in dfs_by_key.items()
    )
    counts_by_key = defaultdict(Counter)
    for key, bucket, row_count in hashed_df.groupBy("key", "bucket").count().collect():
        counts_by_key[key][bucket] = row_count

    salt_counts = {}
    for key, bucket_counts in counts_by_key.items():
        threshold = max(
            bucket_counts.total() * (1 / num_tasks + 1 / num_buckets), min_threshold, 1
        )
        when_clauses = [
            f"WHEN {bucket_exprs[key]} IN ({', '.join(map(str, hot_buckets))}) THEN {salt_count}"
            for salt_count, hot_buckets in _find_hot_buckets(
                bucket_counts, threshold
            ).items()
        ]
        if when_clauses:
            salt_counts[key] = expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")
    return HotKeys(salt_counts)


def get_task_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the shuffle partition count and minimum row threshold used to detect hot keys."""
    return get_shuffle_partitions(spark), int(
        spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )


def _find_hot_buckets(bucket_counts: Counter, threshold: float) -> dict[int, list[int]]:
    """Return the buckets with more than `threshold` rows, grouped by salt count.

    The salt count is the smallest power of two that brings rows per salt below half the threshold.
    """
    buckets_by_salt_count = defaultdict(list)
    for bucket, row_count in sorted(bucket_counts.items()):
        if row_count > threshold:
            buckets_by_salt_count[
                1 << int(2 * row_count / threshold).bit_length()
            ].append(bucket)
    return buckets_by_salt_count
