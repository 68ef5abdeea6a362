"""Join helpers that let adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, struct, to_json

from retail_mart.functions.columns import all_not_null
from retail_mart.operators.lineage import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join like `rows.join(lookup_df, on, how)`, where `rows` may be skewed on the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain join next to an aggregation on the same key
    meets neither condition, so the hot key stays in one task. A null-safe comparison partitions on
    an expression of the key, which no adjacent operator shares, and so meets both.

    No join hint is applied: Spark broadcasts `lookup_df` only if it finds it small enough. This
    needs no extra scan of the data; when a scan is cheap, `skew.find_hot_keys` balances better.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*keys))
        if how in ("inner", "semi"):
            rows = rows.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join key exists in `lookup_df`, which may contain duplicate keys."""
    return skew_safe_join(rows, lookup_df.select(*keys).distinct(), keys, "semi")


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the measured size is at most `limit` bytes.

    This avoids shuffling the other side of a join when the planner overestimates this side's size.
    """
    rows = materialize(rows)
    return broadcast(rows) if is_small(rows, limit) else rows


def is_small(rows: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the rows, serialized as JSON, fit in `limit` bytes. Triggers a Spark job."""
    (size_bytes,) = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= limit
