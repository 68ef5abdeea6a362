"""Storage layout for upserted rows, which keeps the cost of a batch proportional to its size.

Each upsert writes one folder. Compaction is size-tiered: only folders of similar size are merged,
so a row is rewritten a logarithmic number of times. Large folders are hash-bucketed by the first
key column, so key lookups scan only the matching buckets.
"""

from collections import defaultdict
from collections.abc import Mapping
from math import log

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

FOLD_AT_ONCE = 4

# Readers derive a stored folder's bucket count from these, so compact tables before changing them.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384

# Up to this many buckets, each task writes one file per bucket. Above it, shuffle for fewer files.
MAX_FILES_PER_TASK = 32


def select_folders_to_compact(row_counts: Mapping[str, int]) -> list[str]:
    """Return the older half of the first full size tier, or an empty list if no tier is full."""
    tiers = defaultdict(list)
    for folder, row_count in row_counts.items():
        tier = tiers[int(log(max(row_count, 1), FOLD_AT_ONCE))]
        tier.append(folder)
        if len(tier) == 2 * FOLD_AT_ONCE:
            return tier[:FOLD_AT_ONCE]
    return []


def bucket_count(rows: int) -> int:
    """Return the number of buckets for a row count.

    Always a power of two, so a key's bucket can be derived from its hash modulo `MAX_BUCKETS`.
    """
    return min(1 << (rows // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)


def hash_bucket(key: str, buckets: int = MAX_BUCKETS) -> Column:
    return pmod(xxhash64(key), lit(buckets))
