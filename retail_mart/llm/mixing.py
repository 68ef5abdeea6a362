"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

A source whose target exceeds its size is first upsampled in full passes. The remaining token budget
is split into blocks, which are allocated by highest quotient to sources and then to their shards.
Each shard concatenates its documents in a seeded order and selects its quota of consecutive blocks
from a seeded offset, wrapping around at the end, so it splits at most two documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from retail_mart.functions.numeric import coalesce_zero
from retail_mart.llm.documents import (
    BROADCAST_BYTES,
    WHITESPACE,
    nest_rows,
    text_or_empty,
    unnest_rows,
)
from retail_mart.operators.joins import broadcast_if_small, skew_safe_join

# Split large sources into many shards while keeping the shard table small at any corpus size.
MIN_DOCS_PER_SHARD = 256
MAX_SHARDS = 65_536


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text_column), lit(f"[^{WHITESPACE}]+")).cast(
        "long"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code-point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_passes: float = 2.0,
    block_tokens: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row of `doc_id`, `source` and `size` (tokens).

    A budget of `total_share` times the corpus size is split across sources by `weight`. Each source
    is capped at `max_passes` times its size, and the excess is redistributed to the others. Adds
    the source's `source_size` and `target`, the tokens `taken` from the row including repeats, and
    `copies`, the same amount rounded to whole documents.

    All rows are preserved and counted, including duplicates and null ids, and empty input gives
    empty output. A null source is treated as its own source. Null sizes and missing weights default
    to 0. Ties go to the first source and shard. The mix is deterministic given the rows and seed.
    """
    size = coalesce_zero("size").cast("long")
    row_hash = xxhash64(lit(seed), "doc_id", size)
    rows = _with_shards(
        nest_rows(docs, "source", size.alias("size"), row_hash.alias("draw"))
    )

    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    sources = _source_quotas(
        _allocate_token_targets(sources, weights, total_share, max_passes), block_tokens
    )
    shards = skew_safe_join(shards, sources, "source", nulls_match=True)
    quotas = apportion_sainte_lague(
        shards, ["source"], "shard", col("shard_size"), col("blocks")
    )

    quotas = broadcast_if_small(quotas, BROADCAST_BYTES)
    rows = skew_safe_join(rows, quotas, ["source", "shard"], nulls_match=True)
    rows = rows.withColumn("selected", _selected_tokens(block_tokens, seed))
    return unnest_rows(
        rows,
        source_size=col("source_size"),
        target=col("target"),
        taken=col("passes") * col("size") + col("selected"),
        copies=col("passes") + (2 * col("selected") > col("size")).cast("long"),
    )


def replicate_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unnest_rows(nest_rows(mixed, repeats))


def apportion_sainte_lague(
    parties: DataFrame,
    group_keys: Sequence[str],
    party_key: str,
    votes: Column,
    total_seats: Column,
) -> DataFrame:
    """Add `seats`, allocating each group's `total_seats` by highest quotient votes / 1, 3, 5, ...

    With n parties, the final divisor lies between those for `total_seats` - n/2 and
    `total_seats` + n/2. Seats below that range are guaranteed, so only about 2n quotients are
    ranked, regardless of `total_seats`.
    """
    group_window = Window.partitionBy(*group_keys)
    share = coalesce_zero(try_divide(votes, F.sum(votes).over(group_window)))
    margin = count("*").over(group_window) / 2
    min_seats = greatest(floor(share * (total_seats - margin)), lit(0))
    max_seat_index = greatest(ceil(share * (total_seats + margin)) - 1, min_seats)
    candidates = nest_rows(
        parties,
        *group_keys,
        party_key,
        votes.alias("votes"),
        total_seats.alias("house"),
        min_seats.alias("sure"),
        max_seat_index.alias("last_claim"),
    )
    candidates = candidates.withColumn(
        "open", col("house") - F.sum("sure").over(group_window)
    )
    candidates = candidates.withColumn("held", explode(sequence("sure", "last_claim")))

    quotient = col("votes") / (2 * col("held") + 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), asc_nulls_last(party_key), "held")
    )
    extra_seats = count_if(col("place") <= col("open")).over(
        Window.partitionBy(*group_keys, party_key)
    )
    allocated = candidates.withColumn("place", rank).withColumn(
        "seats", col("sure") + extra_seats
    )
    return unnest_rows(allocated.filter(col("held") == col("sure")), seats=col("seats"))


def _with_shards(rows: DataFrame) -> DataFrame:
    total_docs = F.sum("count").over(Window.partitionBy())
    docs_per_shard = greatest(total_docs / MAX_SHARDS, lit(MIN_DOCS_PER_SHARD))
    counts = rows.groupBy("source").count()
    counts = counts.select(
        "source", ceil(col("count") / docs_per_shard).alias("shards")
    )
    rows = skew_safe_join(
        rows, broadcast_if_small(counts, BROADCAST_BYTES), "source", nulls_match=True
    )
    return rows.withColumn("shard", pmod("draw", "shards"))


def _allocate_token_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_passes: float
) -> DataFrame:
    """Allocate token targets by water-filling, in the order in which sources reach their caps.

    Each source gives a candidate level (tokens per unit of weight), assuming that exactly the
    preceding sources are capped. Wrong assumptions underestimate it, so the maximum is correct.
    """
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = skew_safe_join(sources, weights, "source", "left", nulls_match=True)
    weight = coalesce_zero("weight")
    cap = col("source_size") * float(max_passes)
    global_window = Window.partitionBy()
    asc_window = global_window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    budget = F.sum("source_size").over(global_window) * float(total_share)
    allocated = coalesce_zero(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = global_window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    level = try_divide(budget - allocated, F.sum(weight).over(desc_window))
    target = least(cap, weight * coalesce_zero(F.max("level").over(global_window)))
    sources = sources.withColumn("level", level)
    return sources.select("source", "source_size", target.alias("target"))


def _source_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's number of full `passes` and its quota of additional `blocks`."""
    targets = targets.withColumn(
        "passes", coalesce_zero(floor(try_divide("target", "source_size")))
    )
    remainder = col("target") - col("passes") * col("source_size")
    n_blocks = F.round(F.sum(remainder).over(Window.partitionBy()) / block_tokens).cast(
        "long"
    )
    return apportion_sainte_lague(
        targets, [], "source", remainder, n_blocks
    ).withColumnRenamed("seats", "blocks")


def _selected_tokens(block_tokens: int, seed: int) -> Column:
    """Count the row's tokens that fall within its shard's selected blocks."""
    size = col("size")
    modulus = greatest("shard_size", lit(1))
    shard_window = Window.partitionBy("source", "shard").orderBy("draw")
    offset = (
        F.sum(size).over(shard_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    first_block = pmod(
        xxhash64(lit(seed), "source", "shard"), ceil(modulus / block_tokens)
    )
    start = pmod(offset - first_block * block_tokens, modulus)
    quota = least(col("seats") * block_tokens, "shard_size")
    overlap_before_wrap = least(greatest(quota - start, lit(0)), size)
    overlap_after_wrap = least(greatest(start + size - modulus, lit(0)), quota)
    return overlap_before_wrap + overlap_after_wrap
