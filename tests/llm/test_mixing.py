import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from retail_mart.llm import queries
from retail_mart.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    replicate_rows,
    apportion_sainte_lague,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    table,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, read_table

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the total size by weight, redistributing any excess over 2x source size."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mix_matches_targets(rows: list[tuple], mixed: list) -> None:
    assert_same_rows([(row.doc_id, row.source, row.size) for row in mixed], rows)
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
    for row in mixed:
        size = row.size or 0
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            0 <= row.taken <= 2 * size
            and abs(row.copies * size - row.taken) <= size / 2
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 16 for source, target in targets.items()
    )


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(8), [], []
    for district in range(150):
        votes = rng.choices([0, 1, 1, 3, 5, 15, 400, 9999], k=rng.randint(1, 12)) + [2]
        total_seats, seats = rng.choice([0, 1, 2, 7, 30, 200]), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda n: Fraction(votes[n], 2 * seats[n] + 1),
                )
            ] += 1
        rows += [
            (district, party, n_votes, total_seats)
            for party, n_votes in enumerate(votes)
        ]
        expected += [(district, party, n_seats) for party, n_seats in enumerate(seats)]
    parties = table(spark, rows, "district int, party int, votes long, house long")
    result = apportion_sainte_lague(
        parties, ["district"], "party", col("votes"), col("house")
    )
    assert_same_rows(result.select("district", "party", "seats"), expected)


def test_query_meets_source_targets(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    rows = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"]))) for doc in docs
    ]
    mixed = queries.source_mix(spark, sample_dir)
    assert_mix_matches_targets(rows, mixed.collect())
    assert_no_python_udfs(mixed)


def test_mix_is_deterministic_with_edge_cases_and_skew(spark, as_if_large):
    rng = random.Random(9)
    sources = ["hot"] * 12 + ["Z", "a", "é", "😀", "￮", "", None]
    rows = [(n, rng.choice(sources), rng.choice([0, 1, 30, 200])) for n in range(2000)]
    rows += [
        rows[0],
        (None, "a", 9),
        (1, "a", None),
        (2, "wordless", 0),
        (3, "one", 40_000),
    ]
    docs = with_extra_columns(table(spark, rows, SIZED_DOCS_SCHEMA), "row shard taken")

    mixed = queries.mix_corpus(docs).collect()
    assert_mix_matches_targets(rows, mixed)
    assert {(row.row, row.shard) for row in mixed} == {("extra", "extra")}
    assert_same_rows(queries.mix_corpus(docs.repartition(7)), mixed)


def test_sample_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs = table(spark, [(n, "ab"[n % 2], 16) for n in range(200)], SIZED_DOCS_SCHEMA)
    weights = table(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix1, mix2 = (
        replicate_rows(mix_sources(docs, weights, 0.75, seed=n)).collect()
        for n in (1, 2)
    )
    assert (
        Counter(row.source for row in mix1)
        == Counter(row.source for row in mix2)
        == {"a": 150}
    )
    assert Counter(row.doc_id for row in mix1) != Counter(row.doc_id for row in mix2)


def test_word_count_splits_on_ascii_whitespace(spark):
    counts = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(word_count())
    assert [count for (count,) in counts.collect()] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SIZED_DOCS_SCHEMA)
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).collect() == []
    )
