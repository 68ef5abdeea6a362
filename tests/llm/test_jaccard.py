import random

import pytest

from retail_mart.llm import jaccard, queries, shingles
from retail_mart.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    brute_force_components,
    documents,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_jaccard(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def is_similar(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= threshold * len(
            shingle_sets[i] | shingle_sets[j]
        )

    clusters = brute_force_components(ids, is_similar)
    return [
        (doc_id, len(s), *cluster)
        for doc_id, s, cluster in zip(ids, shingle_sets, clusters)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate borderline near-duplicates, sliding windows, shared prefixes and edge cases."""
    rng, texts = random.Random(seed), []

    def mutate(words: list[str], n_edits: int) -> list[str]:
        words = words[: len(words) - rng.randrange(4)]
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = generate_words(rng, 1)[0]
        return words

    for copies, length in [(150, 120), (30, 60), *[(3, 40)] * 20, (6, 8)]:
        original = generate_words(rng, length)
        texts += [mutate(original, rng.randrange(4)) for _ in range(copies)]
    base_words = generate_words(rng, 200)
    shared_prefix = generate_words(rng, 60)
    texts += [base_words[start : start + 50] for start in range(0, 150, 5)]
    texts += [shared_prefix + generate_words(rng, rng.randrange(30)) for _ in range(60)]
    texts = [" ".join(words) for words in texts]
    texts += EDGE_CASE_TEXTS * 2 + [
        "A\tb",
        "a b ",
        "a b c",
        "É",
        "é",
        *("a " * n for n in (4, 5, 6)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (7, texts[12]), (7, "a b")]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_corpus_sql(result, sample_dir, "near_duplicate_classes")


@pytest.mark.parametrize(
    "threshold, width, block_rows, most_common", [(0.75, 5, 1024, 0), (0.5, 2, 16, 100)]
)
def test_clusters_match_brute_force(
    spark, monkeypatch, threshold, width, block_rows, most_common
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(shingles, "_MOST_COMMON", most_common)
    rows = generate_near_duplicates(width)
    docs = documents(spark, [*rows, (None, "a b")], "key size column n_links")
    clusters = cluster_by_jaccard(docs, threshold, width)
    assert_same_rows(clusters, brute_force_jaccard(rows, threshold, width))


def test_skipping_connected_blocks_preserves_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "CROWDED_BLOCKS", 3)
    rows = generate_near_duplicates(1)
    clusters = cluster_by_jaccard(documents(spark, rows), count_links=False)
    assert_same_rows(clusters, [row[:3] for row in brute_force_jaccard(rows)])


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = generate_words(random.Random(10), 300)
    base = " ".join(words[:104])
    at_threshold = " ".join(words[:79])
    other = " ".join(words[150:254])
    below_threshold = " ".join(words[150:228])
    expected = [
        (1, base),
        (3, other),
        (4, below_threshold),
        (5, None),
        (6, None),
        (None, base),
    ]
    docs = documents(spark, [*expected, (1, base), (2, at_threshold)], "row stays")
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "extra", "extra") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
