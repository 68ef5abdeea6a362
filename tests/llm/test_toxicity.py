"""Toxicity classifier tests. The toxic words used here are made up."""

import random
from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from retail_mart.llm import queries
from retail_mart.llm.examples import in_fold, sample_labelled_examples
from retail_mart.llm.toxicity import (
    DISCOUNT,
    NGRAM_ORDER,
    class_probabilities,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import assert_same_rows, read_table

LABELS_SCHEMA = "doc_id long, toxic int"
VOCABULARY = generate_words(random.Random(0), 400)


def generate_text(rng: random.Random, length: int, toxic_words: list[str]) -> str:
    words = rng.choices(VOCABULARY, k=length) + toxic_words
    rng.shuffle(words)
    return " ".join(words)


def test_probabilities_match_reference_kneser_ney_model(spark):
    predictive = {"zork": (40, 1), "zorked": (2, 3)}
    neutral = {"zone": (30, 300), "zoo": (1, 0), "work": (90, 900), "ozone": (0, 2)}
    sizes = [sum(counts) + 1 for counts in zip(*(predictive | neutral).values())]
    per_class = [Counter(), Counter()]
    pooled = Counter()
    for word, counts in (predictive | neutral).items():
        padded = " " * (NGRAM_ORDER - 1) + word + " "
        for ngram in (padded[i : i + NGRAM_ORDER] for i in range(len(word) + 1)):
            for label, count in enumerate(counts):
                (per_class[label] if word in predictive else pooled)[ngram] += count
    ngrams = {*per_class[0], *pooled}
    predecessors = defaultdict(set)
    for ngram in ngrams:
        for length in range(1, NGRAM_ORDER):
            predecessors[ngram[-length:]].add(ngram[-length - 1])

    @cache
    def continuation_prob(suffix: str) -> float:
        counts = [
            len(chars)
            for other, chars in predecessors.items()
            if other[:-1] == suffix[:-1]
        ]
        backoff = continuation_prob(suffix[1:]) if suffix[1:] else 1 / (len(counts) + 1)
        return (
            len(predecessors[suffix]) - DISCOUNT + DISCOUNT * len(counts) * backoff
        ) / sum(counts)

    def ngram_prob(ngram: str, label: int) -> float:
        prior = sizes[label] / sum(sizes)
        same_context = [n for n in ngrams if n[:-1] == ngram[:-1]]
        total = sum(per_class[label][n] + prior * pooled[n] for n in same_context)
        discounted = {
            n: (
                max(per_class[label][n] - DISCOUNT, 0)
                + prior * max(pooled[n] - DISCOUNT, 0)
            )
            / total
            for n in same_context
        }
        return discounted[ngram] + (1 - sum(discounted.values())) * continuation_prob(
            ngram[1:]
        )

    contexts = {ngram[:-1] for ngram in per_class[0]}
    expected = [
        (n, ngram_prob(n, 0), ngram_prob(n, 1)) for n in ngrams if n[:-1] in contexts
    ]
    rows = [(word, *counts) for word, counts in (predictive | neutral).items()]
    actual = class_probabilities(
        table(spark, rows, "word string, toxic long, ordinary long"), 100
    )
    assert_same_rows(actual.select("ngram", "toxic", "ordinary"), expected)


def test_classifies_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_dir, "labels")}
    scored = queries.toxicity_scores(spark, large_dir).collect()
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )


def test_handles_unseen_suffixes_long_texts_and_edge_cases(spark):
    rng = random.Random(11)
    toxic_words = ["zorkish", "zorker", "zorkly"]
    rows = [(n, generate_text(rng, 80, toxic_words * (n % 4 == 0))) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "x"), (3, None)], "label place")
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))

    toxic = [generate_text(rng, 60, ["ZORKESQUE!", "(zorkoid)", "Zorker,"] * 2)]
    toxic.append(generate_text(rng, 30_000, []) + " zorker" * 1500)
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 80, []),
        generate_text(rng, 30_000, ["zorker"]),
    ]
    docs = documents(
        spark, [(None, text) for text in (toxic + clean) * 2], "score ratio"
    )
    scored = score_toxicity(docs, model).select("text", "predicted", "ratio")
    assert_same_rows(
        scored, [(text, int(text in toxic), "extra") for text in (toxic + clean) * 2]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    docs, labels = (
        queries.read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", F.abs(in_fold(1, 3).cast("int") - col("toxic"))
    )
    baseline, actual = (
        queries.score_corpus_toxicity(docs, df).drop("text") for df in (labels, flipped)
    )
    assert_same_rows(baseline, actual)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert_same_rows(
        score_toxicity(documents(spark, [(1, "a")]), model), [(1, "a", 0.5, 0)]
    )


def test_sample_size_is_capped_per_label(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "id < 4 AS label")
    examples = sample_labelled_examples(
        labels.selectExpr("doc_id", "string(doc_id) AS text"), labels, 10
    )
    counts = examples.groupBy("label").agg(count_distinct("text"))
    assert_same_rows(counts, [(True, 4), (False, 10)])
