"""Language identification tests using synthetic languages generated from small alphabets."""

import random
from statistics import mean
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from retail_mart.llm import queries
from retail_mart.llm.language import FtrlParams, fit_language_model, identify_languages
from tests.llm.support import documents, generate_words, table
from tests.support import assert_same_rows, read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def corpus(
    spark, alphabets: dict[str, str], docs_per_language: int, words: int, seed: int
):
    rng = random.Random(seed)
    rows = [
        (n, " ".join(generate_words(rng, words, letters)), language)
        for n, (language, letters) in enumerate(
            [*alphabets.items()] * docs_per_language
        )
    ]
    return table(spark, rows, LABELLED_SCHEMA)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_scores_are_calibrated_for_similar_languages(spark):
    alphabets = {"one": "aaabcdefg", "other": "abcdefggg"}
    model = fit_language_model(corpus(spark, alphabets, 1200, words=2, seed=1))
    rows = identify_languages(
        corpus(spark, alphabets, 1000, words=2, seed=2), model
    ).collect()
    accuracy = mean(row.lang_pred == row.lang for row in rows)
    assert 0.7 < accuracy < 0.97
    assert mean(row.score for row in rows) == pytest.approx(accuracy, abs=0.04)


def test_classifies_full_text_and_handles_edge_cases(spark):
    docs = corpus(
        spark, {"latin": "abcde", "greek": "αβγδε", "han": "一二三四五"}, 30, 20, seed=3
    )
    invalid_rows = [
        (900, None, "void"),
        (901, "123", "digits"),
        (902, "abc", None),
        (None, "a", "x"),
    ]
    model = fit_language_model(
        docs.union(docs).union(table(spark, invalid_rows, LABELLED_SCHEMA))
    )
    assert model.languages == ["greek", "han", "latin"]

    expected = dict.fromkeys([None, "", " \n", "12 + 3 😀"], "und")
    expected |= {
        "ΑΒΓ ΔΕΑ": "greek",
        "三四五": "han",
        "abc " * 30 + "αβγ δεα βαδ " * 20_000: "greek",
    }
    docs = documents(spark, [(None, text) for text in expected] * 2, "score best")
    actual = identify_languages(docs, model)
    actual = actual.select("text", "lang_pred", col("score") > 0, "best")
    assert_same_rows(
        actual, [(*pair, pair[1] != "und", "extra") for pair in expected.items()] * 2
    )


def test_ftrl_weight_is_zero_until_gradients_exceed_l1_penalty():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=2)
    state = ftrl.step(np.zeros((2, 2, 2)), values=np.array([1.0, 0.1]), label=0)
    expected_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2)
    assert np.allclose(
        ftrl.weights(*state), [[expected_weight, -expected_weight], [0, 0]], atol=0
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    actual = identify_languages(documents(spark, [(1, "a")]), model)
    assert_same_rows(actual, [(1, "a", "und", 0.0)])
