"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose elastic-net penalty leaves most of them exactly zero. In every epoch each
shard of the examples makes one pass from the same state, and the updates are averaged.
Probabilities are calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, when, xxhash64

from retail_mart.llm.arrays import (
    code_points,
    list_column,
    list_values,
    lengths_to_offsets,
    run_starts,
    hash_integers,
    segment_sums,
    iter_text_slices,
    window_hashes,
)
from retail_mart.llm.documents import nest_rows, unnest_rows, configure_small_batches
from retail_mart.llm.examples import sample_labelled_examples

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 2, 3)
FEATURE_BITS = 18

_EXAMPLES_PER_SHARD = 1000
_CALIBRATION_STRIDE = 5
# Small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 64 * 1024


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. Learning rate: `alpha` / (`beta` + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def step(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        """Train on one example and return the updated accumulators for its features."""
        grad_sums, sq_grad_sums = state
        weights = self.weights(grad_sums, sq_grad_sums)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_sq_grad_sums = sq_grad_sums + gradient**2
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha
        return np.stack([grad_sums + gradient - sigma * weights, new_sq_grad_sums])


class _SparseVectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. `weights` has shape (hashed features, languages)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        offsets, features, values = _tf_idf(texts, self.idf)
        weights = self.weights.take(features, axis=0)
        logits = [
            values[start:stop] @ weights[start:stop]
            for start, stop in pairwise(offsets)
        ]
        return np.array(logits, np.float64) / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = 2500,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_per_language` documents per language.

    Rows with no `doc_id`, no language or no letters in their text are ignored.
    """
    configure_small_batches(docs)
    labels = docs.select("doc_id", col("lang").alias("label"))
    examples = sample_labelled_examples(docs, labels, max_per_language).filter(
        _has_letter()
    )
    is_calibration = col("place") % _CALIBRATION_STRIDE == 0
    training = examples.filter(~is_calibration)
    label_counts = dict(training.groupBy("label").count().collect())
    languages = sorted(label_counts)
    n_examples = sum(label_counts.values())

    idf = _inverse_document_frequencies(training, n_examples)
    state = np.zeros((2, len(idf), len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, idf, ftrl.weights(*state))
    for _ in range(epochs):
        state = _train_epoch(
            training,
            ceil(n_examples / _EXAMPLES_PER_SHARD),
            languages,
            idf,
            state,
            ftrl,
        )
    model = LanguageModel(languages, idf, ftrl.weights(*state))
    return replace(
        model, temperature=_fit_temperature(examples.filter(is_calibration), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    Text that is null or has no letters gets "und" with a score of 0, as does all text if the model
    had no training examples. Ties go to the first language in code-point order. Rows are scored
    independently, so ids, duplicates and empty input need no special handling.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("language string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logits = [
                model.logits(part) for part in iter_text_slices([texts], _SLICE_BYTES)
            ]
            probs = _softmax(np.concatenate(logits))
            predicted = pa.array(model.languages).take(probs.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [predicted, probs.max(axis=1)], ["language", "score"]
            )

    configure_small_batches(docs)
    rows = nest_rows(docs, when(_has_letter(), predict_language("text")).alias("best"))
    return unnest_rows(
        rows,
        lang_pred=coalesce("best.language", lit(UNDETERMINED)),
        score=coalesce("best.score", lit(0.0)),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _ngram_counts(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams of the lowercased texts, treating ASCII non-letters as spaces."""
    padding = " " * max(NGRAM_LENGTHS)
    padded = [f" {text}{padding}" for text in pc.utf8_lower(texts).to_pylist()]
    chars = code_points("".join(padded))
    is_space = (chars < ord("a")) | ((chars > ord("z")) & (chars < 0x80))
    char_hashes = hash_integers(np.where(is_space, ord(" "), chars))
    ngram_ids = [
        (window_hashes(char_hashes, length) >> (64 - FEATURE_BITS)).astype(np.int32)
        for length in NGRAM_LENGTHS
    ]
    features, counts = [], []
    for start, stop in pairwise(
        lengths_to_offsets([len(text) for text in padded]).tolist()
    ):
        ngrams = np.sort(
            np.concatenate([ids[start : stop - len(padding)] for ids in ngram_ids])
        )
        starts = run_starts(ngrams)
        features.append(ngrams[starts])
        counts.append(np.concatenate([starts[1:], [len(ngrams)]]) - starts)
    offsets = lengths_to_offsets([len(ids) for ids in features])
    return _SparseVectors(offsets, np.concatenate(features), np.concatenate(counts))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
    offsets, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(segment_sums(values**2, offsets))
    values /= np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))
    return _SparseVectors(offsets, features, values)


def _inverse_document_frequencies(examples: DataFrame, n_examples: int) -> np.ndarray:
    """Return the smoothed IDF of each feature, or 0 for features absent from the examples."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(1 << FEATURE_BITS, np.int64)
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), _SLICE_BYTES
        ):
            np.add.at(doc_freq, _ngram_counts(texts).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "docs": doc_freq[doc_freq > 0]}
        )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "feature long, docs long"
    )
    features, doc_freq = partial_counts.groupBy("feature").sum("docs").toArrow().columns
    idf = np.zeros(1 << FEATURE_BITS, np.float32)
    idf[features.to_numpy()] = 1 + np.log((1 + n_examples) / (1 + doc_freq.to_numpy()))
    return idf


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    languages: list[str],
    idf: np.ndarray,
    state: np.ndarray,
    ftrl: FtrlParams,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
        labels = map(languages.index, shard["label"].to_pylist())
        local_state = state.copy()
        for texts in iter_text_slices(shard["text"].chunks, _SLICE_BYTES):
            offsets, features, values = _tf_idf(texts, idf)
            for start, stop in pairwise(offsets):
                active = features[start:stop]
                local_state[:, active] = ftrl.step(
                    local_state[:, active], values[start:stop], next(labels)
                )
        delta = (local_state - state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    sharded = examples.withColumn("shard", pmod(xxhash64("place"), lit(n_shards)))
    updates = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )
    indices, delta_sums = updates.groupBy("cell").sum("change").toArrow().columns
    averaged = state.copy()
    averaged.flat[indices.to_numpy()] += delta_sums.to_numpy() / n_shards
    return averaged


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search the temperature that minimizes cross-entropy; return 1 with no examples."""
    n_classes = len(model.languages)

    @arrow_udf("array<double>")
    def compute_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            yield list_column(
                np.arange(len(texts) + 1) * n_classes, model.logits(texts).ravel()
            )

    scored = examples.select("label", compute_logits("text").alias("logits")).toArrow()
    if not len(scored):
        return 1.0
    logits = list_values(scored["logits"]).reshape(-1, n_classes)
    one_hot = np.eye(n_classes)[
        list(map(model.languages.index, scored["label"].to_pylist()))
    ]
    # Label smoothing keeps a perfectly classified sample from driving the temperature to zero.
    targets = (one_hot * len(scored) + 1 / n_classes) / (len(scored) + 1)

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(np.geomspace(0.05, 20, 241), key=cross_entropy))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
