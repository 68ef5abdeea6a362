"""Toxicity scoring with two character-level Kneser-Ney models, one toxic and one ordinary.

Both predict each character of a word from the preceding ones, so a known insult is still recognised
with a new suffix. They back off to shared lower-order models built from the continuation counts of
all examples. A word counts towards the class it was observed in only if one of its n-grams is
significantly more frequent in toxic text. Counts for all other words, rare or neutral, are pooled
across the classes. The two models therefore differ in only a few contexts, and only the
log-likelihood ratios for those contexts need to be stored.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from retail_mart.functions.numeric import coalesce_zero
from retail_mart.llm.arrays import (
    code_points,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    hash_integers,
    segment_sums,
    iter_text_slices,
    window_hashes,
)
from retail_mart.llm.documents import configure_small_batches
from retail_mart.llm.examples import sample_labelled_examples
from retail_mart.llm.words import EncodedWords, split_words
from retail_mart.operators.joins import skew_safe_join, semi_join
from retail_mart.operators.lineage import materialize

CLASSES = ("toxic", "ordinary")
NGRAM_ORDER = 7
DISCOUNT = 0.75

# An n-gram is discriminative if a G-test shows it is over this many times as frequent in toxic
# text. The G threshold corresponds to a p-value of about 1e-4.
MIN_RATIO = 2.0
MIN_G_STATISTIC = 14.0
# Added to every text's length so that a few characters cannot dominate its score.
LENGTH_SMOOTHING = 200
# Fraction of labels that calibration assumes are wrong.
LABEL_NOISE_RATE = 0.01

_CALIBRATION_STEPS = 40
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Word occurrences are deduplicated on this many preceding words, so copied passages count once.
_CONTEXT_WINDOW_WORDS = 3


class _LogLikelihoodRatios(NamedTuple):
    """Lookup table of log-likelihood ratios, keyed by string hashes in ascending order."""

    hashes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios for seen n-grams, per-context backoff log ratios, and calibration parameters."""

    ngrams: _LogLikelihoodRatios
    contexts: _LogLikelihoodRatios
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.slope * self.mean_log_ratios(texts) + self.intercept)

    def mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic-to-ordinary log-likelihood ratio per character."""
        words = _words(texts)
        lengths = pc.utf8_length(words.distinct).to_numpy().astype(np.int64) + 1
        padding = " " * (NGRAM_ORDER - 1)
        padded_words = (
            padding + f" {padding}".join(words.distinct.to_numpy(False)) + " "
        )
        char_hashes = hash_integers(code_points(padded_words))
        starts = concat_ranges(lengths_to_offsets(lengths + len(padding))[:-1], lengths)

        context_indices = find_sorted(
            self.contexts.hashes, window_hashes(char_hashes, NGRAM_ORDER - 1)[starts]
        )
        matched = np.flatnonzero(context_indices >= 0)
        ngram_indices = find_sorted(
            self.ngrams.hashes, window_hashes(char_hashes, NGRAM_ORDER)[starts[matched]]
        )
        ratios = np.zeros(len(starts))
        ratios[matched] = np.where(
            ngram_indices >= 0,
            self.ngrams.values[ngram_indices],
            self.contexts.values[context_indices[matched]],
        )
        word_ratios = segment_sums(ratios, lengths_to_offsets(lengths))
        total = segment_sums(word_ratios[words.indices], words.offsets)
        return total / (
            segment_sums(lengths[words.indices], words.offsets) + LENGTH_SMOOTHING
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    max_contexts: int = 50_000,
) -> ToxicityModel:
    """Fit a model on document `text`, using `labels` that map `doc_id` to `toxic` (0 or 1).

    Samples up to `max_per_class` documents per class. The class models differ in at most
    `max_contexts` contexts, chosen by frequency. Null labels are ignored, and conflicting labels
    resolve to toxic. If either class has no examples, every text scores 0.5.
    """
    configure_small_batches(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("label")
    )
    examples = sample_labelled_examples(docs, doc_labels, max_per_class)
    log_ratios = class_probabilities(
        materialize(_word_counts(examples)), max_contexts
    ).select(
        "ngram",
        "context",
        log(col("toxic") / col("ordinary")).alias("seen"),
        log(col("toxic_backoff") / col("ordinary_backoff")).alias("unseen"),
    )
    log_ratios = log_ratios.toArrow()
    model = ToxicityModel(
        _build_ratio_lookup(log_ratios["ngram"], log_ratios["seen"], NGRAM_ORDER),
        _build_ratio_lookup(
            log_ratios["context"], log_ratios["unseen"], NGRAM_ORDER - 1
        ),
    )
    scored = examples.select(
        _apply_text_scorer(model.mean_log_ratios).alias("ratio"), "label"
    ).toArrow()
    scored = scored.sort_by([("ratio", "ascending"), ("label", "ascending")])
    slope, intercept = _platt_scaling(
        scored["ratio"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and the label `predicted`.

    `predicted` is 1 when `score >= threshold`. Rows are scored independently, so ids, duplicates
    and empty input need no special handling. Null or empty text gets the baseline score of a text
    with no evidence for either class.
    """
    configure_small_batches(docs)
    scored = docs.withColumn("score", _apply_text_scorer(model.scores))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def class_probabilities(word_counts: DataFrame, max_contexts: int) -> DataFrame:
    """Estimate both class models in the contexts where they differ.

    Takes `toxic` and `ordinary` counts per `word`. Returns each `ngram` with its `context`, the
    `toxic` and `ordinary` probabilities of its last character, and the lower-order weights
    `toxic_backoff` and `ordinary_backoff`.
    """
    class_totals = word_counts.agg(
        *((coalesce_zero(F.sum(name)) + 1).alias(name) for name in CLASSES)
    ).first()
    ngram_counts = materialize(_ngram_counts(word_counts))
    class_counts = materialize(
        _ngram_counts(
            _select_discriminative_words(
                word_counts, ngram_counts, class_totals.toxic / class_totals.ordinary
            )
        )
    )
    contexts = class_counts.groupBy(_context("ngram").alias("context")).agg(
        F.sum("toxic").alias("uses")
    )
    contexts = contexts.orderBy(desc("uses"), "context").limit(max_contexts)
    ngrams = (
        ngram_counts.select(
            "ngram", _context("ngram").alias("context"), _total_count().alias("count")
        )
        .join(broadcast(contexts), "context", "semi")
        .join(class_counts, "ngram", "left")
        .fillna(0, CLASSES)
        .withColumn("pooled", col("count") - _total_count())
    )

    by_context = Window.partitionBy("context")
    for name in CLASSES:
        prior = class_totals[name] / sum(class_totals)
        total = F.sum(col(name) + prior * col("pooled")).over(by_context)
        discounted = _discounted_count(name) + prior * _discounted_count("pooled")
        ngrams = ngrams.withColumn(name, coalesce_zero(try_divide(discounted, total)))
        ngrams = ngrams.withColumn(f"{name}_backoff", 1 - F.sum(name).over(by_context))
    ngrams = materialize(ngrams)

    ngrams = ngrams.join(_shared_backoff(ngram_counts, ngrams.select("ngram")), "ngram")
    backoff_cols = [f"{name}_backoff" for name in CLASSES]
    interpolated = (
        (col(name) + col(backoff_col) * col("shared")).alias(name)
        for name, backoff_col in zip(CLASSES, backoff_cols)
    )
    return ngrams.select("ngram", "context", *interpolated, *backoff_cols)


def _shared_backoff(ngram_counts: DataFrame, target_ngrams: DataFrame) -> DataFrame:
    """Compute `shared`, the lower-order probability of the last character of each `ngram`."""

    def explode_suffixes(min_length: int, max_length: int) -> Column:
        lengths = range(min_length, max_length + 1)
        return explode(array(*(right("ngram", lit(length)) for length in lengths)))

    extensions = ngram_counts.select(
        explode_suffixes(2, NGRAM_ORDER).alias("longer")
    ).distinct()
    continuations = extensions.groupBy(substr("longer", lit(2)).alias("suffix")).count()
    by_context = Window.partitionBy(_context("suffix"))
    total = F.sum("count").over(by_context)
    order_stats = struct(
        F.length("suffix").alias("length"),
        (_discounted_count("count") / total).alias("own"),
        (DISCOUNT * count("*").over(by_context) / total).alias("backoff"),
        (1 / (count("*").over(by_context) + 1)).alias("uniform"),
    )
    suffix_stats = continuations.select("suffix", order_stats.alias("order"))

    joined = skew_safe_join(
        target_ngrams.withColumn("suffix", explode_suffixes(1, NGRAM_ORDER - 1)),
        suffix_stats,
        "suffix",
    )
    sorted_orders = sort_array(collect_list("order"))
    shared_prob = aggregate(
        sorted_orders, sorted_orders[0].uniform, lambda acc, x: x.own + x.backoff * acc
    )
    return joined.groupBy("ngram").agg(shared_prob.alias("shared"))


def _select_discriminative_words(
    word_counts: DataFrame, ngram_counts: DataFrame, toxic_odds: float
) -> DataFrame:
    expected_rate = lit(1 - 1 / (1 + MIN_RATIO * toxic_odds))
    significant_ngrams = ngram_counts.filter(
        col("toxic") > expected_rate * _total_count()
    ).filter(
        _g_statistic(col("toxic"), _total_count(), expected_rate) >= MIN_G_STATISTIC
    )
    word_counts = word_counts.withColumn("word_hash", xxhash64("word"))
    matched_words = skew_safe_join(
        word_counts.select("word_hash", _ngrams()), significant_ngrams, "ngram", "semi"
    )
    return semi_join(word_counts, matched_words, "word_hash")


def _ngram_counts(word_counts: DataFrame) -> DataFrame:
    ngrams = word_counts.select(_ngrams(), *CLASSES)
    return ngrams.groupBy("ngram").agg(*(F.sum(name).alias(name) for name in CLASSES))


def _ngrams() -> Column:
    padded = concat(lit(" " * (NGRAM_ORDER - 1)), "word", lit(" "))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{NGRAM_ORDER}}}))."))
    ).alias("ngram")


def _word_counts(examples: DataFrame) -> DataFrame:
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "label boolean, word string, setting int"
    )
    return (
        occurrences.distinct()
        .groupBy("word")
        .agg(
            count_if("label").alias("toxic"), count_if(~col("label")).alias("ordinary")
        )
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        words = _words(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        # Left-pad each text with zeros so that context windows never include the previous text.
        starts = np.arange(len(row_indices)) + _CONTEXT_WINDOW_WORDS * row_indices
        hashes = np.zeros(
            len(row_indices) + _CONTEXT_WINDOW_WORDS * len(batch), np.uint64
        )
        hashes[starts + _CONTEXT_WINDOW_WORDS] = words.hashes()
        columns = {
            "label": batch["label"].take(row_indices),
            "word": words.distinct.take(words.indices),
            "setting": window_hashes(hashes, _CONTEXT_WINDOW_WORDS)[starts].astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns)


def _words(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    return words._replace(
        distinct=pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    )


def _context(ngram_col: str) -> Column:
    return left(ngram_col, F.length(ngram_col) - 1)


def _total_count() -> Column:
    return col("toxic") + col("ordinary")


def _discounted_count(count_col: str) -> Column:
    return greatest(col(count_col) - DISCOUNT, lit(0.0))


def _g_statistic(successes: Column, trials: Column, expected_rate: Column) -> Column:
    def term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    return 2 * (
        term(successes, trials * expected_rate)
        + term(trials - successes, trials * (1 - expected_rate))
    )


def _build_ratio_lookup(
    strings: pa.ChunkedArray, values: pa.ChunkedArray, length: int
) -> _LogLikelihoodRatios:
    char_hashes = hash_integers(code_points("".join(strings.to_pylist())))
    hashes, first_indices = np.unique(
        window_hashes(char_hashes, length)[::length], return_index=True
    )
    return _LogLikelihoodRatios(hashes, values.to_numpy()[first_indices])


def _apply_text_scorer(scorer: Callable[[pa.Array], np.ndarray]) -> Column:
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(scorer(texts))

    return toxicity("text")


def _platt_scaling(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic calibration curve that is robust to label noise."""
    n_toxic = is_toxic.sum()
    n_ordinary = len(is_toxic) - is_toxic.sum()
    if not n_toxic or not n_ordinary:
        return 0.0, 0.0
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([ratios, np.ones(len(ratios))])
    coefs = np.zeros(2)
    sample_weights = np.ones(len(ratios))
    for _ in range(_CALIBRATION_STEPS):
        coefs = _newton_step(coefs, features, targets, sample_weights)
        label_probs = _logistic(np.where(is_toxic, 1, -1) * (features @ coefs))
        sample_weights = label_probs / (
            label_probs + LABEL_NOISE_RATE * (1 - label_probs)
        )
    return float(coefs[0]), float(coefs[1])


def _newton_step(
    coefs: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits)

    probs = _logistic(features @ coefs)
    hessian = features.T * (
        sample_weights * probs * (1 - probs)
    ) @ features + 1e-9 * np.eye(2)
    step = np.linalg.solve(hessian, features.T @ (sample_weights * (targets - probs)))
    while np.abs(step).max() > 1e-6 and loss(coefs + step) > loss(coefs):
        step /= 2
    return coefs + step


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
