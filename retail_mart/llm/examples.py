"""Sampling of labelled examples for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from retail_mart.llm.documents import BROADCAST_BYTES
from retail_mart.operators.joins import broadcast_if_small
from retail_mart.operators.lineage import materialize
from retail_mart.operators.ranking import first_per_key, top_per_key

_SAMPLING_RANGE = 1 << 53


def in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `folds` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample the `text` of up to `max_per_label` documents per `label`, ranked from 1 in `place`.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. Documents are
    selected and ordered by a hash of the id, so the sample is deterministic. For duplicate ids,
    the text that sorts first is used.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = broadcast_if_small(labels.groupBy("label").count(), BROADCAST_BYTES)
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    # Downsample first so that no task has to rank all the rows of a label.
    candidates = labels.join(label_counts, "label").filter(
        sample_key * col("count") < 2 * max_per_label + 100
    )
    candidates = candidates.select("doc_id", "label").distinct()
    sampled = top_per_key(
        candidates, ["label"], [sample_key, "doc_id"], max_per_label, "place"
    )

    texts = docs.select("doc_id", "text").dropna()
    examples = texts.join(broadcast_if_small(sampled, BROADCAST_BYTES), "doc_id").drop(
        "doc_id"
    )
    return materialize(first_per_key(examples, ["label", "place"], ["text"]))
