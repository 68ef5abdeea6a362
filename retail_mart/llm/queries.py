"""Queries that run the operators with production settings on the tables in a corpus directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, toxic) and `embeddings.parquet` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from retail_mart.llm.documents import text_or_empty
from retail_mart.llm.embedding_dedup import cluster_embeddings
from retail_mart.llm.examples import in_fold
from retail_mart.llm.jaccard import cluster_by_jaccard
from retail_mart.llm.language import fit_language_model, identify_languages
from retail_mart.llm.line_dedup import dedup_lines
from retail_mart.llm.mixing import assign_round_robin_weights, mix_sources, word_count
from retail_mart.llm.packing import pack_documents
from retail_mart.llm.substring_dedup import dedup_substrings
from retail_mart.llm.token_files import read_token_files, write_token_files
from retail_mart.llm.tokens import vocabulary_file
from retail_mart.llm.toxicity import fit_toxicity, score_toxicity
from retail_mart.operators.lineage import materialize
from retail_mart.scratch import new_folder

VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the hash of its remaining text."""
    docs = dedup_lines(read_corpus_table(spark, data_dir), min_chars=40, min_docs=5)
    checksum = sha2(text_or_empty(), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", checksum)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, returning the text and the removed spans."""
    docs = dedup_substrings(read_corpus_table(spark, data_dir))
    has_repeats = (col("n_removed_chars") > 0).alias("has_repeats")
    return docs.select("doc_id", has_repeats, "n_removed_chars", "removed", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return pack_corpus(read_corpus_table(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir), threshold=0.75, width=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the source mix."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = mix_corpus(materialize(doc_sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        vocabulary_file(VOCABULARY),
        end_id=0,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = score_corpus_toxicity(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_corpus_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score toxicity, excluding a third of the labels from training and flagging them `held_out`."""
    held_out = in_fold(1, folds=3)
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model, threshold=0.7).withColumn("held_out", held_out)


def mix_corpus(doc_sizes: DataFrame) -> DataFrame:
    """Mix to 150% of the corpus with round-robin weights 5, 2, 1 and at most 2 passes per source."""
    return mix_sources(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, (5, 2, 1)),
        total_share=1.5,
        max_passes=2,
    )


def pack_corpus(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    vocabulary = vocabulary_file(VOCABULARY)
    return pack_documents(docs, vocabulary, end_id=2, capacity=1024, keep_ids=keep_ids)
