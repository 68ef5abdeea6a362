"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from retail_mart.llm.documents import nest_rows, unnest_rows
from retail_mart.llm.jaccard import drop_near_duplicates
from retail_mart.llm.line_dedup import dedup_lines
from retail_mart.llm.mixing import replicate_rows, word_count
from retail_mart.llm.packing import assemble_sequences
from retail_mart.llm.queries import (
    read_corpus_table,
    mix_corpus,
    pack_corpus,
    score_corpus_toxicity,
)
from retail_mart.llm.stage_results import StageResults
from retail_mart.scratch import new_folder
from retail_mart.session import build_session


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more. Rows with null or empty text are kept."""
    scored = score_corpus_toxicity(
        nest_rows(docs, "doc_id", "text"), read_corpus_table(spark, sf_dir, "labels")
    )
    return unnest_rows(scored.filter(col("predicted") == 0))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more documents. Rows are kept even if their text is emptied."""
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unnest_rows(
        dedup_lines(nest_rows(docs, "doc_id", "text")), **updated_columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the source weights. Null text has zero words; null counts as a source."""
    sized_docs = nest_rows(docs, "doc_id", "source", word_count().alias("size"))
    return unnest_rows(replicate_rows(mix_corpus(sized_docs)))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including repeats. Null or empty text yields only the EOS ID."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]

SEQUENCES = "sequences"


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is checkpointed under `output`, which defaults to a new shared scratch directory.
    Rerunning with the same `output` resumes after the last completed stage.
    """
    results = StageResults(spark, output or new_folder(spark, "corpus"), corpus=sf_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not results.has(name):
            results.write(name, stage(spark, docs, sf_dir))
        docs = results.read(name)
    return docs


def write_sequences(results: StageResults) -> None:
    """Write token IDs for a completed run, one row per sequence, matching the packing stage."""
    if not results.has(SEQUENCES):
        packed = pack_corpus(results.read("source_mix"), keep_ids=True)
        results.write(SEQUENCES, assemble_sequences(packed))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of rows and where they lie."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that all executors can write to")
    parser.add_argument(
        "--ids", action="store_true", help="also write each sequence's token ids"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.corpus, args.output)
    results = StageResults(spark, args.output, args.corpus)
    stage_names = [name for name, _ in STAGES]
    if args.ids:
        write_sequences(results)
        stage_names.append(SEQUENCES)
    for name in stage_names:
        print(name, results.read(name).count(), results.path(name), sep="\t")


if __name__ == "__main__":
    main()
