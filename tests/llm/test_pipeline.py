"""End-to-end pipeline tests using a synthetic corpus with one made-up toxic word."""

import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from retail_mart.llm.queries import read_corpus_table
from retail_mart.llm.stage_results import StageResults
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, table, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "row score predicted held_out n_lines size copies taken ids"
FOOTER = "this footer stands under many of the documents"


def write_corpus(spark, folder, texts: list[tuple], toxic_ids: set[int]) -> str:
    rows = [(n, text, None, ["a", "b", None][(n or 0) % 3], None) for n, text in texts]
    docs = with_extra_columns(table(spark, rows, DOCUMENTS_SCHEMA), CONFLICTING_COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = table(
        spark, [(n, int(n in toxic_ids)) for n, _ in texts], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture
def stage_results(spark, tmp_path):
    """Return a function that runs the pipeline and collects each stage's output."""

    def run(texts: list[tuple], toxic_ids: set[int]) -> list:
        corpus = write_corpus(spark, tmp_path, texts, toxic_ids)
        output = str(tmp_path / "stages")
        final_df = corpus_pipeline.run(spark, corpus, output)
        results = StageResults(spark, output, corpus)
        stage_dfs = [results.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
        assert all(
            docs.dtypes == read_corpus_table(spark, corpus).dtypes for docs in stage_dfs
        )
        return [docs.collect() for docs in (*stage_dfs, final_df)]

    return run


def test_each_stage_consumes_previous_stage_output(
    stage_results, plain_ids, either_join
):
    rng = random.Random(12)
    toxic_ids = set(range(0, 120, 5))
    bodies = [
        " ".join(generate_words(rng, 60)) + " zorker" * 3 * (n in toxic_ids)
        for n in range(120)
    ]
    texts = [
        (n, f"{text}\n{FOOTER}" if n <= 20 else text) for n, text in enumerate(bodies)
    ]
    texts += [
        (200, bodies[1]),
        (201, bodies[31] + " more"),
        texts[32],
        (None, "nobody's"),
    ]
    texts += enumerate(EDGE_CASE_TEXTS, 300)
    non_toxic, line_deduped, doc_deduped, mixed, chunks = stage_results(
        texts, toxic_ids
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert (
        count_ids(non_toxic)
        == count_ids(line_deduped)
        == Counter(n for n, _ in texts if n not in toxic_ids)
    )
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [19]
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {200: 1, 201: 1, 32: 1}
    assert set(mixed) <= set(doc_deduped) and set(count_ids(mixed).values()) == {1, 2}
    assert len(mixed) == pytest.approx(1.5 * len(doc_deduped), rel=0.1)
    assert {row[name] for row in mixed for name in CONFLICTING_COLUMNS.split()} == {
        "extra"
    }
    assert count_ids(chunk for chunk in chunks if chunk.piece == 0) == count_ids(mixed)
    assert sum(c.length for c in chunks) == sum(
        len(plain_ids(row.text)) + 1 for row in mixed
    )


def test_empty_corpus_produces_empty_stage_outputs(stage_results):
    assert stage_results([], set()) == [[]] * 5


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_stage(name: str, condition: str) -> tuple:
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, filter_docs

    corpus = write_corpus(spark, tmp_path, list(enumerate("abcde")), set())
    output = str(tmp_path / "stages")
    first = make_stage("first", "doc_id > 0")
    failing = make_stage("second", "1 / (doc_id - 4) < 0")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, failing])
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus, output)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, make_stage("second", "doc_id < 4")]
    )
    corpus_pipeline.main([corpus, output])
    assert started_stages == ["first", "second", "second"]
    printed = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert printed == [["first", "4"], ["second", "3"]]


def test_written_sequences_contain_token_ids_of_packed_chunks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(13)
    texts = [" ".join(generate_words(rng, rng.randrange(500))) for _ in range(60)]
    corpus = write_corpus(
        spark, tmp_path, list(enumerate(texts + EDGE_CASE_TEXTS)), set()
    )
    output = str(tmp_path / "stages")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.main([corpus, output, "--ids"])

    results = StageResults(spark, output, corpus)
    chunks = results.read("best_fit_packing").collect()
    ids = {
        row.sequence_id: row.ids
        for row in results.read(corpus_pipeline.SEQUENCES).collect()
    }
    assert sum(map(len, ids.values())) == 4 * sum(chunk.length for chunk in chunks) > 0
    for chunk in chunks:
        chunk_bytes = ids[chunk.sequence_id][
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert crc32(chunk_bytes) == chunk.ids_crc32


def test_resume_rejects_results_from_different_corpus(spark, tmp_path):
    StageResults(spark, str(tmp_path), f"{tmp_path}/one")
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", str(tmp_path))
