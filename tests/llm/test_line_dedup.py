import random
from collections import defaultdict

from retail_mart.llm import queries
from retail_mart.llm.documents import WHITESPACE
from retail_mart.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    assert_no_python_udfs,
    documents,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id in (None, owner_ids.get(normalize(line), doc_id))
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return result


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_corpus_sql(result, sample_dir, "deduplicated_lines")
    assert_no_python_udfs(result)


def test_matches_brute_force_with_edge_cases_and_skew(spark, as_if_large, either_join):
    rng = random.Random(1)
    hot_line = "all rights reserved, " * 3
    lines = [f"{number:040}" for number in range(300)] + ["", "😀" * 39, "😀" * 40]
    lines += [
        "É" + "a" * 39,
        "é" + "A" * 39,
        f" \t{hot_line.upper()}\r",
        f" {hot_line}",
    ] + [hot_line] * 200
    rows = [
        (n - 50, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for n in range(400)
    ]
    rows += [
        (1000 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, f"{hot_line}\nx\n" * 3000])
    ]
    rows += [
        rows[3],
        (rows[4][0], hot_line),
        (None, hot_line),
        (2000, f"{hot_line}\n{hot_line}"),
    ]

    result = dedup_lines(
        documents(spark, rows, "row lines flips text_hash n_lines a.b")
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows),
    )
    assert set(
        result.select("row", "lines", "flips", "text_hash", "`a.b`").first()
    ) == {"extra"}


def test_bitmaps_require_five_distinct_documents_and_store_run_boundaries(spark):
    in_four, in_five = "4" * 40, "5" * 40
    rows = [
        (n, f"{in_four}\n{in_four}\n{in_five}\n{in_five}\nown\n{in_five}")
        for n in range(4)
    ] + [(9, in_five)]
    bitmaps = build_keep_bitmaps(documents(spark, rows + rows)).select(
        "doc_id", "keep_bitmap"
    )
    assert_same_rows(bitmaps, [(n, [2, 4, 5, 6]) for n in range(4)])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
