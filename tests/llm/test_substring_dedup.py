import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, collect_list, sort_array, when

from retail_mart.llm import queries
from retail_mart.llm.substring_dedup import dedup_substrings, find_duplicate_units
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import assert_same_rows, read_table


def remove_spans(text: str | None, spans) -> str | None:
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


@pytest.mark.parametrize(
    "unit, gap", [("line", r"[ \t\r]+"), ("paragraph", r"[ \t\r]*\n?[ \t\r]*")]
)
def test_duplicate_units_match_brute_force(spark, as_if_large, unit, gap):
    rng = random.Random(2)
    lines = [
        " ".join(generate_words(rng, count, "aé😀")) for count in (1, 2, 3, 3, 4, 9)
    ]
    lines += ["", "", " ", f" {lines[2].upper()}\r", lines[3].replace(" ", " \t")]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(120)]

    first_occurrences = {}
    expected = defaultdict(list)
    for doc_id, text in rows:
        for match in re.finditer(rf"\S++(?:{gap}\S++)*", text):
            words = tuple(split_words(match[0].lower()))
            first = first_occurrences.setdefault(words, (doc_id, match.start()))
            if len(words) >= 3 and first != (doc_id, match.start()):
                expected[first].append([doc_id, *match.span()])
    duplicates = find_duplicate_units(
        documents(spark, rows), unit, min_words=3, excerpts=False
    )
    sorted_spans = sort_array(collect_list(array("doc_id", "start", "stop")))
    groups = duplicates.groupBy("digest").agg(sorted_spans).collect()
    assert sorted(spans for _, spans in groups) == sorted(expected.values())


def test_detects_duplicate_fifty_word_passages_at_any_offset(spark):
    rng = random.Random(3)

    def make_filler() -> str:
        return " ".join(generate_words(rng, rng.randrange(40)))

    rows = []
    for n in range(300):
        separators = rng.choice([[" "], [" "] * 9 + [". "], [" ", ". ", "\n"]])
        passage = "".join(
            word + rng.choice(separators) for word in generate_words(rng, 50)
        )
        rows += [
            (n + id_offset, f"{make_filler()} {passage}{make_filler()}")
            for id_offset in (0, 1000, 2000)
        ]
    texts = dict(rows)

    for row in dedup_substrings(documents(spark, rows)).collect():
        assert bool(row.removed) == (row.doc_id >= 1000)
        assert row.text == remove_spans(texts[row.doc_id], row.removed)
        for start, stop in row.removed:
            assert texts[row.doc_id][start:stop] in texts[row.doc_id % 1000]


def test_handles_edge_cases_and_custom_rank(spark):
    line = " ".join(generate_words(random.Random(4), 30))
    top_ranked = (9, f"{line}\nagain\n{line}")
    unchanged = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, line)
    ]
    rows = [top_ranked, top_ranked, (1, f"😀\n{line}"), (1, line), *unchanged]
    docs = documents(spark, rows, "row rank spans cut removed")
    result = dedup_substrings(docs, rank=when(col("doc_id") == 9, 0))

    deduped = [(9, f"{line}\nagain\n")] * 2 + [(1, "😀\n"), (1, "")]
    expected = [(*row, len(line)) for row in deduped] + [(*row, 0) for row in unchanged]
    assert_same_rows(result.select("doc_id", "text", "n_removed_chars"), expected)
    assert set(result.select("row", "rank", "spans", "cut").first()) == {"extra"}


def test_query_removes_exactly_the_reported_spans(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    result = queries.deduplicated_passages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert all(
        row.text == remove_spans(texts[row.doc_id], row.removed) for row in result
    )
    assert 0 < sum(row.has_repeats for row in result) < len(result) / 3


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
