import random
import re
from hashlib import sha256

import pytest

from retail_mart.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    locate_edits,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_words,
    table,
)
from tests.support import assert_same_rows

PARAGRAPHS = [". ".join(generate_words(random.Random(seed), 4)) for seed in range(200)]


def plain_tree(text: str | None) -> tuple[str, set[str]]:
    """Build a reference Merkle tree and return its root hash and the set of all nodes."""

    def digest(level: str, *parts: str) -> str:
        return sha256((level + "".join(parts)).encode()).hexdigest()

    lines = (text or "").split("\n")
    nodes = set()
    section_hashes = []
    paragraph_hashes = []
    for line_number, line in enumerate(lines, 1):
        paragraph_hashes.append(digest("p", line))
        nodes |= {paragraph_hashes[-1], *re.split("[.!?] ", line)}
        if not line or paragraph_hashes[-1][0] in "01" or line_number == len(lines):
            section_hashes.append(digest("s", *paragraph_hashes))
            paragraph_hashes = []
    root = digest("r", *section_hashes)
    return root, nodes | {root, *section_hashes}


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a b",
        "\n".join(PARAGRAPHS * 50),
    ]
    rows = [*enumerate(texts), (None, "x"), (1, "x"), (1, "x")]
    result = fingerprint_documents(documents(spark, rows, "row tree"))
    expected = [(doc_id, plain_tree(text)[0], "extra") for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "fingerprint", "row"), expected)
    assert len({root for _, root, _ in expected}) == len({text or "" for text in texts})
    assert_no_python_udfs(result)


def test_similarity_is_dice_coefficient_of_tree_nodes(spark):
    original_text = "\n".join(PARAGRAPHS[:40])
    pairs = [
        (original_text, "\n".join(PARAGRAPHS[offset : offset + 40]))
        for offset in (0, 1, 10, 30, 40)
    ]
    pairs += [(None, ""), (PARAGRAPHS[0], PARAGRAPHS[0] + "s"), ("a\nb", "b\na")]
    versions = table(spark, pairs, "text string, tree string")
    comparisons = compare_versions(versions, new="tree").collect()

    for row, texts in zip(comparisons, pairs, strict=True):
        (root, nodes), (new_root, new_nodes) = map(plain_tree, texts)
        assert (row.fingerprint, row.new_fingerprint) == (root, new_root)
        assert row.near_new == pytest.approx(
            2 * len(nodes & new_nodes) / len([*nodes, *new_nodes])
        )
    scores = [row.near_new for row in comparisons]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] == 0
    assert scores[5] == 1 and 0 < scores[6] < 1 and 0 < scores[7] < 1


def test_tree_diff_locates_edits(spark):
    edited = [*PARAGRAPHS[:7], "new", *PARAGRAPHS[7:150], "changed", *PARAGRAPHS[151:]]
    before = [
        (1, "\n".join(PARAGRAPHS)),
        (2, "same"),
        (3, None),
        (4, "gone"),
        (None, "a"),
    ]
    after = [(1, "\n".join(edited)), (2, "same"), (3, ""), (None, "b")]
    before, after = (
        fingerprint_documents(documents(spark, rows)) for rows in (before, after)
    )
    expected = [
        (1, "added", 7),
        (1, "removed", 150),
        (1, "added", 151),
        (4, "removed", 0),
    ]
    assert_same_rows(locate_edits(before, after), expected)

    old_hashes, new_hashes = (
        set(df.select("tree.sections.hash").first()[0]) for df in (before, after)
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) <= 4


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
