"""Merkle tree fingerprints: equal roots mean identical text, and differing subtrees locate edits.

A tree is a struct of `root` and `sections`. Each section has a `hash` and `paragraphs`, and each
paragraph (one line of text) has a `position` and a `hash`. All three levels use SHA-256 with a
level-specific prefix. Paragraphs also store short hashes of their `sentences`, so an edited
paragraph still partially matches the original.

Sections use content-defined chunking: a section ends at an empty line, or after a paragraph
selected by its hash (about one in eight). An insertion therefore does not affect later sections.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    col,
    concat,
    flatten,
    inline,
    lit,
    sha2,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from retail_mart.llm.documents import nest_rows, text_or_empty, unnest_rows

_SENTENCE_END = "[.!?] "


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle tree of `text` as `tree` and its root hash as `fingerprint`.

    Rows are processed independently, so ids, duplicates and empty input need no special handling.
    Null text has the same fingerprint as an empty string.
    """
    nested = nest_rows(docs, merkle_tree("text").alias("tree"))
    return unnest_rows(nested, tree=col("tree"), fingerprint=col("tree.root"))


def compare_versions(docs: DataFrame, **versions: str) -> DataFrame:
    """Compare `text` with other text columns in the same row, passed as `name="column"`.

    Adds `fingerprint` and, for each version, `<name>_fingerprint` and `near_<name>` (its
    `tree_similarity` to `text`). Null text is treated as an empty string.
    """
    tree_cols = [
        merkle_tree(column).alias(f"{name}_tree") for name, column in versions.items()
    ]
    version_trees = {name: col(f"{name}_tree") for name in versions}
    return unnest_rows(
        nest_rows(docs, merkle_tree("text").alias("tree"), *tree_cols),
        fingerprint=col("tree.root"),
        **{f"{name}_fingerprint": tree["root"] for name, tree in version_trees.items()},
        **{
            f"near_{name}": tree_similarity(col("tree"), tree)
            for name, tree in version_trees.items()
        },
    )


def merkle_tree(text: str) -> Column:
    paragraphs = transform(split(text_or_empty(text), "\n"), _build_paragraph_node)
    return _bind(
        _bind(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _parent_hash("r", sections).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes; 1 only if the roots are equal."""

    def dice_coefficient(node_sets: Column) -> Column:
        num_shared = size(array_intersect(node_sets[0], node_sets[1]))
        return 2 * num_shared / (size(node_sets[0]) + size(node_sets[1]))

    return _bind(transform(array(left, right), _distinct_node_hashes), dice_coefficient)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two DataFrames of `doc_id` and `tree`.

    Returns `doc_id`, `change` and `position`. A paragraph is "removed" if it appears only in
    `before` and "added" if it appears only in `after`. Only differing roots and sections are
    expanded. Rows with the same id are treated as one document, and null ids are dropped.
    """
    sides = [
        side.filter(col("doc_id").isNotNull()).selectExpr(
            "doc_id", "tree.root AS hash", "tree.*"
        )
        for side in (before, after)
    ]
    for child_col in ("sections", "paragraphs"):
        sides = [
            side.select("doc_id", inline(child_col))
            for side in _anti_join_both_ways(*sides)
        ]
    removed, added = _anti_join_both_ways(*sides)
    return removed.select("doc_id", lit("removed").alias("change"), "position").union(
        added.select("doc_id", lit("added"), "position")
    )


def _anti_join_both_ways(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    keys = ["doc_id", "hash"]
    return [
        left.join(right.select(keys), keys, "anti"),
        right.join(left.select(keys), keys, "anti"),
    ]


def _build_paragraph_node(text: Column, position: Column) -> Column:
    sentence_hashes = transform(
        split(text, _SENTENCE_END), lambda sentence: xxhash64(sentence)
    )
    return struct(
        position.alias("position"),
        _hash("p", text).alias("hash"),
        sentence_hashes.alias("sentences"),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["position"] == size(paragraphs) - 1
        return (
            is_last
            | (paragraph["hash"] == _hash("p", lit("")))
            | (paragraph["hash"] < "2")
        )

    def build_section(previous_end: Column, end: Column) -> Column:
        return _bind(
            F.slice(paragraphs, previous_end + 2, end - previous_end),
            lambda children: struct(
                _parent_hash("s", children).alias("hash"), children.alias("paragraphs")
            ),
        )

    def build_sections(ends: Column) -> Column:
        previous_ends = F.slice(array_prepend(ends, -1), 1, size(ends))
        return zip_with(previous_ends, ends, build_section)

    return _bind(F.filter(paragraphs, is_section_end)["position"], build_sections)


def _distinct_node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = flatten(sections["paragraphs"])
    hashes = concat(array(tree["root"]), sections["hash"], paragraphs["hash"])
    short_hashes = transform(hashes, lambda digest: xxhash64(digest))
    return array_distinct(concat(short_hashes, flatten(paragraphs["sentences"])))


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(level), content), 256)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]
