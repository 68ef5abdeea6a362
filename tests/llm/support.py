"""Helpers for testing with small corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from retail_mart.definitions import definitions
from retail_mart.operators.frames import create_local_df
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "É😀\x00 a b",
    "long" * 30_000,
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    return with_extra_columns(
        table(spark, rows, "doc_id long, text string"), extra_columns
    )


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a constant "extra" column per name to test collisions with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in names.split()})


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def brute_force_components(
    ids: list[int], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (minimum ID in the connected component, degree) for each node index."""
    edges = [pair for pair in combinations(range(len(ids)), 2) if has_edge(*pair)]
    components = [{index} for index in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in edges:
        degrees[i] += 1
        degrees[j] += 1
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return [
        (min(ids[node] for node in component), degree)
        for component, degree in zip(components, degrees)
    ]


def assert_matches_corpus_sql(
    result: DataFrame, data_dir: str, query_name: str
) -> None:
    with duckdb.connect() as database:
        for source in ("documents", "embeddings"):
            database.read_parquet(f"{data_dir}/{source}.parquet").create_view(source)
        expected = database.sql(definitions()[query_name])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))
