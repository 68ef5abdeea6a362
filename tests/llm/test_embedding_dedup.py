from math import inf, nan

import numpy as np
import pytest

from retail_mart.llm import embedding_dedup, queries
from retail_mart.llm.embedding_dedup import cluster_embeddings, principal_axes
from tests.llm.support import (
    assert_matches_corpus_sql,
    brute_force_components,
    table,
    with_extra_columns,
)
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_query_matches_sql_definition(spark, sample_dir):
    result = queries.embedding_duplicates(spark, sample_dir)
    assert_matches_corpus_sql(result, sample_dir, "embedding_duplicates")


@pytest.mark.parametrize("dimensions", [3, 48])
def test_clusters_near_threshold_match_brute_force(spark, monkeypatch, dimensions):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 40 * dimensions)
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))[rng.zipf(1.5, 300) % 12]
    vectors = centroids + rng.normal(size=centroids.shape) * 0.24
    vectors *= rng.uniform(0.1, 9, (300, 1))
    vectors = np.concatenate([vectors, vectors[[0] * 30 + [1, 2]]])
    ids = (rng.permutation(len(vectors)) - 9).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, components)
    ]
    assert_same_rows(
        cluster_embeddings(table(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA)),
        expected,
    )


def test_handles_edge_case_vectors(spark, as_if_large):
    def vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, (1 - cosine**2) ** 0.5]

    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 0.0]] * 2
    singletons = [
        *enumerate(
            [*invalid, [1.0, 0.0, 0.0], [0.95 - 1e-12, -vector_with_cosine(0.95)[1]]],
            10,
        )
    ]
    duplicates = [
        (1, [1e300, 0.0]),
        *[(2, [1e-300, 0.0])] * 2,
        (3, vector_with_cosine(0.95 + 1e-12)),
    ]
    vectors = table(
        spark, [*duplicates, *singletons, (None, [1.0, 0.0])], VECTORS_SCHEMA
    )
    result = cluster_embeddings(with_extra_columns(vectors, "key kept block"))
    expected = [(n, 3, 1, n == 1) for n, _ in duplicates] + [
        (n, 0, n, True) for n, _ in singletons
    ]
    assert_same_rows(result, expected)


def test_principal_axes_are_orthonormal_and_ordered_by_variance(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 3)) * [1, 9, 3]
    axes = principal_axes(table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 3)
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]
    assert np.allclose(axes.T @ axes, np.eye(3))


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
