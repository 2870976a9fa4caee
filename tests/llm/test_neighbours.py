"""Tests for Hilbert curve adjacency and for nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm.corpus import create_documents_df
from textduet.llm.hilbert import hilbert_index
from textduet.llm.neighbours import nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("is_clustered", [True, False])
def test_recall_generalizes_beyond_calibration_queries(spark, is_clustered):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 24))
    if is_clustered:
        points = rng.normal(size=(60, 24))[rng.integers(60, size=3000)] + points / 20
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = points.astype(np.float32)
    vectors_df = create_documents_df(spark, enumerate(points), VECTOR_SCHEMA)
    result = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), k=10, calibration_queries=50
    )

    dot_products = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    neighbours = result.neighbours.toPandas().sort_values(["query_id", "rank"])
    np.testing.assert_allclose(
        neighbours.score,
        dot_products[neighbours.query_id, neighbours.vec_id],
        rtol=1e-12,
    )
    assert neighbours["rank"].tolist() == list(range(1, 11)) * 300
    assert neighbours.groupby("query_id").score.is_monotonic_decreasing.all()
    assert (
        neighbours.score >= np.sort(dot_products)[neighbours.query_id, -10] - 1e-9
    ).mean() >= 0.9
    assert result.recall >= 0.96 and (result.window_share < 0.1 or not is_clustered)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = create_documents_df(spark, rows, VECTOR_SCHEMA)
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, 2.0),
    ]
    assert_rows(nearest_neighbours(vectors_df, vectors_df).neighbours, expected)


def test_handles_heavily_duplicated_vector(spark):
    points = np.random.default_rng(4).uniform(-1, 1, (600, 6))
    points[::3] = 1.1
    vectors_df = create_documents_df(spark, enumerate(points), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (3, 597)"), k=3
    ).neighbours
    assert_rows(
        neighbours_df.drop("score"),
        [(3, 1, 0), (3, 2, 6), (3, 3, 9), (597, 1, 0), (597, 2, 3), (597, 3, 6)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = create_documents_df(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).neighbours.count() == 0
