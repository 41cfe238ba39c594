"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from foliomill.llm import jobs, jobs_sql, neighbours
from foliomill.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from foliomill.llm.neighbours import build_index, search
from tests.llm.made_up import to_sorted_tuples

VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, vector string, lists string, score string"
)


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "y", "z") for row in rows], VECTOR_SCHEMA
    ).coalesce(3)


def brute_force_neighbours(points, query_ids):
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank + 1, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest[:10])
        )


def compute_recall(actual, expected):
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


def test_sample_recall_is_at_least_90_percent(spark, sample, sql):
    expected = list(zip(*sql(jobs_sql.EXACT_NEIGHBOURS).to_pydict().values()))
    actual = jobs.nearest_neighbours(spark, sample).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9


@pytest.mark.parametrize("spread", [0, 4], ids=["uniform", "clustered"])
def test_search_probes_subset_of_posting_lists_with_high_recall(spark, spread):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(6000, 24))
        + spread * rng.normal(size=(30, 24))[np.arange(6000) % 30]
    )
    vectors = table(spark, list(enumerate(points.tolist())))
    index = build_index(vectors, list_size=32)
    actual = search(index, vectors.where("vec_id % 61 = 0")).collect()
    expected = list(brute_force_neighbours(points, range(0, 6000, 61)))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    assert all(
        row.score == pytest.approx(math.dist(*points[[row.query_id, row.vec_id]]))
        for row in actual
    )
    assert index.postings.count() == 6000 < index.list_sizes.sum()
    assert index.beam < len(index.list_sizes) / 2
    assert index.list_sizes.max() < 4 * index.list_sizes.mean()


def test_tiled_search_over_duplicate_vectors_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_POSTINGS", 40)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 25)
    monkeypatch.setattr(neighbours, "LONG_LIST", 40)
    points = np.random.default_rng(2).normal(size=(900, 6))
    points[::3] = points[0]
    vectors = table(spark, list(enumerate(points.tolist())))
    actual = search(build_index(vectors, list_size=32), vectors.where("vec_id % 9 = 0"))
    assert sorted(actual.collect()) == list(
        brute_force_neighbours(points, range(0, 900, 9))
    )


def test_batched_search_of_long_posting_list_is_exact(spark):
    points = np.random.default_rng(4).integers(1, 6, size=(3000, 5)) + 1e6
    vectors = table(spark, list(enumerate(points.tolist())))
    actual = search(
        build_index(vectors, list_size=3000), vectors.where("vec_id % 2 = 0")
    )
    assert sorted(actual.collect()) == list(
        brute_force_neighbours(points, range(0, 3000, 2))
    )


def test_search_drops_invalid_and_duplicate_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [0.0, -4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = table(spark, [*rows, *enumerate(invalid_embeddings, 10)])
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]
    assert to_sorted_tuples(search(build_index(vectors), vectors)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert search(build_index(table(spark, rows)), table(spark, rows)).collect() == []


def test_centroid_graph_finds_nearest_centroids():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8000, 12))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 700, rng))
    centroid_ids, _ = graph.nearest(points[:600], 12)
    assert (
        np.mean(
            centroid_ids[:, 0]
            == squared_distances(points[:600], graph.centroids).argmin(axis=1)
        )
        > 0.97
    )
