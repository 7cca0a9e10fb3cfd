"""Tests for graph-based nearest neighbour search, compared with brute force."""

import math

import numpy as np
import pytest

from civicmart.llm import neighbours
from civicmart.llm.neighbours import build_index, measure_recall, search_index
from civicmart.llm.proximity_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    prune_neighbours,
)
from tests.rows import create_df, to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard string, score string"


def table(spark, rows):
    return create_df(spark, VECTOR_SCHEMA, [(*row, "clash", "clash") for row in rows])


@pytest.mark.parametrize("alpha, kept", [(1.0, [1, 3, -1]), (1.2, [1, 3, 4])])
def test_pruning_drops_occluded_points_and_higher_alpha_keeps_long_edges(alpha, kept):
    points = np.array([[0.0], [1.0], [2.0], [-3.0], [10.0]])
    candidates = np.array([[4, 3, 2, -1, 1]])
    assert prune_neighbours(
        points, np.array([0]), candidates, GraphSettings(3, alpha=alpha)
    ).tolist() == [kept]


def test_every_node_is_reachable_in_low_degree_graph():
    points = np.random.default_rng(0).normal(size=(300, 8))
    graph = build_graph(points, GraphSettings(degree=2))
    [reached_nodes], _ = beam_search(points, graph, points[:1], width=300)
    assert graph.shape == (300, 3) and sorted(reached_nodes) == [*range(300)]


def test_recall_stays_high_with_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 40)
    points = np.random.default_rng(1).normal(size=(6000, 32)).astype(np.float32)
    points[::3] = points[0] + 0.01 * points[::3]
    vectors = table(spark, enumerate(points.tolist()))
    index = build_index(vectors, shard_rows=3000)
    assert index.selectExpr("explode(vec_ids)").distinct().count() == len(points)

    result = (
        search_index(index, vectors.where("vec_id % 100 = 0"))
        .toPandas()
        .sort_values("rank")
    )
    hits = 0
    for query_id, matches in result.groupby("query_id"):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        assert (
            matches["rank"].tolist() == [*range(1, 11)]
            and matches.score.is_monotonic_increasing
        )
        assert matches.score.tolist() == pytest.approx(
            distances[matches.vec_id], rel=1e-12
        )
        hits += len({*matches.vec_id} & {*np.argsort(distances)[1:11]})
    assert hits >= 0.95 * 600


def test_measured_recall_matches_brute_force_on_low_degree_graph(spark):
    points = np.random.default_rng(2).normal(size=(600, 24)).astype(np.float32)
    vectors = table(spark, enumerate(points.tolist()))
    index = build_index(vectors, shard_rows=300, settings=GraphSettings(degree=2))
    queries = vectors.where("vec_id % 10 = 0")
    ground_truth = np.linalg.norm(
        points.astype(float)[:, None] - points, axis=2
    ).argsort()[:, 1:6]
    result = to_sorted_tuples(
        search_index(index, queries, k=5, beam=6), "query_id", "vec_id"
    )
    recall = sum(vec_id in ground_truth[query_id] for query_id, vec_id in result) / 300
    assert 0 < recall < 0.9 and measure_recall(index, queries, k=5, beam=6) == recall


def test_search_returns_k_distinct_ids_when_one_id_has_many_vectors(spark):
    rows = [
        (0, [1.0]),
        *((1, [2 + n / 100]) for n in range(100)),
        (2, [4.0]),
        (3, [5.0]),
    ]
    result = search_index(build_index(table(spark, rows)), table(spark, rows[:1]), k=3)
    assert to_sorted_tuples(result) == [(0, 1, 1, 1.0), (0, 2, 2, 3.0), (0, 3, 3, 4.0)]


def test_search_breaks_ties_by_smallest_id(large_spark):
    vectors = table(large_spark, [(n, [1.0, 2.0]) for n in range(500)])
    result = search_index(
        build_index(vectors, shard_rows=200), vectors.where("vec_id = 1"), k=3
    )
    assert to_sorted_tuples(result) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(0, [1.0, 1.0]), *[(1, [4.0, 5.0])] * 2, (2, [1.0, 2.0]), (2, [9.0, 9.0])]
    vectors = table(spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)])
    result = search_index(build_index(vectors), vectors.where("vec_id not in (1, 2)"))
    assert to_sorted_tuples(result) == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]


def test_handles_empty_index(spark):
    index = build_index(table(spark, []))
    queries = table(spark, [(0, [1.0])])
    assert (
        not search_index(index, queries).collect()
        and measure_recall(index, queries) == 1
    )
