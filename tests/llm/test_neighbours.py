from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from aislemap.llm import jobs, neighbours
from aislemap.llm.pruned_graph import build_graph, robust_prune
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k: int = 10
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = (
            n for n in vectors if n != query_id and len(vectors[n]) == len(query)
        )
        distances = sorted(
            (np.sqrt(np.square(vectors[n] - query).sum()), n) for n in candidate_ids
        )
        results += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(distances[:k], 1)
        ]
    return results


def test_recall_on_sample_embeddings_meets_threshold(spark, samples):
    rows = pq.read_table(samples / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"], float) for row in rows}
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 100 == 0])
    actual = jobs.nearest_embeddings(spark, samples).collect()
    hits = {(row.query_id, row.vec_id, row.score) for row in actual}
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, n, score) in hits for query_id, _, n, score in expected])
        >= 0.95
    )


def test_robust_prune_keeps_one_edge_per_direction_unless_alpha_is_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [9, 0], [0, 3], [-5, 0]], float)
    candidates = np.array([[3, 2, 1, -1, 5, 4]])
    assert robust_prune(points, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 4, 5, -1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 4, 5, 3]
    ]


@pytest.mark.parametrize("spread", [0.01, 10.0])
def test_graph_search_recall_on_clustered_and_noisy_data(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 48))[rng.integers(0, 12, 3100)]
    points, queries = np.split(centres + rng.normal(0, spread, centres.shape), [3000])
    graph = build_graph(points, degree=32, width=64, alpha=1.2)
    actual = graph.search(queries, 64)[0][:, :10]
    expected = np.square(points - queries[:, None]).sum(axis=2).argsort(axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) >= 9.5
    assert graph.edges.shape[1] == 32 and len(graph.entries) < 30


def test_handles_ties_duplicates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 5)
    rng = np.random.default_rng(0)
    vectors = {
        n: rng.integers(1, 6, 3) * 1.0 if n % 3 else np.ones(3) for n in range(900)
    }
    vectors |= {
        1000: np.array([1.0, 0]),
        1001: np.array([0, 1e30]),
        1050: np.array([2.0]),
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *([1.0, value, 1.0] for value in (None, np.nan, -np.inf)),
    ]
    rows = [(n, vector.tolist()) for n, vector in vectors.items()]
    rows += [
        *rows[:20],
        (None, [1.0] * 3),
        *((-50 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = documents(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS dimension"
    )
    index = neighbours.build_index(vectors_df, shard_size=250)
    queries = vectors_df.filter("vec_id % 50 = 0")
    assert sorted(n for row in index.collect() for n in row.vec_ids) == sorted(vectors)
    approx_df = neighbours.search_index(index, queries)
    exact_df = neighbours.scan_index(index, queries)
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0])
    assert sorted(approx_df.collect()) == sorted(exact_df.collect()) == expected
    assert (
        neighbours.recall(
            approx_df.filter("rank > 1"), exact_df.filter("query_id < 900")
        )
        == 0.9
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    assert (
        neighbours.search_index(neighbours.build_index(empty_df), empty_df).collect()
        == []
    )
