"""Tests comparing similarity joins and graph algorithms with brute-force implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aislemap.learning import recommendation
from aislemap.operators import click_graph, components, similarity
from tests import brute_force
from tests.support import assert_rows_equal, make_df, rows_of

EDGE_SCHEMA = "key_word string, item bigint, n_clicks bigint"
LINK_SCHEMA = "key_word string, item bigint"


def skewed_edges(seed):
    """Generate edges skewed to a few popular items, with many duplicate vectors and similarity ties."""
    rng = random.Random(seed)
    click_counts = {
        (f"w{keyword_id:03d}", int(rng.paretovariate(0.5))): rng.choice(
            [1, 1, 1, 2, 3, 40, 5000]
        )
        for keyword_id in range(250)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 30]))
    }
    tied_edges = [
        (f"t{keyword_id:03d}", item, 1)
        for keyword_id in range(40)
        for item in (1, 2, -keyword_id)
    ]
    return [(*pair, n) for pair, n in click_counts.items()] + tied_edges


@pytest.mark.parametrize(("seed", "rare_limit", "k"), [(1, 0, 3), (2, 6, 10)])
def test_pruning_popular_items_preserves_nearest_neighbours(spark, seed, rare_limit, k):
    edges = skewed_edges(seed)
    result_df = similarity.nearest_keywords(
        make_df(spark, EDGE_SCHEMA, edges), k, rare_limit
    )
    assert_rows_equal(result_df, brute_force.nearest_neighbours(edges, k))


@pytest.mark.parametrize(
    ("seed", "rare_limit", "threshold"), [(3, 0, 0.3), (4, 6, 0.5)]
)
def test_pruning_popular_items_preserves_similar_sets(
    spark, seed, rare_limit, threshold
):
    members = [edge[:2] for edge in skewed_edges(seed)]
    result_df = similarity.similar_sets(
        make_df(spark, LINK_SCHEMA, members), threshold, rare_limit
    )
    assert_rows_equal(result_df, brute_force.similar_sets(members, threshold))


def test_minhash_has_high_recall_with_few_candidates(spark, monkeypatch):
    """Every item is a hot key, so a self-join on item would produce 7 million keyword pairs."""
    rng = random.Random(0)
    item_sets = [rng.sample(range(100), 10) for _ in range(3000)]
    overlap_specs = [(n, overlap) for n in range(300) for overlap in (7, 10, 10)]
    item_sets += [
        [*item_sets[n][:overlap], *range(100, 110 - overlap)]
        for n, overlap in overlap_specs
    ]
    members = [
        (f"w{n:04d}", item) for n, items in enumerate(item_sets) for item in items
    ]
    candidate_dfs = []
    original_band_candidates = similarity.band_candidates
    monkeypatch.setattr(similarity, "PACK_SIZE", 4)
    monkeypatch.setattr(
        similarity,
        "band_candidates",
        lambda *args: candidate_dfs.append(original_band_candidates(*args))
        or candidate_dfs[0],
    )
    actual_pairs = rows_of(
        similarity.likely_similar_sets(make_df(spark, LINK_SCHEMA, members))
    )

    incidence_matrix = np.array(
        [np.isin(range(103), items) for items in item_sets], np.float32
    )
    intersection_sizes = np.triu(incidence_matrix @ incidence_matrix.T, 1).astype(int)
    exact_pairs = {
        (
            f"w{a:04d}",
            f"w{b:04d}",
            intersection_sizes[a, b] / (20 - intersection_sizes[a, b]),
        )
        for a, b in np.argwhere(intersection_sizes >= 7)
    }
    assert (
        {pair for pair in exact_pairs if pair[2] == 1}
        <= set(actual_pairs)
        <= exact_pairs
    )
    assert len(actual_pairs) == len(set(actual_pairs)) > 0.97 * len(exact_pairs)
    assert candidate_dfs[0].count() < 400_000


def test_item_neighbours_match_brute_force(spark):
    edges = skewed_edges(seed=5)
    result_df = recommendation.item_neighbours(make_df(spark, EDGE_SCHEMA, edges), k=3)
    assert_rows_equal(result_df, brute_force.item_neighbours(edges, k=3))


def test_connected_components_merge_long_chains_and_hubs_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain = [(f"chain {n}", item) for n in range(300) for item in (n, n + 1)]
    hubs = [(f"fan {n}", 1000) for n in range(50)] + [
        ("wide", 2000 + n) for n in range(50)
    ]
    edges = [*chain, *hubs, ("1000", 3000)]
    result_df = click_graph.keyword_components(
        make_df(small_batch_session, LINK_SCHEMA, edges)
    )
    assert_rows_equal(result_df, brute_force.connected_components(edges))


def test_labels_propagate_one_step_per_iteration(spark):
    edges = [(f"w{n}", item, n + 1) for n in range(6) for item in (n, n + 1)] + [
        ("lost", 99, 1)
    ]
    labels = {0: 7, **dict.fromkeys(range(1, 7), 8)}
    result_df = click_graph.propagate_labels(
        make_df(spark, EDGE_SCHEMA, edges),
        make_df(spark, "item bigint, cate1_id bigint", labels.items()),
        iterations=3,
    )
    assert_rows_equal(result_df, brute_force.spread(edges, labels, iterations=3))


def test_empty_graph_returns_no_rows(spark):
    edges_df = make_df(spark, EDGE_SCHEMA, [])
    labels_df = make_df(spark, "item bigint, cate1_id bigint", [])
    assert click_graph.keyword_components(edges_df.drop("n_clicks")).isEmpty()
    assert click_graph.propagate_labels(edges_df, labels_df).isEmpty()
    assert similarity.nearest_keywords(edges_df).isEmpty()
