"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def build_vectors(edges):
    vectors = defaultdict(Counter)
    for key, feature, value in edges:
        vectors[key][feature] += value
    return vectors


def nearest_neighbours(edges, k=10):
    vectors = build_vectors(edges)
    squared_norms = {
        word: sum(n * n for n in vector.values()) for word, vector in vectors.items()
    }
    rows = []
    for word, word_vector in vectors.items():
        neighbours = []
        for other, other_vector in vectors.items():
            shared = word_vector.keys() & other_vector.keys()
            if shared and other != word:
                dot = sum(word_vector[item] * other_vector[item] for item in shared)
                cosine = round(
                    dot / math.sqrt(squared_norms[word] * squared_norms[other]), 6
                )
                neighbours.append((other, cosine, len(shared)))
        neighbours.sort(key=lambda entry: (-entry[1], entry[0]))
        rows += [
            (word, rank, *entry) for rank, entry in enumerate(neighbours[:k], start=1)
        ]
    return rows


def item_neighbours(edges, k):
    items_by_word = build_vectors(edges)
    words_by_item = build_vectors((i, w, n) for w, i, n in edges)
    rows = []
    for item, words in words_by_item.items():
        max_probs = Counter()
        for word, n in words.items():
            for other, m in items_by_word[word].items():
                prob = n / words.total() * (m / items_by_word[word].total())
                max_probs[other] = max(max_probs[other], prob)
        del max_probs[item]
        rows += [
            (item, *entry)
            for entry in sorted(max_probs.items(), key=lambda e: (-e[1], e[0]))[:k]
        ]
    return rows


def similar_sets(members, threshold=0.5):
    sets = build_vectors((word, item, 1) for word, item in members)
    pairs = [
        (
            a,
            b,
            len(sets[a].keys() & sets[b].keys()) / len(sets[a].keys() | sets[b].keys()),
        )
        for a, b in combinations(sorted(sets), 2)
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


def connected_components(edges):
    neighbours = defaultdict(set)
    for word, item in edges:
        neighbours["word", word].add(("item", item))
        neighbours["item", item].add(("word", word))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        words = [name for kind, name in component if kind == "word"]
        summary = (min(words), len(words), len(component) - len(words))
        rows += [(word, *summary) for word in words]
    return rows


def spread(edges, labels, iterations=10):
    edges = [edge for edge in edges if edge[1] in labels]
    roots = sorted(set(labels.values()))
    seed_scores = {
        item: np.array([float(labels[item] == root) for root in roots])
        for _, item, _ in edges
    }
    items_by_word = build_vectors(edges)
    words_by_item = build_vectors((i, w, n) for w, i, n in edges)

    def weighted_mean(counts, values):
        return sum(n * values[node] for node, n in counts.items()) / sum(
            counts.values()
        )

    item_scores, word_scores = seed_scores, {}
    for _ in range(iterations):
        word_scores = {
            word: weighted_mean(counts, item_scores)
            for word, counts in items_by_word.items()
        }
        item_scores = {
            item: (seed_scores[item] + weighted_mean(counts, word_scores)) / 2
            for item, counts in words_by_item.items()
        }
    return [
        (word, root, float(value))
        for word, vector in word_scores.items()
        for root, value in zip(roots, vector)
        if value > 0
    ]


def position_bias(impressions, iterations=20):
    """Fit a position-based click model to ``key_word, item_id, position, clicked`` rows with EM."""
    pair_counts = Counter(s[:2] for s in impressions)
    position_counts = Counter(s[2] for s in impressions)
    attractiveness, examination = dict.fromkeys(pair_counts, 0.5), dict.fromkeys(
        position_counts, 0.5
    )
    for _ in range(iterations):
        attracted, examined = Counter(), Counter()
        for word, item, position, clicked in impressions:
            e = examination[position]
            a = attractiveness[word, item]
            examined[position] += 1 if clicked else e * (1 - a) / (1 - e * a)
            attracted[word, item] += 1 if clicked else a * (1 - e) / (1 - e * a)
        attractiveness = {
            pair: (1 + attracted[pair]) / (2 + n) for pair, n in pair_counts.items()
        }
        examination = {
            position: (1 + examined[position]) / (2 + n)
            for position, n in position_counts.items()
        }
    clicks = Counter(impression[:2] for impression in impressions if impression[3])
    pairs = [
        (*pair, n, clicks[pair], attractiveness[pair])
        for pair, n in pair_counts.items()
    ]
    return pairs, list(examination.items())


def assert_heavy_hitters(rows, counts, one_in):
    total = sum(counts.values())
    error_bound = total / (2 * one_in)
    assert {row.key_word for row in rows} >= {
        w for w, n in counts.items() if n >= total / one_in
    }
    for row in rows:
        assert row.total_pv == total
        assert (
            counts[row.key_word] >= error_bound
            and abs(row.show_pv - counts[row.key_word]) <= error_bound
        )


def assert_cluster_distances(rows, scores):
    """Check each query's squared distance to its cluster centroid.

    Return the fraction of queries assigned to their nearest centroid and the single-cluster inertia.
    """
    vectors = build_vectors(scores)
    assert sorted(row[:2] for row in rows) == sorted(
        (q, len(v)) for q, v in vectors.items()
    )
    features = sorted({feature for _, feature, _ in scores})
    points = np.array(
        [[vectors[row.term_query][feature] for feature in features] for row in rows],
        float,
    )
    points /= points.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in rows])
    distances = {
        cluster: ((points - points[clusters == cluster].mean(axis=0)) ** 2).sum(axis=1)
        for cluster in set(clusters)
    }
    assigned_distances = np.array(
        [distances[cluster][i] for i, cluster in enumerate(clusters)]
    )
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    is_nearest = assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12
    return is_nearest.mean(), ((points - points.mean(axis=0)) ** 2).sum()


def assert_full_recommendations(rows, edges, k=10):
    clicks_by_word = build_vectors(edges)
    items = {item for _, item, _ in edges}
    recs_by_word = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        recs_by_word[row.key_word].append(row)
    assert recs_by_word.keys() <= clicks_by_word.keys()
    for word, clicked in clicks_by_word.items():
        recs = recs_by_word[word]
        expected_count = min(k, len(items) - len(clicked))
        assert [row.rank for row in recs] == list(range(1, expected_count + 1))
        assert (
            len(({row.item_id for row in recs} & items) - clicked.keys())
            == expected_count
        )
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
