from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from aislemap import specs
from aislemap.llm import incidence, jaccard, jobs
from aislemap.llm.arrays import lengths_to_offsets
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force_components(rows, threshold_percent, shingle_size):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for node in component:
            component += set(adjacency[node]) - set(component)
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        results[doc_id, len(shingle_sets[i]), component_id, len(adjacency[i])] += 1
    return results


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate documents by chaining edits, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    shared_words = random_text(seed, 60).split()
    texts = [
        random_text(n, rng.randint(1, 90)).split() + shared_words * (n % 2)
        for n in range(100, 112)
    ]
    for _ in range(260):
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["a", "B", "b", f"w{rng.random()}"], k=1
        )
        texts.append(words[: len(words) - rng.choice([0, 0, 5])] or words)
    texts += rng.choices(texts, k=20)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    return [
        *rows,
        *edge_case_documents(),
        rows[0],
        (None, rows[1][1].upper()),
        (7, "ONE\t"),
    ]


@pytest.mark.parametrize(
    "percent, width, rows_per_block", [(80, 5, 7), (50, 2, 1500), (100, 5, 9)]
)
def test_components_match_brute_force(
    spark, small_blocks, monkeypatch, percent, width, rows_per_block
):
    monkeypatch.setattr(jaccard, "ROWS_PER_BLOCK", rows_per_block)
    rows = make_near_duplicates(percent)
    actual = jaccard.jaccard_components(documents(spark, rows), percent / 100, width)
    assert row_multiset(actual, *RESULT_COLUMNS) == brute_force_components(
        rows, percent, width
    )


def test_sample_corpus_matches_sql_spec(spark, samples):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "documents.parquet")).create_view("documents")
        expected = conn.sql(specs.build_statement("similar_documents")).fetchall()
    assert row_multiset(
        jobs.similar_documents(spark, samples), *RESULT_COLUMNS
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    words = random_text(0, 14).split()
    long_text = random_text(1, 200_000)
    rows = [
        (3, " ".join(words)),
        (5, " ".join(words[:12])),
        (4, " ".join(words[3:])),
        (6, None),
    ]
    rows += [
        (2, long_text + " more"),
        (8, long_text),
        (2, long_text + " more"),
        (7, ""),
        (9, ""),
        (None, long_text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "doc") == {
        (n, "kept"): 1 for n in (2, 3, 4, 6, 7, 9)
    }


def test_overlap_counts_sum_dense_and_sparse_columns(monkeypatch):
    monkeypatch.setattr(incidence, "CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique(rng.zipf(1.2, n) % 900) for n in range(size)] for size in (70, 90)
    )
    ragged = [
        (np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
        for sets in (left, right)
    ]
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert incidence.overlap_counts(*ragged).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_components(documents(spark, [])).collect() == []
