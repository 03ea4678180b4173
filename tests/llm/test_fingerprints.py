from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aislemap.llm import fingerprints as fp
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare_pairs(spark, pairs) -> list:
    pairs_df = spark.createDataFrame(pairs, "text string, b string").withColumn(
        "other", col("b")
    )
    return fp.compare_texts(pairs_df, ["other"]).collect()


def test_similarity_is_exact_for_small_shingle_sets(spark):
    words = random_text(0, 100).split()
    pairs = [
        (" ".join(words[:n]), "\t".join(words[3:60]).upper()) for n in range(1, 100, 7)
    ]
    for row in compare_pairs(spark, pairs):
        a, b = shingles(row.text), shingles(row.b)
        assert row.n_shingles == len(a)
        assert row.other.resemblance == pytest.approx(len(a & b) / len(a | b))
        assert row.other.containment == pytest.approx(len(a & b) / len(a))


def test_estimates_for_large_shingle_sets_are_within_sampling_error(spark):
    texts = [random_text(seed, 9000).split() for seed in range(30)]
    pairs = [(" ".join(w[:6000]), " ".join(w[200 * n :])) for n, w in enumerate(texts)]
    errors = []
    for row in compare_pairs(spark, pairs):
        a, b = shingles(row.text), shingles(row.b)
        expected = 1, len(a & b) / len(a | b), len(a & b) / len(a)
        actual = row.n_shingles / len(a), row.other.resemblance, row.other.containment
        errors.append(np.subtract(actual, expected))
    assert (np.abs(np.mean(errors, axis=0)) < [0.05, 0.02, 0.025]).all()
    assert (np.std(errors, axis=0) < [0.13, 0.05, 0.06]).all()


def test_merged_partial_sketches_match_full_text_sketch(spark):
    words = random_text(0, 120_000).split()
    parts = [(None, " ".join(words[i : i + 504])) for i in range(0, len(words), 500)]
    docs = fp.fingerprint_documents(
        documents(spark, [*parts, (1, " ".join(words)), (2, None)])
    )
    merged = dict(fp.merge_sketches_by_key(docs, ["doc_id"]).collect())
    assert (
        merged[None] == merged[1]
        and len(merged[1]) == fp.SKETCH_SIZE
        and merged[2] == []
    )
    half_sketches = [
        fp.sketch(lit(" ".join(half))) for half in (words[:70_004], words[70_000:])
    ]
    assert spark.range(1).select(fp.merge(*half_sketches)).first()[0] == merged[1]


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    input_df = documents(spark, edge_case_documents()).withColumn("sketch", lit(1))
    docs = fp.fingerprint_documents(input_df)
    rows = docs.withColumn("parsed", fp.from_hex(col("fingerprint"))).collect()
    assert sum(row_multiset(rows, "doc_id").values()) == len(edge_case_documents())
    assert len(row_multiset(rows, "text", "fingerprint")) == len(
        row_multiset(rows, "text")
    )
    for row in rows:
        assert row.parsed == row.sketch == sorted(row.sketch)
        assert (
            (row.fingerprint == "")
            == (row.n_shingles == 0)
            == (not (row.text or "").strip())
        )
    assert "Python" not in docs._jdf.queryExecution().executedPlan().toString()
    assert fp.fingerprint_documents(documents(spark, [])).collect() == []


def test_empty_texts_match_each_other_and_are_contained_in_any_text(spark):
    rows = compare_pairs(spark, [(None, ""), ("", "a b"), ("a b", None)])
    assert [row.other.resemblance for row in rows] == [1, 0, 0]
    assert [row.other.containment for row in rows] == [1, 1, 0]
