"""Tests that jobs shuffle their input rows rather than the much larger fan-out.

All test data is synthetic.
"""

from __future__ import annotations

import re

import pytest

from aislemap.learning import classifier
from aislemap.operators import attribution, events, matching, terms
from aislemap.plans.query_text import best_query_leaves, term_category_affinity
from tests.support import (
    DAY,
    MINUTE,
    make_categories,
    click,
    make_df,
    rows_of,
    view,
    write_tables,
)


@pytest.fixture
def spark(spark):
    """Return a session with automatic broadcast joins disabled, so small test data is shuffled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffled_mb(capsys):
    """Return a function that executes a DataFrame and sums its uncompressed shuffle sizes in MB."""

    def measure_shuffle_mb(df):
        df.collect()
        df.explain("formatted")
        stage_pattern = (
            r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)"
        )
        sizes = re.findall(stage_pattern, capsys.readouterr().out)
        assert sizes
        return (
            sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes) / 1e6
        )

    return measure_shuffle_mb


def test_classifier_avoids_shuffling_common_features_per_text(spark, shuffled_mb):
    examples_df = spark.range(4000).selectExpr(
        "id", "concat('new sale w', id % 500) AS terms", "id % 500 AS label"
    )
    result_df = classifier.cross_predict(
        examples_df, "id", classifier.train(examples_df)
    )
    assert shuffled_mb(result_df) < 15
    assert rows_of(result_df, "id", "predicted") == [(n, n % 500) for n in range(4000)]


def test_affinity_prediction_avoids_shuffling_common_terms_per_query(
    spark, shuffled_mb
):
    queries_df = spark.range(3000).selectExpr("concat('sale w', id) AS term_query")
    affinity_df = spark.range(500).selectExpr(
        "'sale' AS term", "id AS cid", "id / 1000 AS share"
    )
    result_df = matching.predict_categories_by_affinity(queries_df, affinity_df)
    assert shuffled_mb(result_df) < 5
    expected_top_k = [(1, 499, 0.2495, 1), (2, 498, 0.249, 1), (3, 497, 0.2485, 1)]
    assert rows_of(result_df.drop("term_query")) == sorted(expected_top_k * 3000)


def test_affinity_prediction_considers_all_leaves_tied_after_rounding(spark):
    affinity_df = spark.range(5).selectExpr(
        "'a' AS term", "id AS cid", "0.2D + id * 1e-9 AS share"
    )
    queries_df = spark.sql("SELECT explode(array('a', 'unknown')) AS term_query")
    assert rows_of(
        matching.predict_categories_by_affinity(queries_df, affinity_df, k=1)
    ) == [("a", 1, 0, 0.2, 1)]


def long_lists(spark):
    """Build a log of 300-item result lists, each with a click at position 8 after 20 minutes."""
    ids = ",".join(map(str, range(300)))
    timestamps = range(-250 * MINUTE, 250 * MINUTE, 5 * MINUTE)
    log = [view(ids=ids, ts=ts, user=str(ts)) for ts in timestamps]
    log += [click(item="7", ts=ts + 20 * MINUTE, user=str(ts)) for ts in timestamps]
    return make_df(spark, "search_log", log)


def test_click_attribution_avoids_shuffling_every_impression(spark, shuffled_mb):
    result_df = attribution.attribute_clicks(events.search_activity(long_lists(spark)))
    assert shuffled_mb(result_df) < 0.5
    assert (
        rows_of(result_df.selectExpr("ts - show_ts", "position"))
        == [(20 * MINUTE, 8)] * 100
    )


def test_term_weighting_avoids_shuffling_every_token(spark, shuffled_mb, monkeypatch):
    monkeypatch.setattr(terms, "BLOCK_TEXTS", 100, raising=False)
    common_terms = [f"w{n}" for n in range(50)]
    texts_df = spark.range(1000).selectExpr(
        f"concat(id, ' {' '.join(common_terms)}') AS key_word", "1L pt"
    )
    segmented_df = terms.segment_corpus(terms.query_corpus(texts_df))
    assert shuffled_mb(terms.weight_terms(segmented_df)) < 3
    doc_frequencies = rows_of(
        terms.term_weight_rows(segmented_df).select("term", "df").distinct()
    )
    assert doc_frequencies == sorted(
        [(str(n), 1) for n in range(1000)] + [(term, 1000) for term in common_terms]
    )


def test_click_position_rates_avoid_shuffling_result_slots(spark, shuffled_mb):
    rates_df = attribution.click_position_rates(
        attribution.build_result_slots(long_lists(spark))
    )
    assert shuffled_mb(rates_df) < 1
    expected = [(position, 100, 100 * (position == 8)) for position in range(1, 301)]
    assert rows_of(rates_df, "position", "n_slots", "n_clicked") == expected


def test_best_query_leaves_avoids_shuffling_every_candidate(
    spark, shuffled_mb, tmp_path
):
    leaf_ids = range(1, 501)
    data_dir = write_tables(
        tmp_path,
        search_log=[view(f"sale w{n}") for n in range(3000)],
        category_snapshot=make_categories(
            [(cid, f"Leaf {cid}", 0) for cid in leaf_ids]
        ),
        product_snapshot=[
            (n, cid, "sale", 1, DAY) for n, cid in enumerate([*leaf_ids, 77], start=1)
        ],
    )
    result_df = best_query_leaves(spark, data_dir)
    assert shuffled_mb(result_df) < 5
    assert rows_of(result_df, "cid", "source") == [(77, "titles")] * 3000


def title_matches(spark, keywords, titles):
    products = [(n, 1, title, 1, DAY) for n, title in enumerate(titles, start=1)]
    return matching.count_title_matches(
        make_df(spark, "key_word string", zip(keywords)),
        make_df(spark, "product_snapshot", products),
    )


def test_title_matching_avoids_shuffling_unmatched_titles_per_keyword(
    spark, shuffled_mb
):
    titles = [" ".join(f"{prefix}{n}" for n in range(20)) for prefix in "ab"] * 500
    unmatched_keywords = [f"a{m} b{n}" for m in range(20) for n in range(20)]
    result_df = title_matches(spark, [*unmatched_keywords, "a7 a3"], titles)
    assert shuffled_mb(result_df) < 5
    assert dict(rows_of(result_df)) == {
        **dict.fromkeys(unmatched_keywords, 0),
        "a7 a3": 500,
    }


def test_title_matching_avoids_replicating_long_title_per_token(spark, shuffled_mb):
    words = [f"w{n}" for n in range(2000)]
    result_df = title_matches(spark, words, [" ".join(words)])
    assert shuffled_mb(result_df) < 5
    assert dict(rows_of(result_df)) == dict.fromkeys(words, 1)


def max_aggregate_groups(plan):
    """Return the largest output row count of any aggregate node in an executed plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return max_aggregate_groups(plan.executedPlan())
    if name.endswith("QueryStage"):
        return max_aggregate_groups(plan.plan())
    n_groups = (
        plan.metrics().apply("numOutputRows").value()
        if name.endswith("Aggregate")
        else 0
    )
    return max(
        [
            n_groups,
            *(max_aggregate_groups(children.apply(n)) for n in range(children.size())),
        ]
    )


def test_title_term_counts_avoid_one_group_per_token_occurrence(spark, tmp_path):
    title = " ".join(f"w{n}" for n in range(50))
    data_dir = write_tables(
        tmp_path,
        search_log=[view("w7")],
        category_snapshot=make_categories([(1, "Small", 0), (2, "Large", 0)]),
        product_snapshot=[
            (n, 1 if n <= 100 else 2, title, 1, DAY) for n in range(1, 2001)
        ],
    )
    result_df = best_query_leaves(spark, data_dir)
    assert result_df.collect() == [("w7", 2, "titles")]
    assert (
        0 < max_aggregate_groups(result_df._jdf.queryExecution().executedPlan()) <= 2000
    )


def test_product_with_multiple_titles_counts_once_per_term_and_leaf(spark, tmp_path):
    multi_title_rows = [
        (1, 1, "red cup"),
        (1, 1, "red cup"),
        (1, 1, "Red mug red"),
        (1, 2, "red"),
    ]
    other_rows = [
        (2, 2, "red"),
        (3, 2, "red"),
        (4, 99, "cup"),
        (5, None, "cup"),
        (None, 2, "cup"),
    ]
    data_dir = write_tables(
        tmp_path,
        category_snapshot=make_categories([(1, "Cups", 0), (2, "Paints", 0)]),
        product_snapshot=[(*row, 1, DAY) for row in multi_title_rows + other_rows],
    )
    assert rows_of(term_category_affinity(spark, data_dir)) == [
        ("cup", 1, 1, 1.0, 4.0),
        ("mug", 1, 1, 1.0, 4.0),
        ("red", 1, 1, 0.25, 1.0),
        ("red", 2, 3, 0.75, 1.0),
    ]
