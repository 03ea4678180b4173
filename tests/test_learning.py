"""Tests for the models, using small inputs with known expected results."""

from __future__ import annotations

import pytest

from aislemap.learning import (
    classifier,
    click_model,
    clustering,
    position_bias,
    recommendation,
    segmentation,
    vocabulary,
)
from aislemap.sources.scratch import materialize
from tests import brute_force
from tests.support import DAY, assert_rows_equal, make_df, item, rows_of

EXAMPLE_SCHEMA = "product bigint, terms string, label bigint"
SLOT_SCHEMA = "key_word string, item_id string, position int, clicked boolean"
EDGE_SCHEMA = "key_word string, item bigint, n_clicks bigint"


def make_slots_df(spark, slots):
    return make_df(spark, SLOT_SCHEMA, slots).selectExpr("*", "1L AS n_slots")


def test_cross_predict_matches_retraining_without_held_out_group(spark):
    held_out_rows = [(1, "red cup lid", 10), (1, "cup only here", 20), (1, "lid", 30)]
    other_rows = [
        (2, "red cup", 10),
        (3, "red sofa", 20),
        (4, "sofa", 20),
        (5, "cup", None),
    ]
    examples_df = make_df(spark, EXAMPLE_SCHEMA, held_out_rows + other_rows)
    result_df = classifier.cross_predict(
        examples_df, "product", classifier.train(examples_df)
    )
    retrained_model = classifier.train(make_df(spark, EXAMPLE_SCHEMA, other_rows))
    expected = rows_of(
        classifier.predict(
            make_df(spark, EXAMPLE_SCHEMA, held_out_rows), retrained_model
        )
    )
    assert_rows_equal(result_df.filter("product = 1"), expected)
    assert [row[3] for row in expected] == [10, 20, 10]


def test_cross_predict_returns_null_for_only_labelled_example(spark):
    examples_df = make_df(spark, EXAMPLE_SCHEMA, [(1, "cup", 10), (2, "new", None)])
    result_df = classifier.cross_predict(
        examples_df, "product", classifier.train(examples_df)
    )
    assert rows_of(result_df, "product", "predicted", "confidence") == [
        (1, None, None),
        (2, 10, 1.0),
    ]


def test_classifier_retains_rare_labels_and_all_product_titles(spark):
    examples = [*((n, "cup", 10) for n in range(49)), (49, "cup", 20), (49, "mug", 20)]
    model = dict(
        classifier.train(make_df(spark, EXAMPLE_SCHEMA, examples))
        .drop("total")
        .collect()
    )
    assert (model["cup"], model["mug"]) == ({10: 49, 20: 1}, {20: 1})


def test_attach_labels_accepts_only_token_regroupings(spark):
    labels = [
        "ab 奶粉",
        "ab奶 粉",
        "a b 奶粉",
        "ab  奶粉",
        "ab 奶粉 ",
        " ab 奶粉",
        "AB 奶粉",
        "ab 奶",
    ]
    texts_df = make_df(
        spark,
        "raw_text string, terms string",
        [(label, "ab 奶 粉") for label in labels],
    )
    segments_df = make_df(
        spark, "query_segments", [("1", "1", text, text, "", DAY) for text in labels]
    )
    accepted_df = segmentation.attach_labels(texts_df, segments_df).filter(
        "label IS NOT NULL"
    )
    assert rows_of(accepted_df, "label") == [("ab 奶粉",), ("ab奶 粉",)]


def test_lexicon_segments_unseen_text_and_excludes_held_out_example(spark):
    held_out_row = ("甲 乙 丙 丁 戊", "甲乙丙丁戊")
    other_rows = [
        ("奶 粉 x", "奶粉 x"),
        ("纸 尿 裤 奶 粉", "纸尿裤 奶粉"),
        ("丁 戊", "丁戊"),
    ]
    schema = "terms string, label string"
    model = segmentation.train(make_df(spark, schema, [held_out_row, *other_rows]))
    texts_df = make_df(
        spark, "terms string", [("y 奶 粉 纸 尿 裤",), (held_out_row[0],)]
    )
    assert rows_of(segmentation.segment(texts_df, model), "words") == [
        ("y 奶粉 纸尿裤",),
        (held_out_row[1],),
    ]
    held_out_df = segmentation.segment_held_out(
        make_df(spark, schema, [held_out_row]), model
    )
    assert rows_of(held_out_df) == [(held_out_row[0], "甲乙丙 丁戊")]


def test_segmenter_preserves_known_words_of_any_length(spark):
    han_word = "甲乙丙丁戊己庚"
    mixed_word = "pro一二三四五六七八九十max"
    labels_df = make_df(
        spark, "raw_text string", [(han_word,), (mixed_word,), ("奶粉",)]
    )
    model = segmentation.train(segmentation.examples_from_names(labels_df))
    texts = [
        " ".join(f"奶粉{han_word}奶粉"),
        f"pro {' '.join(mixed_word[3:-3])} max 奶 粉",
        "",
    ]
    segmented_df = segmentation.segment_terms(
        make_df(spark, "terms string", zip(texts)), model
    )
    assert rows_of(segmented_df) == [
        ("",),
        (f"{mixed_word} 奶粉",),
        (f"奶粉 {han_word} 奶粉",),
    ]


def test_boundary_agreement_counts_token_boundaries(spark):
    predicted_df = make_df(
        spark, "query_segments", [("3", "", "ab奶粉罐", "ab 奶 粉罐", "", DAY)]
    )
    reference_df = make_df(
        spark, "query_segments", [("3", "", "ab奶粉罐", "ab 奶粉 罐", "", DAY)]
    )
    agreement_df = segmentation.boundary_agreement(
        predicted_df, segmentation.labelled_texts(reference_df)
    )
    assert_rows_equal(agreement_df, [(1, 3, 1 / 3)])


@pytest.mark.parametrize("n_slots", [0, 60])
def test_position_bias_matches_brute_force(spark, n_slots):
    slots = [
        (f"w{n % 2}", f" {n % 5}", 1 + n % 3 * 200, n % 7 == 0) for n in range(n_slots)
    ]
    results = position_bias.fit_position_bias(make_slots_df(spark, slots), iterations=3)
    for actual, expected in zip(
        results, brute_force.position_bias(slots, iterations=3)
    ):
        assert_rows_equal(actual, expected)


def test_click_model_uses_position_and_item_and_handles_unseen_values(spark):
    training_slots = [
        ("w", "1", 1, True),
        ("w", "2", 1, False),
        ("w", "2", 2, False),
    ] * 200
    items_df = make_df(spark, "item_snapshot", [item(1, 5), item(2, 6)])
    model = click_model.train(make_slots_df(spark, training_slots), items_df)
    test_df = make_slots_df(spark, [*training_slots[:3], ("x", "junk", 99, False)])
    predictions = rows_of(click_model.predict(test_df, items_df, model))
    p_clicked, p_unclicked, p_lower_position, p_unseen = [
        row[-1] for row in predictions
    ]
    assert 1 > p_clicked > p_unseen > p_unclicked > p_lower_position > 0
    assert p_unseen == pytest.approx(201 / 602)


def test_high_click_probabilities_do_not_saturate(spark):
    training_slots = [
        ("w", item_id, 1, n > cutoff)
        for item_id, cutoff in [("1", 1), ("2", 30)]
        for n in range(2000)
    ]
    items_df = make_df(spark, "item_snapshot", [item(1, 5), item(2, 6)])
    model = click_model.train(
        make_slots_df(spark, training_slots + [("w", "3", 1, False)] * 2000), items_df
    )
    predictions_df = click_model.predict(
        make_slots_df(spark, [training_slots[0], training_slots[-1]]), items_df, model
    )
    (_, p_highest), (_, p_second_highest) = rows_of(
        predictions_df, "item_id", "probability"
    )
    assert 1 > p_highest > p_second_highest > 0.95


@pytest.mark.parametrize("n_categories", [0, 1, 3])
def test_clustering_handles_fewer_distinct_queries_than_clusters(spark, n_categories):
    scores = [
        (f"q{cid} {n}", "cate2", cid, n + 1.0)
        for cid in range(n_categories)
        for n in (0, 1)
    ]
    schema = "term_query string, level string, cate_id bigint, click_score double"
    assignments_df, centroids_df = clustering.cluster_query_intents(
        make_df(spark, schema, scores)
    )
    assert rows_of(assignments_df, "distance") == [(0.0,)] * len(scores)
    assert rows_of(centroids_df, "cate_id", "share") == [
        (cid, 1.0) for cid in range(n_categories)
    ]


def test_recommendations_prefer_neighbours_and_fall_back_to_popular_items(spark):
    edges = [("a", 1, 1), ("b", 1, 1), ("b", 2, 1), ("c", 3, 99)]
    edges += [("wide", n, 1) for n in range(10, 1500)]
    clicks_df = make_df(spark, EDGE_SCHEMA, edges)
    model = recommendation.item_neighbours(clicks_df), recommendation.item_popularity(
        clicks_df
    )
    rows = recommendation.recommend(clicks_df, *model).collect()
    brute_force.assert_full_recommendations(rows, edges)
    assert [row.item_id for row in sorted(rows)[:3]] == [2, 3, 10]


def test_reachable_items_rank_above_popular_items(spark):
    """The keyword already has clicks on its items' 20 nearest neighbours; item 101 is two hops away."""
    edges = [("own", n, 50) for n in range(30)] + [("other", 999, 10_000)]
    edges += [("near", 0, 1), ("near", 100, 1), ("far", 100, 1), ("far", 101, 1)]
    clicks_df = make_df(spark, EDGE_SCHEMA, edges)
    neighbours_df = materialize(recommendation.item_neighbours(clicks_df))
    model = neighbours_df, recommendation.item_popularity(clicks_df)
    result_df = recommendation.recommend(clicks_df, *model, k=3).filter(
        "key_word = 'own'"
    )
    assert rows_of(result_df, "rank", "item_id") == [(1, 100), (2, 101), (3, 999)]


def test_title_words_cover_all_product_titles(spark):
    products_df = make_df(
        spark, "product_snapshot", [(1, 5, "apple", 1, DAY), (1, 5, "sofa", 1, DAY)]
    )
    words_df = vocabulary.title_words(
        products_df, make_df(spark, "term_query string", [("apple sofa",)])
    )
    assert sorted(words_df.first().title_words) == ["apple", "sofa"]


@pytest.fixture
def couch_shop(spark):
    """Return queries and clicked titles where 'couch' and 'cheap sofa' lead to the same three sofas."""
    titles = ["Red sofa", "blue SOFA", "沙发sofa"]
    queries_df = make_df(
        spark,
        "key_word string, term_query string",
        [(text, text) for text in ("couch", "cheap sofa", "cheap lamp", "red 沙发")],
    )
    products = [(n, 5, title, 1, DAY) for n, title in enumerate(titles, start=1)]
    words_df = vocabulary.title_words(
        make_df(spark, "product_snapshot", products), queries_df
    )
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [(keyword, n, 10) for keyword in ("couch", "cheap sofa") for n in (1, 2, 3)],
    )
    items_df = make_df(
        spark, "item_snapshot", [item(n, 5, product=n) for n in (1, 2, 3)]
    )
    return queries_df, vocabulary.clicked_titles(
        edges_df, queries_df, items_df, words_df
    )


def test_term_weights_favour_clicked_title_terms_and_generalize_to_unclicked_queries(
    couch_shop,
):
    weight_rows = rows_of(
        vocabulary.learn_term_weights(*couch_shop), "term_query", "term", "weight"
    )
    weights = {(query, term): weight for query, term, weight in weight_rows}
    assert weights["cheap sofa", "sofa"] > 0.95
    assert weights["cheap lamp", "lamp"] > weights["cheap lamp", "cheap"]
    assert weights["couch", "couch"] == 1


def test_click_synonyms_exclude_terms_that_cooccur_in_queries(spark, couch_shop):
    empty_swaps_df = make_df(spark, "term string, synonym string, n_swaps bigint", [])
    result_df = vocabulary.learn_click_synonyms(couch_shop[1], empty_swaps_df)
    assert rows_of(result_df, "term", "synonym") == [("couch", "sofa")]


def test_brand_synonyms_exclude_product_line_names(spark):
    words = [["acme"]] * 4 + [["艾美"], ["艾美", "turbo"], ["艾美", "turbo"]]
    titles_df = make_df(
        spark, "product_id bigint, title_words array<string>", enumerate(words, start=1)
    )
    items_df = make_df(
        spark, "item_snapshot", [item(n, 5, product=n) for n in range(1, 8)]
    )
    result_df = vocabulary.learn_brand_synonyms(
        vocabulary.learn_brand_names(titles_df, items_df), titles_df
    )
    assert rows_of(result_df, "term", "synonym") == [("艾美", "acme")]
