"""Tests for the click scoring model against hand-calculated expected values."""

from __future__ import annotations

import pytest

from aislemap.functions.days import DAY_MS
from aislemap.operators import events, scoring
from aislemap.operators.scoring import ScoringOptions
from aislemap.plans.predictions import predict_query_categories
from tests.support import (
    DAY,
    MIDNIGHT,
    assert_rows_equal,
    make_categories,
    click,
    make_df,
    item,
    rows_of,
    view,
    write_tables,
)

# All clicks are at or after the end of the day, so each has a decay factor of 0.99.
MILK_CLICKS = [
    click(item="1", ts=MIDNIGHT + 1),
    click(item="2", ts=MIDNIGHT + 2),
    click(item="1", ts=MIDNIGHT + 3),
    click(item="3", user="u2"),
]


def shop(data_dir, log):
    items = [item(1, 100), item(2, 101), item(3, 11)]
    return write_tables(
        data_dir,
        search_log=log,
        item_snapshot=items,
        category_snapshot=make_categories(),
    )


def leaf_scores(predictions):
    return predictions.filter("level = 'leaf_cate'").select(
        "term_query", "cate_id", "wt_clk"
    )


def test_search_clicks_keeps_only_qualifying_events(spark):
    log = [
        click(None, kv={"keyWord": " later key "}),
        click(" ", kv={"key_word": "hidden by a blank"}),
        click("no item", item=""),
        click("blank item", item=" "),
        click("no visitor", imei=None),
        click("too old", os="android", version="4.0"),
        click("elsewhere", kv={"page": "home"}),
        click("on a list", kv={"page": None, "e_name": "分类搜索结果页_商品list_点击"}),
        click(
            "on a viewed list",
            kv={"page": None, "e_name": "分类搜索结果页_商品list_曝光"},
        ),
        view("only viewed"),
    ]
    clicks = events.search_clicks(make_df(spark, "search_log", log))
    assert rows_of(clicks, "key_word", "item_id", "raw_uid") == [
        ("blank item", "", "u1"),
        ("later key", "1", "u1"),
        ("no visitor", "1", None),
        ("on a list", "1", "u1"),
    ]


def test_time_decay_decreases_from_099_to_001(spark):
    expected = {
        -5: 0.99,
        0: 0.99,
        30: 0.955358,
        90: 0.5,
        179: 0.010518,
        180: 0.01,
        9999: 0.01,
    }
    clicks = make_df(
        spark, "days int, ts bigint", [(d, MIDNIGHT - d * DAY_MS) for d in expected]
    )
    decays = dict(rows_of(scoring.add_time_decay(clicks, MIDNIGHT), "days", "decay"))
    assert decays == pytest.approx(expected, abs=1e-6)


def test_last_click_bonus_applies_per_day_and_includes_ties(spark):
    log = [
        click(item="early", ts=MIDNIGHT),
        click(item="tied", ts=MIDNIGHT + 1),
        click(item="tied", ts=MIDNIGHT + 1),
        click(item="day before", ts=MIDNIGHT, pt=DAY - 1),
        click(item="timeless", ts=None, user="u2"),
    ]
    weights = scoring.last_click_weights(
        events.search_clicks(make_df(spark, "search_log", log))
    )
    assert_rows_equal(
        scoring.query_item_scores(weights, MIDNIGHT).drop("key_word"),
        [
            ("early", 1, 9.9),
            ("tied", 2, 118.8),
            ("day before", 1, 59.4),
            ("timeless", 1, None),
        ],
    )


def test_predictions_from_four_clicks(spark, tmp_path):
    log = [*MILK_CLICKS, view(), click("never viewed")]
    assert_rows_equal(
        predict_query_categories(spark, shop(tmp_path, log)),
        [
            ("milk", "leaf_cate", 1, 100, "Formula", 69.3, 1.0, "A", "N"),
            ("milk", "leaf_cate", 2, 11, "Diapers", 59.4, 5 / 6, "A", "N"),
            ("milk", "leaf_cate", 3, 101, "Bottles", 9.9, 0.0, "A", "N"),
            ("milk", "cate2", 1, 10, "Feeding", 79.2, 1.0, "A", "N"),
            ("milk", "cate2", 2, 11, "Diapers", 59.4, 0.0, "A", "N"),
            ("milk", "cate1", 1, 1, "Baby", 138.6, 1.0, "A", "Y"),
        ],
    )


def test_custom_dictionary_controls_query_normalization(spark, tmp_path):
    entries = [
        ("1", "1", "milk", "dairy", "dairy:1", DAY),
        ("1", "1", "lait", "dairy", "dairy:1", 20240125),
        ("1", "1", "lait", "aged out", "aged:1", 20240124),
    ]
    data_dir = shop(tmp_path, [click("milk"), click("lait")])
    dictionary = make_df(spark, "query_segments", entries)
    predictions = predict_query_categories(spark, data_dir, dictionary=dictionary)
    assert_rows_equal(leaf_scores(predictions), [("dairy", 100, 118.8)])


@pytest.mark.parametrize(
    ("options", "weight"),
    [
        (ScoringOptions(), (10 + 60) * 2),
        (ScoringOptions(numeric_versions=True), (10 + 60 + 60) * 2),
        (ScoringOptions(null_safe_visitors=True), (60 + 60) * 2),
        (ScoringOptions(weight_by_days=False), 10 + 60),
    ],
)
def test_each_scoring_option_produces_expected_weight(spark, tmp_path, options, weight):
    log = [
        click(user="u1", imei=None),
        click(user="u2", imei=None, ts=MIDNIGHT + 1),
        click(user="u3", version="10.0"),
        view(),
        view(pt=DAY - 1),
    ]
    predictions = predict_query_categories(spark, shop(tmp_path, log), options=options)
    assert_rows_equal(leaf_scores(predictions), [("milk", 100, weight * 0.99)])


def test_last_click_bonus_ignores_null_timestamps(spark):
    without_ts = [
        (visitor, str(n), None) for visitor in (None, "crawler") for n in range(50)
    ]
    with_ts = [(None, "7", 5), (None, "8", 5), (None, "9", 4)]
    clicks = spark.createDataFrame(
        [(20240722, "w", *row) for row in [*without_ts, *with_ts, (None, None, None)]],
        "pt bigint, key_word string, raw_uid string, item_id string, ts bigint",
    )
    weights = scoring.last_click_weights(clicks, base=1, bonus=10).collect()
    bonuses = sorted((row.item_id, row.weight) for row in weights if row.n_clicks == 0)
    assert bonuses == [("7", 10), ("8", 10)]
    assert sum(row.weight for row in weights) == 104 + 20
