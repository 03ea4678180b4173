"""Tests for date, tokenization, row key and log field functions."""

from __future__ import annotations

import base64

import pytest

from aislemap.functions import days, log_fields, text
from tests.support import make_df


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = make_df(spark, schema, rows).select(expression).collect()
    return {value: result for value, (result,) in zip(inputs, results)}


def test_date_arithmetic_handles_month_ends_and_leap_days():
    assert days.add_days(20240301, -1) == 20240229
    assert days.trailing_days(20240101, 2) == [20231231, 20240101]
    assert days.trailing_days(20240722)[0] == 20240125
    assert days.end_of_day_ms(20240722) == 1721692800000
    with pytest.raises(ValueError):
        days.to_date(20230229)


def test_time_bucket_floors_negative_and_extreme_timestamps(spark):
    timestamps = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    buckets = evaluate(spark, "ts bigint", timestamps, days.time_bucket("ts", 10))
    assert buckets == {ts: ts // 10 for ts in timestamps}


def test_tokenizer_splits_han_characters_and_normalizes_only_case(spark):
    expected = {
        "Red  Ring 奶粉3段": "red ring 奶 粉 3 段",
        "Café\tＡＢ　x🎈y": "café ａｂ x y",
        "!!!": "",
        None: None,
    }
    assert evaluate(spark, "raw string", expected, text.terms("raw")) == expected


def test_is_usable_text_rejects_only_empty_and_literal_null_strings(spark):
    expected = {
        "": False,
        "nUlL": False,
        " ": True,
        "null\n": True,
        "nulls": True,
        None: None,
    }
    assert (
        evaluate(spark, "raw string", expected, text.is_usable_text("raw")) == expected
    )


def test_parse_item_id_accepts_only_ascii_digits(spark):
    invalid_ids = ["", "12.0", "+12", "-1", "12\n", "１２", "9" * 20, None]
    expected = {"12": 12, "0" * 25 + "12": 12, **dict.fromkeys(invalid_ids)}
    assert evaluate(spark, "id string", expected, text.parse_item_id("id")) == expected


def test_row_key_is_base64_without_line_breaks(spark):
    expected = {
        key: base64.b64encode(key.encode()).decode()
        for key in ["奶粉", "a" * 58, "é" * 300]
    }
    assert evaluate(spark, "key string", expected, text.row_key("key")) == expected


@pytest.mark.parametrize("numeric", [False, True])
def test_version_filter_with_string_and_numeric_comparison(spark, numeric):
    expected_by_client = {
        ("android", "4.0"): (False, False),
        ("android", "4.1"): (True, True),
        ("android", "10.0"): (False, True),
        ("android", "v4.2"): (True, False),
        ("android", "5.0-beta"): (True, False),
        ("android", "5.9999999999"): (True, False),
        ("ios", "4"): (False, True),
        ("ios", None): (False, False),
        ("iOS", "5.0"): (False, False),
        (None, "5.0"): (False, False),
    }
    expected = {
        client: results[numeric] for client, results in expected_by_client.items()
    }
    predicate = log_fields.passes_version_gate(numeric)
    assert evaluate(spark, "os string, version string", expected, predicate) == expected
