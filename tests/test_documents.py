"""Tests for writing and validating prediction documents. All are synthetic, many deliberately malformed."""

from __future__ import annotations

import json

from aislemap.operators import documents
from tests.support import DAY, make_df, rows_of

VALID_DOCUMENTS = [
    "{}",
    ' {"other": [1, {"leaf_cate": 2}]}\n',
    '{"leaf_cate": null, "cate2": [], "cate1": [{}]}',
    '{"leaf_cate": [{"id": null, "name": "NULL", "wt_clk": -1, "nm_wt_clk": 1e-3, "more": []}]}',
    '{"le\\u0061f_cate": [{"id": "1"}], "CATE2": 5}',
    '{"cate1": [{"ID": 1, "wt_clk": 123456789012345678901234567890123456789012}]}',
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "NULL",
    "null",
    "[]",
    '"{}"',
    "{} {}",
    "{},{}",
    "{}]",
    "{},5]",
    "{'cate1': []}",
    '{"leaf_cate": [{"id": "1"}], "cate2": [',
    '{"leaf_cate": {}}',
    '{"leaf_cate": ""}',
    '{"leaf_cate": [null]}',
    '{"leaf_cate": [[]]}',
    '{"leaf_cate": ["1"]}',
    '{"leaf_cate": [{"id": 1}]}',
    '{"cate2": [{"name": {}}]}',
    '{"cate2": [{"is_peak": true}]}',
    '{"cate1": [{"wt_clk": "1.5"}]}',
    '{"cate1": [{"wt_clk": NaN}]}',
]


def test_parse_documents_flags_valid_and_malformed_json(spark):
    history_df = make_df(
        spark,
        "serving_history",
        [("key", text, DAY) for text in VALID_DOCUMENTS + MALFORMED_DOCUMENTS],
    )
    actual = dict(
        rows_of(documents.parse_documents(history_df), "cate_info", "is_valid")
    )
    assert actual == {
        **dict.fromkeys(VALID_DOCUMENTS, True),
        **dict.fromkeys(MALFORMED_DOCUMENTS, False),
    }


def test_document_entries_round_trip(spark):
    entries = [
        ("leaf_cate", 1, "20", '奶"粉', 2.5, 1.0, "A", "N"),
        ("leaf_cate", 2, "10", None, 1e-4, 0.0, "C", "N"),
    ]
    schema = """term_query string, level string, rank int, cate_id string, cate_name string,
                wt_clk double, nm_wt_clk double, cat_lv string, is_peak string"""
    tiers_df = make_df(
        spark, schema, [*[("milk", *entry) for entry in reversed(entries)], ("none",)]
    )
    documents_df = documents.build_prediction_documents(tiers_df).selectExpr(
        "*", f"{DAY} AS pt"
    )
    json_by_key = dict(rows_of(documents_df, "rowkey", "cate_info"))
    assert "奶" in json_by_key["bWlsaw=="]
    assert json.loads(json_by_key["bm9uZQ=="]) == {
        "leaf_cate": [],
        "cate2": [],
        "cate1": [],
    }
    parsed_df = documents.explode_document_entries(
        documents.parse_documents(documents_df)
    )
    assert rows_of(parsed_df) == [("bWlsaw==", DAY, *entry) for entry in entries]
