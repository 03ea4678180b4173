"""Tests for term dictionaries, phrase matching and TSV serialization."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import split

from aislemap.operators import matching, terms
from aislemap.sources.tsv import format_tsv, parse_tsv
from tests.support import DAY, assert_rows_equal, make_df, rows_of


def corpus(spark, texts):
    return terms.query_corpus(make_df(spark, "key_word string, pt bigint", texts))


def test_term_weights_favor_rare_terms_and_are_computed_per_day(spark):
    texts = [
        ("Red ring", 1),
        ("red red bolt", 1),
        ("!!!", 1),
        ("NULL", 1),
        ("Red ring", 2),
    ]
    assert_rows_equal(
        terms.term_dictionary(corpus(spark, texts)).drop("raw_type", "raw_info"),
        [
            ("Red ring", "red ring", "red:0.4320 ring:0.5680", 1),
            ("red red bolt", "red red bolt", "red:0.6033 bolt:0.3967", 1),
            ("!!!", "", "", 1),
            ("Red ring", "red ring", "red:0.5000 ring:0.5000", 2),
        ],
    )


def test_term_dictionary_accepts_custom_tokenizer(spark):
    dictionary = terms.term_dictionary(
        corpus(spark, [("奶粉|A", 1)]), lambda t: split(t, "[|]")
    )
    assert rows_of(dictionary, "terms", "term_weights") == [
        ("奶粉 A", "奶粉:0.5000 A:0.5000")
    ]


def test_term_weighting_does_not_truncate_long_text(spark):
    words = [f"w{n}" for n in range(20_000)]
    weights = terms.term_weight_rows(
        terms.segment_corpus(corpus(spark, [(" ".join(words), 1)]))
    )
    assert rows_of(weights, "position", "term") == list(enumerate(words, start=1))


def test_brand_split_removes_longest_then_leftmost_alias_once(spark):
    aliases = [(1, "acme"), (2, "ACME!"), (3, "acme-pro"), (4, "zed"), (5, "?")]
    queries = ["zed acme pro cup", "acme cup zed acme", "zed", "acmes"]
    matches = matching.split_brand_queries(
        make_df(spark, "term_query string", zip(queries)),
        make_df(spark, "brand_id bigint, brand_name string", aliases),
    )
    assert rows_of(matches) == [
        ("acme cup zed acme", "acme", 1, 2, "cup zed acme"),
        ("zed", "zed", 4, 1, ""),
        ("zed acme pro cup", "acme pro", 3, 1, "zed cup"),
    ]


def test_title_match_requires_all_tokens_in_same_row(spark):
    titles = [
        (1, "red cup"),
        (1, "Cup, red"),
        (2, "red"),
        (2, "cup"),
        (3, "big red cup"),
    ]
    products = make_df(
        spark, "product_snapshot", [(n, 1, title, 1, DAY) for n, title in titles]
    )
    keywords = make_df(
        spark, "key_word string", zip(["CUP red cup", "red", "red sofa", "???"])
    )
    assert dict(rows_of(matching.count_title_matches(keywords, products))) == {
        "CUP red cup": 2,
        "red": 3,
        "red sofa": 0,
        "???": 0,
    }


@pytest.mark.parametrize("carried_bytes, skipped_terms", [(256, 100), (7, 1), (0, 0)])
def test_title_match_edge_cases_are_independent_of_size_thresholds(
    spark, monkeypatch, carried_bytes, skipped_terms
):
    monkeypatch.setattr(matching, "CARRIED_BYTES", carried_bytes, raising=False)
    monkeypatch.setattr(matching, "SKIPPED_TERMS", skipped_terms, raising=False)
    titles = [
        (1, "red cup"),
        (1, "red cup"),
        (1, "big red cup"),
        (2, "reddish cup,奶粉"),
    ]
    titles += [
        (3, None),
        (4, ""),
        (5, "NULL"),
        (6, ",,"),
        (None, "red cup"),
        (0, "red cup"),
    ]
    products = make_df(
        spark, "product_snapshot", [(n, 1, title, 1, DAY) for n, title in titles]
    )
    expected = [
        ("cup", 2),
        ("cup", 2),
        ("Red,cup", 1),
        ("cup red", 1),
        ("粉奶", 1),
        ("red 奶", 0),
    ]
    expected += [(None, 0), ("", 0), (",", 0), ("null", 0), ("cu", 0), ("cup sofa", 0)]
    keywords = make_df(
        spark, "key_word string", [(keyword,) for keyword, _ in expected]
    )
    assert_rows_equal(matching.count_title_matches(keywords, products), expected)
    without_titles = matching.count_title_matches(keywords, products.limit(0))
    assert_rows_equal(without_titles, [(keyword, 0) for keyword, _ in expected])
    assert matching.count_title_matches(keywords.limit(0), products).isEmpty()


def test_tsv_round_trip_preserves_text(spark, out):
    valid_rows = [(' "quoted" ', "\\N"), ("NULL", ""), ("", "奶粉 🎈")]
    df = make_df(
        spark,
        "a string, b string",
        [*valid_rows, ("x", None), ("x", "a\tb"), ("\r", "y")],
    )
    lines, unexportable = format_tsv(df, ["a", "b"])
    parsed, rejected = parse_tsv(out.text("export").replace(lines).read(), ["a", "b"])
    assert_rows_equal(parsed, [*valid_rows, ("x", "")])
    assert_rows_equal(unexportable, [("x", "a\tb"), ("\r", "y")])
    assert rejected.isEmpty()
