"""Tests for category grading, profile serialization and query ranking."""

from __future__ import annotations

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemap.operators import grading, profiles, ranking
from tests.support import assert_rows_equal, make_df, rows_of

SCORE_SCHEMA = "term_query string, level string, cate_id bigint, cate_name string, click_score double"

# Each case is (scores, expected entropy grades, expected threshold grades). Lowercase marks a peak.
GRADE_CASES = [
    ([60], "a", "a"),
    ([99, 1], "AA", "aC"),
    ([55, 45], "AA", "AB"),
    ([90, 5, 5], "AAC", "aCC"),
    ([50, 30, 20], "AAA", "ACC"),
    ([10, 10, 10], "AAA", "AAA"),
    ([0.7, 0.2, 0.1], "AAA", "aCC"),
    ([80, 10, 5, 3, 2], "AAABC", "aCCCC"),
    ([4, 1, 1, 1, 1], "AAAAC", "ACCCC"),
    ([9, 3, 3, 3, *[1] * 9], "AAAAAAAAABBBC", "ACCCC"),
    ([1] * 20, "A" * 15, "AAAAA"),
    ([5, 0.00004, 0, -3, None], "a", "a"),
]


def make_scores_df(spark, score_lists):
    rows = [
        (
            f"q{query_index:02d}",
            "leaf_cate",
            cid,
            f"c{cid}",
            None if score is None else float(score),
        )
        for query_index, scores in enumerate(score_lists)
        for cid, score in enumerate(scores)
    ]
    return make_df(spark, SCORE_SCHEMA, rows)


def collect_graded_lists(tiers_df):
    sorted_rows = sorted(tiers_df.collect(), key=lambda row: (row.term_query, row.rank))
    return [
        list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row.term_query)
    ]


def spell(rows):
    return "".join(
        row.cat_lv.lower() if row.is_peak == "Y" else row.cat_lv for row in rows
    )


@pytest.mark.parametrize(
    ("grader", "column"), [(grading.entropy_tiers, 1), (grading.threshold_tiers, 2)]
)
def test_graders_assign_expected_grades(spark, grader, column):
    tiers_df = grader(make_scores_df(spark, [case[0] for case in GRADE_CASES]))
    assert list(map(spell, collect_graded_lists(tiers_df))) == [
        case[column] for case in GRADE_CASES
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(0.001, 1e9), min_size=1, max_size=20),
        min_size=8,
        max_size=20,
    )
)
def test_entropy_grades_satisfy_invariants(spark, score_lists):
    graded_lists = collect_graded_lists(
        grading.entropy_tiers(make_scores_df(spark, score_lists))
    )
    assert [len(rows) for rows in graded_lists] == [
        min(len(scores), 15) for scores in score_lists
    ]
    for rows in graded_lists:
        grades = [row.cat_lv for row in rows]
        assert grades == sorted(grades) and grades[0] == "A" and grades.count("C") <= 1
        assert sum(row.share for row in rows) == pytest.approx(1)
        assert rows[0].nm_wt_clk == 1 and all(0 <= row.nm_wt_clk <= 1 for row in rows)


def test_profiles_are_sorted_and_avoid_scientific_notation(spark):
    scores = [
        ("q", "leaf_cate", 10, "b", 2.00001),
        ("q", "leaf_cate", 9, "a", 2.0),
        ("q", "leaf_cate", 9, None, 2.0),
        ("q", "leaf_cate", 8, "unscored", None),
        ("q", "cate1", 1, "big", 1e12),
    ]
    assert rows_of(
        profiles.build_query_profiles(make_df(spark, SCORE_SCHEMA, scores))
    ) == [("q", "9:2.0000,9:a:2.0000,10:b:2.0000", None, "1:big:1000000000000.0000")]


def test_profile_serialization_round_trips(spark):
    scores_df = make_scores_df(spark, [[3.5, 1e8, 0.0001], [7]])
    unpacked_df = profiles.unpack_profiles(profiles.build_query_profiles(scores_df))
    restored_df = unpacked_df.selectExpr(
        "term_query", "level", "bigint(cate_id)", "cate_name", "score"
    )
    assert_rows_equal(restored_df, rows_of(scores_df))


def test_unpack_profiles_skips_malformed_entries(spark):
    # This profile is synthetic and deliberately malformed.
    profile_rows = [("q", "1:a:5,2:b,3:c:d:4,4:e:x,,5:f:NaN, 6:: -1e1 ", "NULL", "\\N")]
    assert rows_of(
        profiles.unpack_profiles(make_df(spark, "imported_profiles", profile_rows))
    ) == [
        ("q", "leaf_cate", 1, "1", "a", 5.0),
        ("q", "leaf_cate", 7, "6", "", -10.0),
    ]


def test_head_score_sums_top_five_leaf_scores(spark):
    head_scores_df = ranking.query_head_score(
        make_scores_df(spark, [[9, 8, 7, 6, 5, 5, None]])
    )
    assert rows_of(head_scores_df) == [("q00", 6, 35.0)]


def test_systematic_sample_selects_every_tenth_query_up_to_limit(spark):
    head_scores_df = ranking.query_head_score(
        make_scores_df(spark, [[n] for n in range(1, 41)])
    )
    sample_df = ranking.pack_sample_row(
        ranking.systematic_sample(head_scores_df, limit=27)
    )
    assert rows_of(sample_df) == [("random_id", "q06,q16,q26", 3)]
    empty_sample_df = ranking.pack_sample_row(
        ranking.systematic_sample(head_scores_df, limit=6)
    )
    assert rows_of(empty_sample_df) == [("random_id", "", 0)]
