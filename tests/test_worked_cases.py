"""Run jobs on small synthetic datasets and compare the output with hand-calculated results."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from aislemap.cli import find_jobs
from aislemap.functions.days import DAY_MS
from tests.support import (
    DAY,
    HALF_HOUR,
    MIDNIGHT,
    assert_rows_equal,
    make_categories,
    click,
    item,
    rows_of,
    view,
    write_tables,
)

# Time-decayed score of a visitor's single click at 0 and 180 days old.
FRESH, OLD = 60 * 0.99, 60 * 0.01
LONG_AGO = {"ts": MIDNIGHT - 180 * DAY_MS, "pt": 20240125}

# Items 1 and 2 are under Baby > Feeding. Item 3 is under Books, a top-level leaf category.
CATALOGUE = {
    "category_snapshot": make_categories(),
    "item_snapshot": [item(1, 100), item(2, 101, product=8), item(3, 3, product=9)],
}
CASES = {}


def register_case(
    job: str, expected: list[tuple], where: str = "true", **tables: list
) -> None:
    CASES[job] = {**CATALOGUE, **tables}, where, expected


def visitors(
    n: int, keyword: str = "milk", item_id: str = "1", **overrides
) -> list[dict]:
    return [
        click(keyword, item_id, user=f"{item_id}-{i}", **overrides) for i in range(n)
    ]


def make_segment(
    raw_text: str, terms: str | None = None, weights="w:1", pt: int = DAY
) -> tuple:
    return "1", "1", raw_text, terms or raw_text, weights, pt


def product(product_id: int, category_id: int, title: str, status: int = 1) -> tuple:
    return product_id, category_id, title, status, DAY


def document(*leaves: tuple) -> str:
    return json.dumps(
        {"leaf_cate": [dict(zip(("id", "cat_lv", "name"), leaf)) for leaf in leaves]}
    )


register_case(
    "daily_click_context",
    search_log=[
        *[click(ts=5, user=None)] * 2,
        click(ts=None, user=None, imei="other"),
        click(item="2", ts=9, user=None),
        click(ts=None),
        click(ts=99, pt=DAY - 1),
    ],
    expected=[
        *[("milk", "1", None, 5, 3, 5, 9)] * 2,
        ("milk", "1", None, None, 3, 5, 9),
        ("milk", "2", None, 9, 1, 9, 9),
        ("milk", "1", "u1", None, 1, None, None),
    ],
)

BLANK_AND_NULL_TS_EVENTS = [
    click(ts=2500),
    click(ts=None),
    click(ts=-1500, user="u2"),
    click(" ", "junk", ts=None, user=None),
    click(None),
]
register_case(
    "visitor_item_clicks",
    search_log=BLANK_AND_NULL_TS_EVENTS,
    expected=[
        ("milk", "1", "u1", 2, 3),
        ("milk", "1", "u2", 1, -2),
        ("", "junk", None, 1, None),
    ],
)
register_case(
    "query_item_click_stats",
    search_log=BLANK_AND_NULL_TS_EVENTS,
    expected=[("milk", "1", 3, 2), ("", "junk", 1, 0)],
)
register_case(
    "query_item_impression_stats",
    search_log=[
        view(ids="1, 1,"),
        view(ids="", user=None),
        view(ids=None),
        view(version="3.9"),
    ],
    expected=[("milk", "1", 2, 1), ("milk", "", 2, 1)],
)
register_case(
    "impression_candidate_categories",
    search_log=[view(ids="1,01,1.0,4"), view("tea", "3"), view("unlisted", "3")],
    query_segments=[
        *[make_segment("milk", weights="")] * 2,
        ("9", "", "tea", None, None, DAY),
    ],
    expected=[("", 100, 4, 4), (None, 3, 1, 1)],
)
register_case(
    "partition_readiness",
    search_log=[*[{"pt": 20240125}] * 2, {"pt": 20240124}, {"pt": DAY + 1}],
    where=f"table_name = 'search_log' AND (ready OR pt NOT BETWEEN 20240126 AND {DAY - 1})",
    expected=[("search_log", 20240125, 2, True), ("search_log", DAY, 0, False)],
)
register_case(
    "serving_snapshot",
    serving_history=[
        *[("k", "same", day) for day in (DAY + 1, DAY, DAY - 2, DAY - 3, DAY - 4)],
        ("K", None, 20240713),
        ("dead", "x", 20240712),
    ],
    expected=[
        ("k", 1, DAY, "same"),
        ("k", 2, DAY - 2, "same"),
        ("k", 3, DAY - 3, "same"),
        ("K", 1, 20240713, None),
    ],
)
register_case(
    "top_leaf_categories",
    search_log=[*visitors(1, item_id="2"), *visitors(1, **LONG_AGO), click("tea", "3")],
    query_segments=[make_segment("milk", "奶"), make_segment("tea")],
    expected=[("奶", "101,100"), ("tea", "3")],
)
register_case(
    "click_filter_funnel",
    search_log=[
        click(item="", version="1"),
        click(None, version=None),
        click(None, kv={"page": "home"}),
        click(" ", ts=None),
        click(item="x", ts=None),
        click("tea", "x"),
        click("tea", "4"),
        click(item="4"),
        *[click()] * 2,
        view(),
    ],
    item_snapshot=[item(1, 100), item(1, 10), item(4, 10)],
    query_segments=[
        make_segment("milk"),
        make_segment("milk", pt=DAY - 1),
        make_segment("tea", weights=""),
    ],
    expected=[
        *[
            (DAY, name, 1, 0.1)
            for name in ("no_item", "old_version", "other_surface", "no_time")
        ],
        *[
            (DAY, name, 1, 0.1)
            for name in ("no_keyword", "unknown_item", "no_terms", "not_leaf")
        ],
        (DAY, "scored", 2, 0.2),
    ],
)
register_case(
    "version_gate_audit",
    search_log=[
        *[click(version=version) for version in ("10.0", "10.0", "v4.2", "4")],
        click(os="iOS", user=None),
        click(os="android", version=None),
    ],
    expected=[
        ("ios", "10.0", 2, 1, False, True),
        ("ios", "v4.2", 1, 1, True, False),
        ("ios", "4", 1, 1, False, True),
        ("iOS", "4.0", 1, 0, False, False),
        ("android", None, 1, 1, False, False),
    ],
)
register_case(
    "late_log_report",
    search_log=[
        *[click(ts=MIDNIGHT - 1 - lag * DAY_MS) for lag in (0, 0, 1, 2, 179, 180)],
        click(ts=MIDNIGHT),
        click(ts=-(2**63)),
        *[
            {"pt": DAY, "kv": kv}
            for kv in ({"a": "1", "b": "2"}, {"b": "2", "a": "1"}, {}, None)
        ],
    ],
    expected=[
        (DAY, "on_time", 2, 1),
        (DAY, "next_day", 1, 0),
        (DAY, "late", 2, 0),
        (DAY, "stale", 2, 0),
        (DAY, "future", 1, 0),
        (DAY, "no_time", 4, 1),
    ],
)
register_case(
    "catalog_integrity_audit",
    item_snapshot=[
        item(1, 100),
        item(2, 10),
        item(2, 100),
        item(3, 77, None, 5),
        item(0, 77),
    ],
    product_snapshot=[product(7, 100, "a", status=0)],
    brand_snapshot=[(1, "Acme", 0, DAY)],
    expected=[
        (2, "repeated_id", 2),
        (2, "not_leaf", 1),
        (2, "category_differs", 1),
        *[(3, issue, 1) for issue in ("no_product", "no_brand", "no_category")],
    ],
)

# The query 'milk' maps to leaf categories 100 and 101 with a 2:1 click ratio; both are graded A.
PREDICTION_EVENTS = [view(), *visitors(2), *visitors(1, item_id="2")]
NEXT_DAY_CLICKS = [click(item=n, pt=DAY + 1) for n in "123"] + [
    click("tea", pt=DAY + 1)
]
register_case(
    "next_day_hit_rate",
    search_log=PREDICTION_EVENTS + NEXT_DAY_CLICKS,
    expected=[
        ("leaf_cate", 4, 3, 2, 2, 1, 2 / 3),
        ("cate2", 3, 2, 2, 2, 2, 1.0),
        ("cate1", 4, 3, 2, 2, 2, 2 / 3),
    ],
)
register_case(
    "scoring_backtest",
    search_log=[
        view(),
        *[click(ts=MIDNIGHT - 1)] * 2,
        click(item="2"),
        NEXT_DAY_CLICKS[1],
    ],
    expected=[
        (horizon, bonus, 1, hit, float(hit))
        for horizon in (30, 180, 720)
        for bonus, hit in [(0, 0), (50, 1), (200, 1)]
    ],
)
register_case(
    "grader_agreement",
    search_log=PREDICTION_EVENTS,
    expected=[
        *[(level, "A", "A", 1, 1) for level in ("leaf_cate", "cate2", "cate1")],
        ("leaf_cate", "A", "C", 1, 1),
    ],
)
register_case(
    "category_boost_replay",
    search_log=[
        *PREDICTION_EVENTS,
        *[view("MILK", "3,,junk,2", pt=DAY + 1)] * 2,
        view("MILK", "2,3", pt=DAY + 1),
        click("MILK", "2", pt=DAY + 1),
        view(ids="3,1", user="u2", pt=DAY + 1),
        click(item="3", user="u2", pt=DAY + 1),
        view(user="no click", pt=DAY + 1),
    ],
    expected=[("milk", 4, (2 / 3 + 1 + 1) / 4, (2 + 1 + 1 / 2) / 4, 2, 1)],
)
register_case(
    "configured_publishing",
    search_log=[
        view(kv={"KEYWORD": "a", "page": "shop"}, version="0"),
        click(kv={"KEYWORD": "a"}, item="3", os="h5", version="3.9", ts=MIDNIGHT + 1),
        click(kv={"KEYWORD": "a"}, item="3", user="same device", version="4.1"),
        click(kv={"KEYWORD": "a"}, item="1", version="4.0"),
    ],
    expected=[
        ("YQ==", level, 1, "3", "Books", 70 * 0.99, 1.0, "A", "Y")
        for level in ("leaf_cate", "cate1")
    ],
)

TWO_QUERY_TABLES = {
    "search_log": [*visitors(1), *visitors(1, item_id="2"), *visitors(3, "tea")],
    "query_segments": [make_segment("milk"), make_segment("tea")],
    "where": "level = 'leaf_cate'",
}
register_case(
    "query_click_entropy",
    [("milk", "leaf_cate", 2, 2, 1.0, 0.5, 2), ("tea", "leaf_cate", 1, 1, 0.0, 1.0, 1)],
    **TWO_QUERY_TABLES,
)
register_case(
    "category_top_queries",
    [
        ("leaf_cate", 100, 1, "tea", 3 * FRESH, 0.75, 1.0),
        ("leaf_cate", 100, 2, "milk", FRESH, 0.25, 0.5),
        ("leaf_cate", 101, 1, "milk", FRESH, 1.0, 0.5),
    ],
    **TWO_QUERY_TABLES,
)
register_case(
    "category_demand_supply",
    search_log=[click(), click("tea", "2", user=None)],
    item_snapshot=[item(1, 100), item(1, 100), item(1, 101), item(2, 3, status=0)],
    where="cate_id IN (0, 3, 10, 20)",
    expected=[
        ("all", 0, 1, 2, 2, 1, 2.0),
        ("cate2", 10, 1, 1, 1, 1, 1.0),
        *[(level, 3, 0, 1, 1, 0, None) for level in ("leaf_cate", "cate1")],
        *[(level, 20, 0, 0, 0, 0, None) for level in ("leaf_cate", "cate2")],
    ],
)
register_case(
    "query_category_ctr",
    search_log=[view(), view(version="1"), click(), click(), click(item="3")],
    expected=[
        ("milk", 100, 1, 2, 2.0),
        ("milk", 101, 1, 0, 0.0),
        ("milk", 3, 0, 1, None),
    ],
)
register_case(
    "click_position_rates",
    search_log=[
        *[view(ids="1,,2, 1", ts=0)] * 2,
        click(ts=HALF_HOUR),
        click(item="2", ts=HALF_HOUR + 1),
        view(ids="2", ts=HALF_HOUR + 2),
    ],
    expected=[(1, 3, 2, 2 / 3), (3, 2, 0, 0.0), (4, 2, 2, 1.0)],
)
register_case(
    "trending_queries",
    search_log=[
        *[view("steady", pt=DAY - days_ago) for days_ago in range(8)],
        *[view("back", pt=DAY - days_ago) for days_ago in (0, 7, 8)],
        *[view("new", user=user) for user in ("a", "a", "b", None)],
    ],
    where=f"pt = {DAY}",
    expected=[(DAY, 1, "new", 2, 0, 3.0), (DAY, 2, "back", 1, 1, 14 / 8)],
)
register_case(
    "click_time_category_scores",
    search_log=[click(pt=DAY - days_ago) for days_ago in range(3)] + [click(ts=None)],
    item_snapshot=[item(1, 101, pt=DAY - 1), item(1, 11, pt=DAY - 1), item(1, 100)],
    expected=[("milk", 11, 1, FRESH, 1), ("milk", 100, 1, FRESH, 0)],
)
register_case(
    "spelling_variants",
    search_log=[view(text) for text in ("a b", "A-B", "A-B", "b a", "ａ b", "?", "!")],
    expected=[("A-B", "a b", "A-B", 2, 2, 2 / 3), ("a b", "a b", "A-B", 2, 1, 1 / 3)],
)

# IDF weights for tokens that appear in zero and one of the two category names, respectively.
UNHELD = math.log(3) + 1
HELD_ONCE = math.log(3 / 2) + 1
register_case(
    "query_category_name_matches",
    search_log=[view("big cup"), view("tea")],
    category_snapshot=make_categories(
        [(1, "Cup", 0), (2, "red cup", 0), (3, "NULL", 0)]
    ),
    expected=[
        ("big cup", 1, 1, round(1 / math.hypot(1, UNHELD), 6)),
        (
            "big cup",
            2,
            2,
            round(1 / math.hypot(1, UNHELD) / math.hypot(1, HELD_ONCE), 6),
        ),
    ],
)

TITLES = [
    product(1, 100, "milk Milk"),
    product(2, 100, "milk"),
    product(3, 101, "milk cup"),
    product(4, 10, "cup"),
    product(5, 3, "cup", status=0),
]
register_case(
    "term_category_affinity",
    product_snapshot=TITLES,
    expected=[
        ("milk", 100, 2, 2 / 3, 1.0),
        ("milk", 101, 1, 1 / 3, 1.0),
        ("cup", 101, 1, 1.0, 3.0),
    ],
)
register_case(
    "unclicked_query_categories",
    search_log=[*PREDICTION_EVENTS, view("cup milk cup new"), view("unknown")],
    product_snapshot=TITLES,
    expected=[
        ("cup milk cup new", 1, 101, 0.44444444, 2),
        ("cup milk cup new", 2, 100, 0.22222222, 1),
    ],
)
register_case(
    "best_query_leaves",
    search_log=[*PREDICTION_EVENTS, view("ACME"), view("cup"), view("unknown")],
    item_snapshot=[item(1, 100), item(3, 3, brand=2)],
    brand_snapshot=[(2, "Acme/milk", 0, DAY)],
    product_snapshot=TITLES,
    expected=[
        ("milk", 100, "clicks"),
        ("acme", 3, "brand"),
        ("cup", 101, "titles"),
        ("unknown", None, None),
    ],
)
register_case(
    "text_corpora",
    search_log=[view("a\tb"), view("a\tb"), view("Null"), view("old", pt=DAY - 1)],
    category_snapshot=make_categories([(1, "Baby", 0)]),
    product_snapshot=TITLES[3:],
    brand_snapshot=[(2, "A/B", 5, DAY)],
    expected=[
        ("query", "1", "1", "a\tb", DAY),
        ("category", "2", "1_0", "Baby", DAY),
        ("title", "3", "4_10", "cup", DAY),
        ("brand", "4", "2_5", "A/B", DAY),
    ],
)

SERVED_DOCUMENT = document(
    ("100", "A", "Formula"), ("101", "B", "Jars"), ("10", "B"), ("11", "C")
)
register_case(
    "stale_served_categories",
    serving_history=[
        ("k", document(("77", "A")), DAY - 2),
        ("k", SERVED_DOCUMENT, DAY),
    ],
    expected=[
        ("k", DAY, 2, "101", "Jars", "B", "renamed"),
        ("k", DAY, 3, "10", None, "B", "not_leaf"),
        ("k", DAY, 4, "11", None, "C", "sold_out"),
    ],
)
register_case(
    "prediction_drift",
    serving_history=[
        ("k", document(("1", "A"), ("2", "A")), DAY - 9),
        ("k", document(), DAY - 5),
        ("k", document((None, "A"), ("2", "A"), ("3", "A"), ("1", "C")), DAY - 1),
    ],
    expected=[("k", DAY - 1, DAY - 9, "2", "1", True, 1 / 3)],
)
register_case(
    "serving_coverage",
    search_log=[view("a"), view("a"), view("b"), view("c"), view("b", pt=DAY - 1)],
    query_segments=[
        make_segment("a", "b", pt=DAY - 1),
        make_segment("a"),
        make_segment("b"),
    ],
    serving_history=[
        ("YQ==", None, DAY - 10),
        ("Yg==", "{}", DAY),
        ("Yg==", "{}", DAY - 11),
    ],
    expected=[(DAY, 4, 3, 2, 0.5), (DAY - 1, 1, 0, 0, 0.0)],
)
register_case(
    "dominant_visitors",
    search_log=[
        *[click("faded", user="crawler", **LONG_AGO)] * 5,
        *visitors(4, "faded"),
        *[click("gamed", user="crawler")] * 5,
        *visitors(20, "gamed", **LONG_AGO),
    ],
    expected=[
        ("gamed", 100, 25, 309.0, "crawler", 5, 5 * FRESH / (5 * FRESH + 20 * OLD))
    ],
)
register_case(
    "segmentation_conflicts",
    search_log=[click("奶粉"), click("tea")],
    query_segments=[
        *[
            make_segment(text, pt=DAY - days_ago)
            for text in ("奶粉", "unclicked", "tea")
            for days_ago in (1, 2)
        ],
        make_segment("奶粉", "奶 粉"),
        make_segment("unclicked", "un clicked"),
    ],
    expected=[
        ("奶粉", "奶粉", DAY - 2, DAY - 1, 2, 2 / 3, 1, FRESH),
        ("奶粉", "奶 粉", DAY, DAY, 1, 1 / 3, 1, FRESH),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case. Small jobs mostly wait, so they run concurrently."""
    jobs = find_jobs()
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables, where, _ = CASES[name]
        return rows_of(
            jobs[name](spark, write_tables(base_dir / name, **tables)).filter(where)
        )

    selected = [
        test
        for test in request.session.items
        if test.originalname == "test_worked_case"
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        job_names = [test.callspec.params["name"] for test in selected]
        yield {name: pool.submit(run_case, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_case(name, results):
    assert_rows_equal(results[name].result(), CASES[name][2])
