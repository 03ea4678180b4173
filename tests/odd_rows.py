"""Edge-case rows appended to the sample tables. All are synthetic and deliberately malformed."""

from __future__ import annotations

from tests.support import (
    DAY,
    HALF_HOUR,
    MIDNIGHT,
    make_categories,
    click,
    make_event,
    item,
    view,
)

LEAST, GREATEST = -(2**63), 2**63 - 1
NO_RESULTS_EVENT = {"e_name": "搜索无结果页_推荐商品list_曝光"}

_TIMESTAMPS = [
    None,
    LEAST,
    -HALF_HOUR - 1,
    -HALF_HOUR,
    -1500,
    -1,
    0,
    1500,
    HALF_HOUR,
    GREATEST,
]
_ITEM_IDS = [
    "901\n",
    " 901 ",
    "+901",
    "９０１",
    "0" * 30 + "901",
    " ",
    "9" * 30,
    str(GREATEST),
    "0",
]
_KEYWORDS = [
    "ODD one",
    "odd\tone",
    "odd, one!",
    "NuLl",
    "null\n",
    "it's `a` \\N",
    "𠀀𠀁",
    "々〇",
    "%",
]

EDGE_CASE_ROWS = {
    "search_log": [
        *[click("odd one", "901", ts, user="clock") for ts in _TIMESTAMPS],
        *[view("odd one", "902, 901,,901,", ts, user="clock") for ts in _TIMESTAMPS],
        *[view("odd two", "", ts, user="clock") for ts in _TIMESTAMPS],
        *[click("odd one", item_id, user=None) for item_id in _ITEM_IDS],
        *[click(keyword, "902", user="") for keyword in _KEYWORDS],
        *[
            view(keyword, ",".join(_ITEM_IDS), user="", kv=NO_RESULTS_EVENT)
            for keyword in _KEYWORDS
        ],
        click("timeless", "903", ts=None),
        view("timeless", None, ts=None),
        click("odd two", "903", MIDNIGHT, user="bc", device_id="a"),
        click("odd two", "904", MIDNIGHT + 1, user="c", device_id="ab"),
        *[
            click(version=version)
            for version in ["4.0\n", "4.", "04.00", "4.0000000000", "４.1"]
        ],
        make_event("event_click", None, MIDNIGHT, "u1"),
        make_event("event_click", {}, MIDNIGHT, "u1"),
        make_event("list_show", {"a": None, "b": ""}, MIDNIGHT, "u1"),
        make_event("list_show", {"b": "", "a": None}, MIDNIGHT, "u1"),
        make_event("list_show", {"b": None, "a": ""}, MIDNIGHT, "u1"),
        {"pt": DAY},
    ],
    "item_snapshot": [
        item(901, 90002, product=901, brand=901),
        item(901, 90002, product=901, brand=901),
        item(902, 90003, product=902, brand=902),
        item(902, 90004, product=902, brand=902),
        item(903, 90004, product=None, brand=None, status=None),
        item(904, GREATEST),
        item(905, 90007),
        item(GREATEST, 90002),
        {"pt": 20240301},
    ],
    "category_snapshot": make_categories(
        [
            (90001, None, None),
            (90002, None, 90001),
            (90003, "odd:one,two", 90001),
            (90003, "odd one", 90001),
            (90004, "-1", 0),
            (GREATEST, "last", 0),
            (90005, "loop", 90006),
            (90006, "loop", 90005),
            (90007, "into the loop", 90006),
        ]
    ),
    "product_snapshot": [
        (901, 90002, "odd", 1, DAY),
        (901, 90002, "ONE", 1, DAY),
        (901, 90003, "one odd one", 1, DAY),
        (902, 90004, "𠀁𠀀 " * 2000, 1, DAY),
        (None, None, " ", 1, DAY),
    ],
    "brand_snapshot": [
        (901, "Odd/ODD//odd one/!", 0, DAY),
        (902, "/odd/ odd", None, DAY),
    ],
    "query_segments": [
        ("1", "1", "odd one", "odd one", "odd:0.5 one:0.5", DAY),
        ("1", "1", "odd one", "oddone", "oddone:1", DAY),
        ("1", "1", "ODD one", "od done", "od:0.5 done:0.5", DAY),
        ("1", "1", "odd two", " odd  two ", "?", DAY),
        ("1", "1", "timeless", "timeless", "timeless:1", DAY),
        ("1", "1", None, "nothing", "nothing:1", DAY),
        ("1", "1", "%", " ", " ", DAY),
    ],
    "segmenter_lines": [
        ("\t\t\t\t", "query", DAY),
        ('"1\t1"\tNULL\t\\N\t ', "brand", DAY),
        ("", "title", 20240101),
        ("only a message", "query", 20240601),
    ],
    "imported_profiles": [
        (
            "odd",
            "1:a:.5,2:b:5.,3:c:1e999,4:d:1d,5:e:0x1p3, ::+1E+1\t,7:g:1.00005",
            "1:a:4e-5",
            ",",
        ),
        ("", None, "\\N", "1:a:1e-999"),
    ],
    "serving_history": [
        ("odd", '{"leaf_cate": [{"id": "1"}, {}]}', 20240701),
        (
            "odd",
            ' {"leaf_cate": [{"name": "x"}, {"id": "2", "wt_clk": 1e2}], "x": 1}\n',
            20240715,
        ),
        ("odd", '{"leaf_cate": [{"id": "3"}]} and more', 20240716),
        ("odd", None, 20240717),
        ("ODD", '{"leaf_cate": null}', 20240723),
    ],
}
