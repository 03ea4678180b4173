"""Tests for the category tree, item category history and brand profiles."""

from __future__ import annotations

from aislemap.operators import brands, catalog, profiles
from tests.support import (
    DAY,
    assert_rows_equal,
    make_categories,
    make_df,
    item,
    rows_of,
)


def test_flattens_category_tree_to_three_levels(spark):
    assert_rows_equal(
        catalog.flatten_categories(
            make_df(spark, "category_snapshot", make_categories())
        ),
        [
            (100, "Formula", 1, "Baby", 10, "Feeding", 100, "Formula"),
            (101, "Bottles", 1, "Baby", 10, "Feeding", 101, "Bottles"),
            (11, "Diapers", 1, "Baby", 11, "Diapers", 0, "-1"),
            (20, "Blocks", 2, "Toys", 20, "Blocks", 0, "-1"),
            (3, "Books", 3, "Books", 0, "-1", 0, "-1"),
        ],
    )


def test_category_paths_handle_deep_trees_cycles_and_orphans(spark):
    chain = [(n, "deep", n - 1) for n in range(1, 41)]
    cycles = [
        (50, "self", 50),
        (60, "a", 61),
        (61, "b", 62),
        (62, "c", 60),
        (63, "tail", 60),
    ]
    orphans = [(70, "lost", 99), (71, "below", 70), (72, "negative", -1)]
    categories_df = make_df(
        spark, "category_snapshot", make_categories([*chain, *cycles, *orphans])
    )
    actual = {
        row.cid: (row.state, row.path)
        for row in catalog.category_paths(categories_df).collect()
    }
    assert actual == {
        **{cid: ("rooted", list(range(1, cid + 1))) for cid, _, _ in chain},
        **{cid: ("loop", None) for cid, _, _ in cycles},
        **{cid: ("orphan", None) for cid, _, _ in orphans},
    }


def test_snapshot_gap_starts_new_item_history_period(spark):
    rows = [item(1, 5, pt=pt) for pt in (20240101, 20240101, 20240301, 20240501)]
    snapshots_df = make_df(
        spark, "item_snapshot", [*rows, item(None, None, pt=20240401)]
    )
    assert_rows_equal(
        catalog.item_category_history(snapshots_df),
        [(1, 5, 20240101, 20240401, 2), (1, 5, 20240501, None, 1)],
    )


def test_brand_profiles_merge_brands_with_shared_alias(spark):
    offers = [
        (7, 1, 100),
        (7, 1, 100),
        (8, 1, 100),
        (7, 1, 101),
        (9, 2, 100),
        (6, 2, 3),
    ]
    items = [item(1, cid, product, brand) for product, brand, cid in offers]
    brand_rows = [(1, "Acme/ACME/House", 0, DAY), (2, "House/", 0, DAY)]
    counts_df = brands.brand_alias_counts(
        make_df(spark, "item_snapshot", [*items, item(2, 11, status=0)]),
        make_df(spark, "brand_snapshot", brand_rows),
    )
    levels_df = catalog.flatten_categories(
        make_df(spark, "category_snapshot", make_categories())
    )
    assert rows_of(
        profiles.build_brand_profiles(
            brands.grade_brand_categories(counts_df, levels_df)
        )
    ) == [
        ("acme", "100:Formula:2,101:Bottles:1", "10:Feeding:3", "1:Baby:3"),
        (
            "house",
            "100:Formula:2,3:Books:1,100:Formula:1,101:Bottles:1",
            "10:Feeding:4,0:-1:1",
            "1:Baby:4,3:Books:1",
        ),
    ]
