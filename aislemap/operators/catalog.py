"""Transformations for the category hierarchy and item-to-category mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from aislemap.functions.text import has_tokens, is_usable_text, parse_item_id
from aislemap.operators.groups import join_groups
from aislemap.sources.scratch import materialize

# The levels at which categories are scored, most granular first.
LEVELS = ("leaf_cate", "cate2", "cate1")

# Placeholders for the levels missing from a shallow branch of the tree.
MISSING_ID = 0
MISSING_NAME = "-1"


def flatten_categories(category: DataFrame) -> DataFrame:
    """Flatten one day's category tree into one row per root-child-grandchild path.

    The leaf is the deepest node on its path. Orphans, cycles and nodes deeper than level 3 are
    omitted; use ``category_paths`` for those. Duplicate input rows produce duplicate paths.
    """
    nodes = category.filter("id > 0")
    roots = nodes.filter("coalesce(parent_id, 0) = 0").selectExpr(
        "id AS id1", "name AS name1"
    )
    children = nodes.selectExpr("parent_id AS id1", "id AS id2", "name AS name2")
    grandchildren = nodes.selectExpr("parent_id AS id2", "id AS id3", "name AS name3")
    paths = roots.join(children, "id1", "left").join(grandchildren, "id2", "left")
    return paths.selectExpr(
        "coalesce(id3, id2, id1) AS leaf_cate_id",
        "coalesce(name3, name2, name1) AS leaf_cate_name",
        "id1 AS cate1_id",
        "name1 AS cate1_name",
        f"coalesce(id2, {MISSING_ID}) AS cate2_id",
        f"coalesce(name2, '{MISSING_NAME}') AS cate2_name",
        f"coalesce(id3, {MISSING_ID}) AS cate3_id",
        f"coalesce(name3, '{MISSING_NAME}') AS cate3_name",
    )


def leaf_ancestors(levels: DataFrame) -> DataFrame:
    """Unpivot to one row per path and level: the leaf ``cid`` and ``level, cate_id, cate_name``.

    Join to the result to roll up leaf-keyed data to all three levels in one pass.
    """
    stack_args = ", ".join(f"'{level}', {level}_id, {level}_name" for level in LEVELS)
    return levels.selectExpr(
        "leaf_cate_id AS cid",
        f"stack({len(LEVELS)}, {stack_args}) AS (level, cate_id, cate_name)",
    )


def filter_leaf_categories(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Keep rows whose ``cid`` is a leaf of the flattened tree."""
    return df.join(levels, expr("cid = leaf_cate_id"), "left_semi")


def valid_items(item: DataFrame, active: bool = False) -> DataFrame:
    """Keep items with an id and category; if ``active``, only those on sale with product and brand."""
    valid = item.filter("id > 0 AND cid > 0")
    return (
        valid.filter("status = 1 AND product_id > 0 AND brand > 0") if active else valid
    )


def active_products(product: DataFrame) -> DataFrame:
    """Keep products that are on sale and have an id and a title containing tokens."""
    on_sale = product.filter("id > 0 AND status = 1")
    return on_sale.filter(is_usable_text("title") & has_tokens("title"))


def item_categories(item: DataFrame) -> DataFrame:
    """Return a snapshot's distinct ``item, cid`` pairs with their row counts as ``n_listings``."""
    pairs = valid_items(item).selectExpr("id AS item", "cid")
    return pairs.groupBy("item", "cid").agg(count("*").alias("n_listings"))


def join_items(events: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join the logged ``item_id`` to the numeric catalogue id ``item``; malformed ids never match.

    The join condition is null-safe, as in ``join_groups``, so that a skewed item key can be split.
    """
    return events.join(items, parse_item_id("item_id").eqNullSafe(col("item")), how)


def filter_by_valid_items(df: DataFrame, item: DataFrame) -> DataFrame:
    """Keep rows whose ``item`` is the id of a valid item in the snapshot."""
    return join_groups(
        df, valid_items(item).selectExpr("id AS item"), ["item"], "left_semi"
    )


def item_category_history(item: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of item categories, one row per run of consecutive snapshots.

    ``valid_to`` is the first snapshot day after the run, or null if the run is still current.
    """
    # These unpartitioned windows only process one row per snapshot day.
    snapshot_days = (
        item.select("pt")
        .distinct()
        .selectExpr(
            "pt",
            "row_number() OVER (ORDER BY pt) AS serial",
            "lead(pt) OVER (ORDER BY pt) AS next_pt",
        )
    )
    assignments = valid_items(item).selectExpr("id AS item_id", "cid", "pt").distinct()
    run_id = expr("serial - row_number() OVER (PARTITION BY item_id, cid ORDER BY pt)")
    return (
        assignments.join(snapshot_days, "pt")
        .withColumn("run", run_id)
        .groupBy("item_id", "cid", "run")
        .agg(
            F.min("pt").alias("valid_from"),
            max_by("next_pt", "pt").alias("valid_to"),
            count("*").alias("n_snapshots"),
        )
        .drop("run")
    )


def category_paths(category: DataFrame) -> DataFrame:
    """Resolve each category's ancestor path per day: ``pt, cid, state, path``.

    ``state`` is 'rooted', 'orphan' or 'loop', and ``path`` holds a rooted category's ids from the
    root down. Uses pointer jumping: each iteration extends every unresolved path with the path of
    the ancestor it has reached, so depth d takes log2(d) iterations. Once an iteration resolves
    nothing, the remaining paths are marked as loops.
    """
    paths = materialize(
        category.filter("id > 0")
        .groupBy("pt", col("id").alias("cid"))
        .agg(expr("min(coalesce(parent_id, 0)) AS reached"))
        .selectExpr(
            "*", "array(cid) AS path", "if(reached = 0, 'rooted', NULL) AS state"
        )
    )
    n_unresolved = paths.filter("state IS NULL").count()
    prev_unresolved = None
    while n_unresolved not in (0, prev_unresolved):
        paths = materialize(_extend_paths(paths))
        n_unresolved, prev_unresolved = (
            paths.filter("state IS NULL").count(),
            n_unresolved,
        )
    return paths.selectExpr(
        "pt",
        "cid",
        "coalesce(state, 'loop') AS state",
        "if(state = 'rooted', path, NULL) AS path",
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    ancestors = paths.selectExpr(
        "pt", "cid AS reached", "struct(reached, path, state) AS above"
    )
    extended = (
        paths.filter("state IS NULL")
        .join(ancestors, ["pt", "reached"], "left")
        .selectExpr(
            "pt",
            "cid",
            "above.reached",
            "concat(above.path, path) AS path",
            "if(above IS NULL, 'orphan', above.state) AS state",
        )
    )
    return paths.filter("state IS NOT NULL").unionByName(extended)


def item_ancestry(item: DataFrame, category: DataFrame) -> DataFrame:
    """Return each item's full category path per snapshot day, or the reason it has none."""
    assignments = valid_items(item).selectExpr("pt", "id AS item_id", "cid").distinct()
    return join_groups(
        assignments, category_paths(category), ["pt", "cid"], "left"
    ).selectExpr(
        "pt",
        "item_id",
        "cid",
        "coalesce(state, 'unknown') AS state",
        "path[0] AS root_id",
        "array_size(path) AS depth",
        "array_join(CAST(path AS array<string>), '/') AS path",
    )
