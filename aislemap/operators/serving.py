"""Snapshots of the key-value serving store, with drift, staleness and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, min_by

from aislemap.functions.days import epoch_day
from aislemap.functions.text import parse_item_id, row_key
from aislemap.operators.catalog import flatten_categories, valid_items
from aislemap.operators.groups import join_as_of_day, join_groups, top_per_group
from aislemap.operators.terms import filter_usable_query_entries
from aislemap.sources.inputs import scan_trailing_window

# Store retention: maximum versions per key, and the TTL of each version.
STORE_VERSIONS = 3
STORE_TTL_DAYS = 10


def top_leaf_categories(tiers: DataFrame) -> DataFrame:
    """Return each query's grade-A leaf categories in rank order: ``term_query, cate_ids``."""
    ranked_ids_expr = "sort_array(collect_list(struct(rank, string(cate_id) AS id))).id"
    return (
        tiers.filter("level = 'leaf_cate' AND cat_lv = 'A'")
        .groupBy("term_query", "level")
        .agg(expr(f"array_join({ranked_ids_expr}, ',') AS cate_ids"))
        .drop("level")
    )


def get_latest_versions(archive: DataFrame, versions: int = 1) -> DataFrame:
    """Return the latest ``versions`` documents per key, where ``version`` 1 is the most recent."""
    latest_documents = top_per_group(archive, ["rowkey"], [desc("pt")], versions)
    return latest_documents.withColumnRenamed("rank", "version")


def serving_snapshot(
    archive: DataFrame,
    day: int,
    ttl_days: int = STORE_TTL_DAYS,
    versions: int = STORE_VERSIONS,
) -> DataFrame:
    """Return the store's contents at the end of ``day``: ``rowkey, version, pt, cate_info``."""
    unexpired = scan_trailing_window(archive, day, ttl_days)
    return get_latest_versions(unexpired, versions).select(
        "rowkey", "version", "pt", "cate_info"
    )


def prediction_drift(entries: DataFrame) -> DataFrame:
    """Compare the top and grade-A leaf categories between consecutive versions of each key."""
    versions = (
        entries.filter("level = 'leaf_cate' AND cate_id IS NOT NULL")
        .groupBy("rowkey", "pt")
        .agg(
            min_by("cate_id", "rank").alias("top_id"),
            expr("collect_set(if(cat_lv = 'A', cate_id, NULL)) AS best"),
        )
    )
    prev_version = expr(
        "lag(struct(pt, top_id, best)) OVER (PARTITION BY rowkey ORDER BY pt)"
    )
    return (
        versions.withColumn("prev", prev_version)
        .filter("prev IS NOT NULL")
        .selectExpr(
            "rowkey",
            "pt",
            "prev.pt AS prev_pt",
            "top_id",
            "prev.top_id AS prev_top_id",
            "top_id != prev.top_id AS top_changed",
            """coalesce(try_divide(size(array_intersect(best, prev.best)),
                                   size(array_union(best, prev.best))), 1D) AS overlap""",
        )
    )


def find_stale_entries(
    entries: DataFrame, categories: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the served leaf entries that are stale relative to a daily catalog snapshot.

    ``issue`` is the first match among 'removed', 'not_leaf', 'inactive', 'sold_out' and 'renamed'.
    """
    leaf_ids = flatten_categories(categories).selectExpr(
        "leaf_cate_id AS cid", "true AS is_leaf"
    )
    active_offers = (
        valid_items(items).filter("status = 1").selectExpr("cid", "true AS has_offers")
    )
    category_status = (
        categories.filter("id > 0")
        .groupBy(col("id").alias("cid"))
        .agg(
            expr("bool_or(status = 1) AS is_active"), collect_set("name").alias("names")
        )
        .join(leaf_ids.distinct(), "cid", "left")
        .join(active_offers.distinct(), "cid", "left")
    )
    issue_expr = """CASE WHEN names IS NULL THEN 'removed'
                    WHEN is_leaf IS NULL THEN 'not_leaf'
                    WHEN is_active IS NOT TRUE THEN 'inactive'
                    WHEN has_offers IS NULL THEN 'sold_out'
                    WHEN size(names) > 0 AND NOT array_contains(names, cate_name) THEN 'renamed'
               END AS issue"""
    leaf_entries = entries.filter("level = 'leaf_cate'").withColumn(
        "cid", parse_item_id("cate_id")
    )
    return (
        join_groups(leaf_entries, category_status, ["cid"], "left")
        .selectExpr(
            "rowkey", "pt", "rank", "cate_id", "cate_name", "cat_lv", issue_expr
        )
        .filter("issue IS NOT NULL")
    )


def serving_coverage(
    impressions: DataFrame,
    dictionary: DataFrame,
    archive: DataFrame,
    ttl_days: int = STORE_TTL_DAYS,
) -> DataFrame:
    """Compute the daily count and share of impressions covered by the store.

    An impression is covered if its query had terms and an unexpired document from an earlier day.
    """
    daily_views = impressions.groupBy("pt", "key_word").agg(count("*").alias("views"))
    entries = filter_usable_query_entries(dictionary).selectExpr(
        "raw_text AS key_word", "terms", "pt"
    )
    lookups = join_as_of_day(
        daily_views, entries, "key_word", "terms", "left"
    ).withColumns({"rowkey": row_key("terms"), "today": epoch_day("pt")})
    publish_days = archive.groupBy("rowkey").agg(
        collect_set(epoch_day("pt")).alias("published")
    )
    is_served = f"exists(published, day -> today - day BETWEEN 1 AND {ttl_days:d})"
    return (
        join_groups(lookups, publish_days, ["rowkey"], "left")
        .groupBy("pt")
        .agg(
            F.sum("views").alias("n_impressions"),
            expr("sum(if(terms IS NULL, 0, views)) AS n_segmented"),
            expr(f"sum(if({is_served}, views, 0)) AS n_served"),
        )
        .withColumn("coverage", expr("n_served / n_impressions"))
    )
