"""View, impression and click counts.

Distinct visitor counts are exact. Spark aggregates them in two stages, first by key and visitor,
so a hot keyword is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    trim,
    try_divide,
)

from aislemap.functions.days import epoch_day
from aislemap.operators.catalog import item_categories, join_items
from aislemap.operators.events import explode_impressions
from aislemap.operators.groups import join_groups, top_per_group


def query_impression_stats(impressions: DataFrame) -> DataFrame:
    """Count daily views and visitors per keyword: ``pt, key_word, show_pv, show_uv``."""
    return _count_views_and_visitors(impressions, "pt", "key_word")


def query_item_impression_stats(impressions: DataFrame) -> DataFrame:
    """Count impressions and visitors per keyword and item, for trusted app versions only."""
    item_impressions = explode_impressions(impressions.filter("version_ok"))
    return _count_views_and_visitors(item_impressions, "key_word", "item_id")


def _count_views_and_visitors(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("show_pv"), count_distinct("raw_uid").alias("show_uv")
    )


def visitor_item_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per keyword, item and visitor, with the first click time in epoch seconds."""
    return clicks.groupBy("key_word", "item_id", "raw_uid").agg(
        count("*").alias("raw_pv_cnt"),
        expr("bigint(round(CAST(min(ts) AS decimal(20, 0)) / 1000)) AS ts"),
    )


def query_item_click_stats(visitor_clicks: DataFrame) -> DataFrame:
    """Aggregate ``visitor_item_clicks`` into click and visitor counts per keyword and item."""
    return visitor_clicks.groupBy("key_word", "item_id").agg(
        F.sum("raw_pv_cnt").alias("click_pv"), count("raw_uid").alias("click_uv")
    )


def query_category_impressions(
    item_stats: DataFrame, item: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return candidate categories per weighted query: ``tw_query, cid, show_pv, show_uv``.

    Visitor counts are summed across items and keyword variants without further deduplication.
    """
    category_stats = (
        join_items(item_stats, item_categories(item))
        .groupBy("key_word", "cid")
        .agg(
            expr("sum(show_pv * n_listings) AS pv"),
            expr("sum(show_uv * n_listings) AS uv"),
        )
    )
    entry_counts = dictionary.groupBy(
        col("raw_text").alias("key_word"), col("term_weights").alias("tw_query")
    ).agg(count("*").alias("n_entries"))
    return (
        join_groups(category_stats, entry_counts, ["key_word"])
        .groupBy("tw_query", "cid")
        .agg(
            expr("sum(pv * n_entries) AS show_pv"),
            expr("sum(uv * n_entries) AS show_uv"),
        )
    )


def query_category_ctr(activity: DataFrame, item: DataFrame) -> DataFrame:
    """Compute impressions, clicks and click-through rate per keyword and category."""
    item_stats = (
        activity.selectExpr(
            "key_word",
            "is_click",
            "explode(if(is_click, array(item_id), split(ids, ','))) AS id",
        )
        .groupBy("key_word", trim("id").alias("item_id"))
        .agg(
            expr("count_if(NOT is_click) AS shown"),
            expr("count_if(is_click) AS clicked"),
        )
    )
    return (
        join_items(item_stats, item_categories(item))
        .groupBy("key_word", "cid")
        .agg(F.sum("shown").alias("show_pv"), F.sum("clicked").alias("click_pv"))
        .withColumn("ctr", try_divide("click_pv", "show_pv"))
    )


def trending_queries(
    daily_stats: DataFrame, first_day: int, base_days: int = 7, k: int = 20
) -> DataFrame:
    """Return each day's top ``k`` keywords by visitor growth, starting from ``first_day``.

    ``growth`` is the ratio of a day's visitors to the daily mean of the preceding ``base_days``.
    Both sides use add-one smoothing, so a zero baseline does not produce infinite growth.
    """
    frame = f"RANGE BETWEEN {base_days:d} PRECEDING AND 1 PRECEDING"
    base_uv = (
        f"coalesce(sum(show_uv) OVER (PARTITION BY key_word ORDER BY day {frame}), 0)"
    )
    trending = (
        daily_stats.withColumn("day", epoch_day("pt"))
        .withColumn("base_uv", expr(base_uv))
        .withColumn(
            "growth", expr(f"{base_days} * (show_uv + 1) / (base_uv + {base_days})")
        )
        .filter(f"pt >= {first_day:d} AND growth > 1")
    )
    top_k = top_per_group(
        trending, ["pt"], [desc("growth"), desc("show_uv"), "key_word"], k
    )
    return top_k.select("pt", "rank", "key_word", "show_uv", "base_uv", "growth")
