"""Data quality reports for the event log and the catalogue."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from aislemap.functions import log_fields
from aislemap.functions.days import DAY_MS, WINDOW_DAYS, epoch_day, time_bucket, to_date
from aislemap.functions.text import digest
from aislemap.operators import catalog, scoring
from aislemap.operators.events import extract_surface_events
from aislemap.operators.groups import join_groups, with_group_totals
from aislemap.operators.terms import filter_usable_query_entries
from aislemap.sources.inputs import scan_trailing_window


def build_date_spine(
    spark: SparkSession, end_day: int, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one ``pt`` row for each of the ``n_days`` days ending on ``end_day``."""
    return spark.range(n_days, numPartitions=1).selectExpr(
        f"bigint(replace(string(date_sub(DATE '{to_date(end_day)}', int(id))), '-')) AS pt"
    )


def daily_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table's non-empty daily partitions: ``table_name, pt, n_rows``."""
    tagged = [
        df.select(lit(name).alias("table_name"), "pt") for name, df in tables.items()
    ]
    by_partition = reduce(DataFrame.unionByName, tagged).groupBy("table_name", "pt")
    return by_partition.agg(count("*").alias("n_rows"))


def partition_status(
    tables: Mapping[str, DataFrame], end_day: int, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Report which expected daily partitions have data: ``table_name, pt, n_rows, ready``."""
    counts = daily_row_counts(
        {name: scan_trailing_window(df, end_day, n_days) for name, df in tables.items()}
    )
    expected = build_date_spine(counts.sparkSession, end_day, n_days).select(
        explode(lit(list(tables))).alias("table_name"), "pt"
    )
    return expected.join(counts, ["table_name", "pt"], "left").selectExpr(
        "table_name",
        "pt",
        "coalesce(n_rows, 0) AS n_rows",
        "n_rows IS NOT NULL AS ready",
    )


def dictionary_gaps(dictionary: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count each day's dictionary rows (``n_rows``) and uncovered corpus texts (``n_missing``)."""
    return (
        dictionary.selectExpr("pt", "raw_text", "1 AS stored")
        .unionByName(corpus.selectExpr("pt", "raw_text", "0 AS stored"))
        .groupBy("pt", "raw_text")
        .agg(F.sum("stored").alias("n_entries"))
        .groupBy("pt")
        .agg(
            F.sum("n_entries").alias("n_rows"),
            expr("count_if(n_entries = 0) AS n_missing"),
        )
    )


def click_filter_funnel(
    log: DataFrame, item: DataFrame, levels: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count each day's logged clicks by outcome: scored, or the first filter that dropped them."""
    drop_reason = (
        when(expr("(kv['item_id'] != '') IS NOT TRUE"), "no_item")
        .when(~log_fields.passes_version_gate(), "old_version")
        .when(~log_fields.CLICK_SURFACE.matches.eqNullSafe(True), "other_surface")
        .when(expr("(key_word != '') IS NOT TRUE"), "no_keyword")
        .when(isnull("ts"), "no_time")
    )
    clicks = (
        log.filter(log_fields.CLICK_SURFACE.is_event)
        .withColumn("key_word", log_fields.keyword())
        .withColumns(
            {"item_id": expr("trim(kv['item_id'])"), "lost_in_log": drop_reason}
        )
        .groupBy("pt", "key_word", "item_id", "lost_in_log")
        .count()
    )
    leaves = levels.selectExpr("leaf_cate_id AS cid", "true AS is_leaf").distinct()
    items = (
        catalog.valid_items(item)
        .join(leaves, "cid", "left")
        .groupBy(col("id").alias("item"))
        .agg(bool_or("is_leaf").alias("on_leaf"))
    )
    entries = filter_usable_query_entries(dictionary)
    keywords = entries.selectExpr(
        "raw_text AS key_word", "true AS has_terms"
    ).distinct()
    outcome = """CASE WHEN lost_in_log IS NOT NULL THEN lost_in_log
                      WHEN item IS NULL THEN 'unknown_item'
                      WHEN has_terms IS NULL THEN 'no_terms'
                      WHEN on_leaf IS NULL THEN 'not_leaf'
                      ELSE 'scored' END AS outcome"""
    return (
        join_groups(
            catalog.join_items(clicks, items, "left"), keywords, ["key_word"], "left"
        )
        .groupBy("pt", expr(outcome))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("share", expr("n_rows / sum(n_rows) OVER (PARTITION BY pt)"))
    )


def version_gate_audit(log: DataFrame) -> DataFrame:
    """Count search clicks per app version, with string and numeric version gate results."""
    clicks = extract_surface_events(
        log.filter("kv['item_id'] != ''"), log_fields.CLICK_SURFACE
    )
    return (
        clicks.groupBy("os", "version")
        .agg(
            count("*").alias("n_clicks"), count_distinct("raw_uid").alias("n_visitors")
        )
        .withColumn("passes_text", log_fields.passes_version_gate())
        .withColumn("passes_numeric", log_fields.passes_version_gate(numeric=True))
    )


def late_log_report(log: DataFrame) -> DataFrame:
    """Count each day's rows and duplicates, grouped by the lag between event time and arrival.

    Rows are compared by digest, so the shuffle carries 32 bytes per row instead of its attributes.
    """
    scalar_cols = [name for name in log.columns if name != "kv"]
    row_hash = digest(*scalar_cols, expr("sort_array(map_entries(kv)) AS kv"))
    lag_days = epoch_day("pt") - time_bucket("ts", DAY_MS)
    timing = f"""CASE WHEN lag IS NULL THEN 'no_time'
                      WHEN lag < 0 THEN 'future'
                      WHEN lag = 0 THEN 'on_time'
                      WHEN lag = 1 THEN 'next_day'
                      WHEN lag < {WINDOW_DAYS} THEN 'late'
                      ELSE 'stale' END AS timing"""
    return (
        log.select("pt", lag_days.alias("lag"), row_hash.alias("content"))
        .groupBy("pt", expr(timing))
        .agg(
            count("*").alias("n_rows"),
            expr("count(*) - count(DISTINCT content) AS n_repeats"),
        )
    )


def dominant_visitors(
    clicks: DataFrame,
    item: DataFrame,
    as_of_ms: int,
    min_clicks: int = 5,
    min_share: float = 0.5,
) -> DataFrame:
    """Find keyword-category pairs where one visitor contributes over ``min_share`` of the score.

    Scores include the last-click bonus and time decay. The visitor must account for at least
    ``min_clicks`` clicks. Unknown visitors count only towards the total.
    """
    visitor_item_scores = (
        scoring.add_time_decay(scoring.visitor_click_weights(clicks), as_of_ms)
        .groupBy("key_word", "item_id", "raw_uid")
        .agg(F.sum("n_clicks").alias("clicks"), expr("sum(weight * decay) AS score"))
    )
    top_visitor = """min(struct(-score, raw_uid, clicks, score))
                FILTER (WHERE raw_uid IS NOT NULL AND score IS NOT NULL) AS leader"""
    return (
        catalog.join_items(visitor_item_scores, catalog.item_categories(item))
        .groupBy("key_word", "cid", "raw_uid")
        .agg(F.sum("clicks").alias("clicks"), expr("sum(score * n_listings) AS score"))
        .groupBy("key_word", "cid")
        .agg(
            F.sum("clicks").alias("n_clicks"),
            F.sum("score").alias("click_score"),
            expr(top_visitor),
        )
        .selectExpr(
            "key_word",
            "cid",
            "n_clicks",
            "click_score",
            "leader.raw_uid",
            "leader.clicks AS visitor_clicks",
            "leader.score / click_score AS share",
        )
        .filter(f"visitor_clicks >= {min_clicks:d} AND round(share, 9) > {min_share}")
    )


def segmentation_conflicts(dictionary: DataFrame, item_scores: DataFrame) -> DataFrame:
    """Find clicked keywords with multiple dictionary segmentations, one row per segmentation.

    ``n_clicks`` and ``click_score`` are keyword totals; ``share`` is this segmentation's fraction.
    """
    keyword_scores = item_scores.groupBy("key_word").agg(
        *[F.sum(name).alias(name) for name in ("n_clicks", "click_score")]
    )
    segmentations = (
        filter_usable_query_entries(dictionary)
        .filter("raw_text IS NOT NULL")
        .groupBy(col("raw_text").alias("key_word"), col("terms").alias("term_query"))
        .agg(
            F.min("pt").alias("first_pt"),
            F.max("pt").alias("last_pt"),
            count("*").alias("n_entries"),
        )
    )
    with_totals = with_group_totals(
        segmentations, ["key_word"], total=F.sum("n_entries")
    )
    return join_groups(
        with_totals.filter("n_entries < total"), keyword_scores, ["key_word"]
    ).selectExpr(
        *segmentations.columns, "n_entries / total AS share", "n_clicks", "click_score"
    )


def catalog_integrity_audit(
    item: DataFrame, product: DataFrame, brand: DataFrame, category: DataFrame
) -> DataFrame:
    """Check the referential integrity of one day's items: ``item_id, issue, n_rows``."""
    products = product.filter("id > 0").selectExpr("id AS product_id", "cid")
    references = {
        "has_product": products.select("product_id"),
        "has_brand": brand.filter("id > 0").selectExpr("id AS brand"),
        "has_category": category.filter("id > 0").selectExpr("id AS cid"),
        "is_leaf": catalog.flatten_categories(category).selectExpr(
            "leaf_cate_id AS cid"
        ),
        "product_agrees": products,
    }
    items = item.filter("id > 0")
    for flag, valid_keys in references.items():
        lookup = valid_keys.distinct().withColumn(flag, lit(True))
        items = join_groups(items, lookup, valid_keys.columns, "left")
    issues = """array_compact(array(
        'repeated_id',
        if(NOT has_product, 'no_product', NULL),
        if(NOT has_brand, 'no_brand', NULL),
        if(NOT has_category, 'no_category', NULL),
        if(has_category AND NOT is_leaf, 'not_leaf', NULL),
        if(has_category AND has_product AND NOT product_agrees, 'category_differs', NULL)))"""
    return (
        items.fillna(False, subset=list(references))
        .selectExpr("id AS item_id", f"explode({issues}) AS issue")
        .groupBy("item_id", "issue")
        .agg(count("*").alias("n_rows"))
        .filter("issue != 'repeated_id' OR n_rows > 1")
    )
