"""Search sessionization and query-to-query transitions.

A single crawler can account for much of the log, so windows over a visitor's raw events would be
skewed and are avoided. Sessionization uses time buckets as wide as the inactivity gap, so all of a
visitor's events in a bucket belong to the same session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from aislemap.functions.days import time_bucket
from aislemap.operators.events import filter_traceable_events
from aislemap.operators.groups import join_groups, with_global_rank, with_group_totals

SESSION_GAP_MS = 1_800_000


def session_fragments(activity: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute partial aggregates per visitor, ``bucket`` and keyword, mergeable across batches."""
    return (
        filter_traceable_events(activity)
        .groupBy("raw_uid", time_bucket("ts", gap_ms).alias("bucket"), "key_word")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            expr("count_if(NOT is_click) AS show_pv"),
            expr("count_if(is_click) AS click_pv"),
            # Bitwise NOT reverses the timestamp order, so the minimum struct is the last click.
            expr(
                "min(if(is_click, struct(~ts AS recency, item_id), NULL)) AS last_click"
            ),
        )
    )


def merge_sessions(fragments: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge fragments into sessions, splitting on inactivity longer than ``gap_ms``."""
    visitor_window = "OVER (PARTITION BY raw_uid ORDER BY bucket)"
    gap_expr = f"try_subtract(first_ts, lag(last_ts) {visitor_window})"
    bucket_sessions = (
        fragments.groupBy("raw_uid", "bucket")
        .agg(F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts"))
        .withColumn("opening", expr(f"if({gap_expr} <= {gap_ms:d}, NULL, first_ts)"))
        .selectExpr(
            "raw_uid", "bucket", f"max(opening) {visitor_window} AS session_start"
        )
    )
    return (
        join_groups(fragments, bucket_sessions, ["raw_uid", "bucket"])
        .groupBy("raw_uid", col("session_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("show_pv").alias("show_pv"),
            F.sum("click_pv").alias("click_pv"),
            count_distinct("key_word").alias("n_queries"),
            expr("min(last_click).item_id AS last_item_id"),
        )
    )


def query_transitions(
    impressions: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per keyword change within a session: ``raw_uid, from_word, to_word``.

    Searches are ranked globally and self-joined on consecutive ranks, so a visitor's searches can
    be distributed across tasks even when they all have the same timestamp.
    """
    sort_cols = ["raw_uid", "ts", "key_word"]
    searches = with_global_rank(
        filter_traceable_events(impressions).select(*sort_cols).distinct(), sort_cols
    )
    next_searches = searches.selectExpr(
        "rank - 1 AS rank", "raw_uid", "ts AS next_ts", "key_word AS to_word"
    )
    return (
        searches.join(next_searches, ["rank", "raw_uid"])
        .filter(f"to_word != key_word AND try_subtract(next_ts, ts) <= {gap_ms:d}")
        .selectExpr("raw_uid", "key_word AS from_word", "to_word")
    )


def query_reformulations(impressions: DataFrame) -> DataFrame:
    """Count transitions per keyword pair, with their share of all transitions from ``from_word``."""
    pair_counts = (
        query_transitions(impressions)
        .groupBy("from_word", "to_word", "raw_uid")
        .count()
        .groupBy("from_word", "to_word")
        .agg(F.sum("count").alias("n_steps"), count("*").alias("n_visitors"))
    )
    return with_group_totals(
        pair_counts, ["from_word"], n_leaving=F.sum("n_steps")
    ).selectExpr(*pair_counts.columns, "n_steps / n_leaving AS share")
