"""Monotonic streaming counters. Spark maintains the aggregates, and changed rows are upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr

from aislemap.functions import text
from aislemap.functions.days import HOUR_MS
from aislemap.operators import events
from aislemap.operators.terms import filter_usable_text
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming.runner import TableStream


def hourly_query_traffic(log: DataFrame, out: Warehouse) -> TableStream:
    """Count impressions and clicks per keyword and event-time hour (UTC)."""
    table = out.keyed("hourly_query_traffic", ["hour_ms", "key_word"])
    counts = (
        events.search_activity(log.filter("ts >= 0"))
        .groupBy(expr(f"ts - ts % {HOUR_MS} AS hour_ms"), "key_word")
        .agg(
            expr("count_if(NOT is_click) AS show_pv"),
            expr("count_if(is_click) AS click_pv"),
        )
    )
    return TableStream(counts, table.upsert, table, output_mode="update")


def running_query_dictionary(log: DataFrame, out: Warehouse) -> TableStream:
    """Maintain a dictionary of keywords with their terms, dates seen and impression counts."""
    table = out.keyed("running_query_dictionary", ["raw_text"])
    entries = (
        filter_usable_text(events.search_impressions(log), "key_word")
        .groupBy(col("key_word").alias("raw_text"))
        .agg(collect_set("pt").alias("days"), count("*").alias("show_pv"))
        .withColumn("terms", text.terms("raw_text"))
        .selectExpr(
            "raw_text",
            "terms",
            "array_min(days) AS first_pt",
            "array_max(days) AS last_pt",
            "bigint(size(days)) AS n_days",
            "show_pv",
        )
    )
    return TableStream(entries, table.upsert, table, output_mode="update")
