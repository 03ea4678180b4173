"""Streaming jobs that process all available input and return the output table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming import clicks, counters, documents, visits
from aislemap.streaming.runner import stream_table


def stream_click_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest search clicks from the raw log into daily partitions, deduplicating retried events."""
    out = Warehouse(spark, out_dir)
    return clicks.click_ingest(
        stream_table(data_dir, "search_log", out), out
    ).catch_up()


def stream_last_click_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily click weights, reassigning the last-click bonus when a later click arrives."""
    out = Warehouse(spark, out_dir)
    return clicks.last_click_scores(
        stream_table(data_dir, "search_log", out), out
    ).catch_up()


def stream_hourly_query_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly impression and click counts per keyword."""
    out = Warehouse(spark, out_dir)
    return counters.hourly_query_traffic(
        stream_table(data_dir, "search_log", out), out
    ).catch_up()


def stream_query_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add keywords to the query dictionary as they arrive, without waiting for the daily run."""
    out = Warehouse(spark, out_dir)
    log = stream_table(data_dir, "search_log", out)
    return counters.running_query_dictionary(log, out).catch_up()


def stream_top_category(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each keyword's most clicked leaf category per day, using the catalog for ``day``."""
    business_day = BusinessDay(spark, data_dir, day)
    out = Warehouse(spark, out_dir)
    log = stream_table(data_dir, "search_log", out)
    return clicks.top_category(
        log, business_day.item, business_day.levels, out
    ).catch_up()


def stream_click_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute each incoming click to the result list and position where its item was shown."""
    out = Warehouse(spark, out_dir)
    return visits.click_attribution(
        stream_table(data_dir, "search_log", out), out
    ).catch_up()


def stream_search_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each visitor's search activity and record the final click of each session."""
    out = Warehouse(spark, out_dir)
    return visits.search_sessions(
        stream_table(data_dir, "search_log", out), out
    ).catch_up()


def stream_serving_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert prediction documents into the serving table, keeping the latest day for each key."""
    out = Warehouse(spark, out_dir)
    return documents.serving_upsert(
        stream_table(data_dir, "serving_history", out), out
    ).catch_up()
