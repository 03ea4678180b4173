"""Search events and their impression and click metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from aislemap.functions.days import WINDOW_DAYS, trailing_days
from aislemap.operators import attribution, events, scoring, sketches, traffic
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.inputs import list_available_days, scan_days
from aislemap.sources.warehouse import Warehouse


def search_click_events(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Extract valid item clicks on search results in the trailing window."""
    return BusinessDay(spark, data_dir, day).clicks


def search_impression_events(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Extract search result list impressions in the trailing window."""
    return BusinessDay(spark, data_dir, day).impressions


def daily_click_context(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the day's clicks, each with its visitor's repeat count and min and max timestamps."""
    business_day = BusinessDay(spark, data_dir, day)
    return store_click_context(business_day.output(out_dir, "search_log"), business_day)


def store_click_context(warehouse: Warehouse, business_day: BusinessDay) -> DataFrame:
    """Overwrite the ``daily_click_context`` table with the day's clicks."""
    clicks = events.search_clicks(
        business_day.snapshot("search_log"), business_day.rules
    )
    context_df = scoring.add_click_context(clicks).select(
        "key_word", "item_id", "raw_uid", "ts", "raw_pv_cnt", "min_ts", "max_ts"
    )
    return warehouse.table("daily_click_context").replace(context_df).read()


def window_click_context(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Add visitor context to all clicks in the window, so scores can be traced to their clicks."""
    return scoring.add_click_context(BusinessDay(spark, data_dir, day).clicks)


def query_impression_stats(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Store daily impression and visitor counts per keyword, sorted by impressions descending.

    Runs incrementally: only missing days are aggregated, and days older than the window expire.
    """
    table = Warehouse(spark, out_dir).dated("query_impression_stats")
    window = trailing_days(day)
    search_log = BusinessDay(spark, data_dir, day).table("search_log")
    unprocessed_df = scan_days(search_log, set(window) - set(table.done_days()))
    stats = traffic.query_impression_stats(events.search_impressions(unprocessed_df))
    table.create(stats.schema)
    if available_days := list_available_days(unprocessed_df):
        table.replace_days(
            stats, available_days, order_by=[desc("show_pv"), "key_word"]
        )
    table.expire(day, WINDOW_DAYS)
    return table.read(window)


def query_item_impression_stats(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Count the day's impressions and unique visitors per keyword and item."""
    search_log = BusinessDay(spark, data_dir, day).snapshot("search_log")
    return traffic.query_item_impression_stats(events.search_impressions(search_log))


def impression_candidate_categories(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Derive each query's candidate categories from the day's item impressions."""
    business_day = BusinessDay(spark, data_dir, day)
    stats = query_item_impression_stats(spark, data_dir, day)
    candidates = traffic.query_category_impressions(
        stats, business_day.item, business_day.snapshot("query_segments")
    )
    warehouse = business_day.output(
        out_dir, "search_log", "item_snapshot", "query_segments"
    )
    return warehouse.table("candidate_categories").replace(candidates).read()


def visitor_item_clicks(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Count the day's clicks per visitor, keyword and item, including blank keywords."""
    search_log = BusinessDay(spark, data_dir, day).snapshot("search_log")
    return traffic.visitor_item_clicks(
        events.search_clicks(search_log, keep_blank=True)
    )


def query_item_click_stats(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Count the day's clicks and unique clicking visitors per keyword and item."""
    return traffic.query_item_click_stats(visitor_item_clicks(spark, data_dir, day))


def query_category_ctr(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute click-through rate per keyword and category to identify irrelevant results."""
    business_day = BusinessDay(spark, data_dir, day)
    activity = events.search_activity(
        events.filter_client_version(business_day.window("search_log"))
    )
    return traffic.query_category_ctr(activity, business_day.item)


def click_position_rates(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute click-through rate by result position to measure position bias."""
    slots = attribution.build_result_slots(
        BusinessDay(spark, data_dir, day).window("search_log")
    )
    return attribution.click_position_rates(slots)


def trending_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY, base_days: int = 7
) -> DataFrame:
    """Find each day's fastest-rising keywords, whose long-term predictions may be stale."""
    stats = traffic.query_impression_stats(
        BusinessDay(spark, data_dir, day).impressions
    )
    return traffic.trending_queries(stats, trailing_days(day)[base_days], base_days)


def approx_query_visitors(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate unique visitors per keyword over 7, 30 and 180 days from stored daily sketches.

    Only days without a stored sketch are read from the log.
    """
    table = Warehouse(spark, out_dir).dated("visitor_sketches")
    window = trailing_days(day)
    impressions = BusinessDay(spark, data_dir, day).impressions
    unprocessed_df = scan_days(impressions, set(window) - set(table.done_days()))
    table.replace_days(sketches.daily_visitor_sketches(unprocessed_df))
    table.expire(day, WINDOW_DAYS)
    return sketches.estimate_period_visitors(
        table.read(window), day, periods=(7, 30, WINDOW_DAYS)
    )


def approx_heavy_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Find heavy-hitter keywords (at least 0.1% of impressions) using fixed memory."""
    return sketches.heavy_hitter_keywords(BusinessDay(spark, data_dir, day).impressions)
