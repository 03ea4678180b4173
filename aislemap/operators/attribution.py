"""Attribute clicks to positions in search result lists.

A click is attributed to an impression with the same visitor, keyword and item up to 30 minutes
earlier. Events are grouped into time buckets several times that long, so a match is in the same
bucket or at the edge of an adjacent one. This avoids pairing each impression with every click of
a high-volume visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, explode, expr

from aislemap.functions import text
from aislemap.functions.days import time_bucket
from aislemap.operators import catalog
from aislemap.operators.events import (
    explode_impressions,
    filter_client_version,
    search_activity,
    filter_traceable_events,
)
from aislemap.operators.groups import join_groups
from aislemap.sources.scratch import materialize

ATTRIBUTION_WINDOW_MS = 1_800_000

# Each bucket spans this many attribution windows, so few events fall near a bucket boundary.
_WINDOWS_PER_BUCKET = 8

_ATTRIBUTION_KEYS = ["raw_uid", "key_word", "item_id"]
_SEARCH_BUCKET_KEYS = "raw_uid, key_word, bucket"

# A 64-bit, single-hash Bloom filter of each bucket's clicked items rules out most impressions.
_ITEM_BIT = "shiftleft(1L, pmod(hash(item_id), 64))"
_CLICKED_BITS = f"bit_or(if(is_click, {_ITEM_BIT}, 0L))"
_MAY_BE_CLICKED = f"(clicked_bits & {_ITEM_BIT}) != 0"


def build_result_slots(
    log: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS, name_lists: bool = False
) -> DataFrame:
    """Return the non-empty result slots shown by trusted app versions, scanning the log once.

    Columns are ``raw_uid, ts, key_word, position, item_id, clicked`` and ``n_slots``, the number of
    times the list was logged. ``name_lists`` adds a ``shown`` digest to distinguish lists from the
    same search and timestamp.

    Lists are shuffled once, before exploding, with the clicks from their bucket and the start of
    the next. Only slots that may have been clicked are then sorted to find their item's next click.
    """
    activity = filter_traceable_events(search_activity(filter_client_version(log)))
    ordered_window = f"PARTITION BY {_SEARCH_BUCKET_KEYS} ORDER BY ts, item_id, ids"
    bucket_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    events = _assign_time_buckets(
        activity, window_ms, f"if(is_click, {-window_ms:d}, 0)"
    ).selectExpr(
        "*",
        f"{_CLICKED_BITS} OVER ({bucket_window}) AS clicked_bits",
        f"count(*) OVER ({ordered_window}) - rank() OVER ({ordered_window}) + 1 AS n_slots",
        f"row_number() OVER ({ordered_window}) > rank() OVER ({ordered_window}) AS is_repeat",
    )
    items = _explode_items(
        events.filter("NOT is_repeat").withColumn("shown", text.digest("ids"))
    )
    lookahead_window = f"""OVER (PARTITION BY {_SEARCH_BUCKET_KEYS}, item_id
                          ORDER BY ts DESC, is_click DESC ROWS UNBOUNDED PRECEDING)"""
    return (
        items.filter(_MAY_BE_CLICKED)
        .selectExpr(
            "*", f"min(if(is_click, ts, NULL)) {lookahead_window} AS next_click"
        )
        .unionByName(items.filter(f"NOT {_MAY_BE_CLICKED}"), allowMissingColumns=True)
        .filter("NOT is_click")
        .selectExpr(
            "raw_uid",
            "ts",
            "key_word",
            "position",
            "item_id",
            f"(next_click - ts <= {window_ms:d}) IS TRUE AS clicked",
            "n_slots",
            *(["shown"] if name_lists else []),
        )
    )


def count_slots(slots: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``n_slots`` and ``n_clicked`` by ``keys``."""
    return slots.groupBy(*keys).agg(
        F.sum("n_slots").alias("n_slots"),
        expr("sum(if(clicked, n_slots, 0)) AS n_clicked"),
    )


def click_position_rates(slots: DataFrame) -> DataFrame:
    """Compute the click-through rate at each position."""
    return count_slots(slots, "position").withColumn(
        "click_rate", expr("n_clicked / n_slots")
    )


def replay_category_boost(
    slots: DataFrame, tiers: DataFrame, item: DataFrame
) -> DataFrame:
    """Measure, per query, how reranking by leaf category grade moves the top clicked slot.

    ``slots`` must be built with ``name_lists``. Each slot takes the best grade among its item's
    categories, and ungraded slots sort last. Returns the mean reciprocal rank before and after,
    and the number of lists that improve or regress.
    """
    list_keys = ["raw_uid", "ts", "key_word", "shown"]
    slots = materialize(slots)
    clicked_lists = slots.filter("clicked").select(*list_keys).distinct()
    clicked_lists = clicked_lists.withColumn("term_query", text.terms("key_word"))
    grades = tiers.filter("level = 'leaf_cate'").selectExpr(
        "term_query", "cate_id AS cid", "cat_lv"
    )
    slot_categories = catalog.join_items(
        join_groups(slots, clicked_lists, list_keys),
        catalog.item_categories(item),
        "left",
    )
    click_rank_sql = "array_position(sort_array(collect_list(struct({}, clicked))).clicked, true)".format
    return (
        join_groups(slot_categories, grades, ["term_query", "cid"], "left")
        .groupBy(*list_keys, "term_query", "n_slots", "position", "clicked")
        .agg(expr("coalesce(min(cat_lv), 'ungraded') AS grade"))
        .groupBy(*list_keys, "term_query", "n_slots")
        .agg(
            expr(click_rank_sql("position")).alias("before"),
            expr(click_rank_sql("grade, position")).alias("after"),
        )
        .groupBy("term_query")
        .agg(
            expr("sum(n_slots) AS n_lists"),
            expr("sum(n_slots / before) / sum(n_slots) AS mrr_before"),
            expr("sum(n_slots / after) / sum(n_slots) AS mrr_after"),
            expr("sum(if(after < before, n_slots, 0)) AS n_better"),
            expr("sum(if(after > before, n_slots, 0)) AS n_worse"),
        )
    )


def attribute_clicks(
    activity: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Attribute each distinct click to its latest matching impression.

    Adds ``show_ts, position``, both null if nothing matches. Lists near the end of a bucket are
    replicated into the next, and each bucket is processed in time order, giving an as-of join with
    groups bounded by the bucket width. Lists are shuffled once and only then exploded into items.
    """
    events = _assign_time_buckets(
        filter_traceable_events(activity), window_ms, f"if(is_click, 0, {window_ms:d})"
    ).selectExpr(
        "*",
        f"{_CLICKED_BITS} OVER (PARTITION BY {_SEARCH_BUCKET_KEYS}) AS clicked_bits",
    )
    lookback_window = f"""OVER (PARTITION BY {_SEARCH_BUCKET_KEYS}, item_id
                       ORDER BY ts, is_click, position DESC ROWS UNBOUNDED PRECEDING)"""
    attributed_value_sql = f"max(if(ts - shown_at <= {window_ms:d}, {{}}, NULL))".format
    return (
        _explode_items(events.filter("clicked_bits != 0"))
        .filter(_MAY_BE_CLICKED)
        .selectExpr(
            "*",
            f"last(if(is_click, NULL, ts), true) {lookback_window} AS shown_at",
            f"last(if(is_click, NULL, position), true) {lookback_window} AS shown_in",
        )
        .filter("is_click")
        .groupBy(*_ATTRIBUTION_KEYS, "ts", "bucket")
        .agg(
            expr(attributed_value_sql("shown_at")).alias("show_ts"),
            expr(attributed_value_sql("shown_in")).alias("position"),
        )
        .drop("bucket")
    )


def _assign_time_buckets(
    events: DataFrame, window_ms: int, offset_sql: str
) -> DataFrame:
    """Assign each event a ``bucket``, replicating it if ``offset_sql`` ms later falls in another."""
    bucket_ms = _WINDOWS_PER_BUCKET * window_ms
    event_bucket = time_bucket("ts", bucket_ms)
    offset_bucket = event_bucket + expr(
        f"floor((pmod(ts, {bucket_ms}) + {offset_sql}) / {bucket_ms})"
    )
    return events.withColumn(
        "bucket", explode(array_distinct(array(event_bucket, offset_bucket)))
    )


def _explode_items(events: DataFrame) -> DataFrame:
    """Return one row per click and one per non-empty ``position`` in each result list."""
    exploded = explode_impressions(
        events.withColumnRenamed("item_id", "target").fillna({"ids": ""})
    )
    item_events = exploded.withColumn(
        "item_id", expr("if(is_click, target, item_id)")
    ).drop("target")
    return item_events.filter("is_click OR item_id != ''")
