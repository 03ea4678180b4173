"""Extract search clicks and result-list impressions from raw log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from aislemap.functions.log_fields import (
    DEFAULT_LOG_RULES,
    LogRules,
    SearchSurface,
    keyword,
    passes_version_gate,
    visitor_id,
)


def extract_keyword(
    log: DataFrame, rules: LogRules = DEFAULT_LOG_RULES, keep_blank: bool = False
) -> DataFrame:
    """Add ``key_word`` and drop the rows without one."""
    with_keyword = log.withColumn("key_word", keyword(rules.keyword_keys))
    return with_keyword.filter(
        "key_word IS NOT NULL" if keep_blank else "key_word != ''"
    )


def filter_client_version(
    log: DataFrame, rules: LogRules = DEFAULT_LOG_RULES, numeric: bool = False
) -> DataFrame:
    """Keep rows from app versions that log item events reliably."""
    return log.filter(passes_version_gate(numeric, rules.minimum_versions))


def extract_surface_events(
    log: DataFrame,
    surface: SearchSurface,
    rules: LogRules = DEFAULT_LOG_RULES,
    *,
    keep_blank: bool = False,
    null_safe_visitors: bool = False,
) -> DataFrame:
    """Filter the log to one search surface and add ``key_word`` and the visitor ID ``raw_uid``."""
    events = extract_keyword(
        log.filter(surface.is_event & surface.matches), rules, keep_blank
    )
    return events.withColumn(
        "raw_uid", visitor_id(null_safe_visitors, rules.visitor_columns)
    )


def search_clicks(
    log: DataFrame,
    rules: LogRules = DEFAULT_LOG_RULES,
    *,
    keep_blank: bool = False,
    numeric_versions: bool = False,
    null_safe_visitors: bool = False,
) -> DataFrame:
    """Extract search result clicks, keeping duplicates: ``pt, ts, key_word, item_id, raw_uid``."""
    # Filters run in the order written, so predicates on plain columns come before map lookups.
    supported = filter_client_version(
        log.filter(rules.clicks.is_event), rules, numeric_versions
    )
    clicks = extract_surface_events(
        supported,
        rules.clicks,
        rules,
        keep_blank=keep_blank,
        null_safe_visitors=null_safe_visitors,
    ).filter("kv['item_id'] != ''")
    return clicks.selectExpr(
        "pt", "ts", "key_word", "trim(kv['item_id']) AS item_id", "raw_uid"
    )


def search_impressions(
    log: DataFrame, rules: LogRules = DEFAULT_LOG_RULES
) -> DataFrame:
    """Extract result-list impressions: ``pt, ts, key_word, raw_uid, ids, version_ok``.

    Duplicates are kept. All app versions are included, but only rows with ``version_ok`` are
    comparable with clicks.
    """
    return extract_surface_events(log, rules.impressions, rules).select(
        "pt",
        "ts",
        "key_word",
        "raw_uid",
        expr("kv['ids'] AS ids"),
        passes_version_gate(minimums=rules.minimum_versions).alias("version_ok"),
    )


def filter_traceable_events(events: DataFrame) -> DataFrame:
    """Keep events that have the visitor ID and timestamp needed to correlate them with others."""
    return events.filter("raw_uid IS NOT NULL AND ts IS NOT NULL")


def explode_impressions(impressions: DataFrame) -> DataFrame:
    """Explode ``ids`` into rows of 1-based ``position`` and ``item_id``, keeping empty elements."""
    other_cols = [name for name in impressions.columns if name != "ids"]
    exploded = impressions.selectExpr(
        *other_cols, "posexplode(split(ids, ',')) AS (place, piece)"
    )
    return exploded.selectExpr(
        *other_cols, "place + 1 AS position", "trim(piece) AS item_id"
    )


def search_activity(
    log: DataFrame,
    rules: LogRules = DEFAULT_LOG_RULES,
    *,
    numeric_versions: bool = False,
    null_safe_visitors: bool = False,
) -> DataFrame:
    """Extract clicks and impressions in a single pass over the log.

    Columns are ``pt, ts, key_word, raw_uid, is_click``, with a click's ``item_id`` or an
    impression's ``ids``.
    """
    is_click = (
        rules.clicks.is_event
        & passes_version_gate(numeric_versions, rules.minimum_versions)
        & rules.clicks.matches
        & expr("kv['item_id'] != ''")
    )
    is_impression = rules.impressions.is_event
    # Filter on event type separately so the predicate is pushed down to the Parquet reader.
    candidates = log.filter(rules.clicks.is_event | is_impression)
    events = candidates.filter(is_click | (is_impression & rules.impressions.matches))
    return extract_keyword(events, rules).select(
        "pt",
        "ts",
        "key_word",
        visitor_id(null_safe_visitors, rules.visitor_columns).alias("raw_uid"),
        (~is_impression).alias("is_click"),
        when(~is_impression, expr("trim(kv['item_id'])")).alias("item_id"),
        when(is_impression, expr("kv['ids']")).alias("ids"),
    )
