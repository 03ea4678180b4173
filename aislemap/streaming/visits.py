"""Streaming click attribution and sessionization, where late events can change earlier results.

Both store their events in a history table, by visitor and 30-minute bucket. Each micro-batch finds
the buckets it can affect, reruns the batch operator on only those buckets, and upserts the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, xxhash64

from aislemap.functions.days import time_bucket
from aislemap.operators import attribution, events, sessions
from aislemap.operators.groups import join_groups
from aislemap.sources.scratch import temporarily
from aislemap.sources.tables import Table
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming.runner import TableStream

# Rows are clustered into periods of about a day. Each micro-batch filters on its own periods, so
# predicate pushdown skips all other Parquet row groups. Periods wrap around, which bounds the size
# of the filter regardless of device clock skew.
_PERIOD = "pmod(bucket div 48, 1024)"

_NEARBY_BUCKETS = "explode(sequence(bucket - 1, bucket + 1)) AS bucket"


def click_attribution(log: DataFrame, out: Warehouse) -> TableStream:
    """Attribute each click to the result list and position of its item's latest prior impression.

    A click and an impression are joined in the micro-batch where the second of the two arrives. The
    table keeps the best matching impression for each click across all batches.
    """
    history = out.table("attribution_events")
    table = out.keyed(
        "attributed_clicks",
        key=["raw_uid", "key_word", "item_id", "ts"],
        prefer=["show_ts DESC NULLS LAST", "position"],
    )
    bucket = time_bucket("ts", attribution.ATTRIBUTION_WINDOW_MS)
    # A hashed join key is safe: a collision only reprocesses extra events, which is harmless.
    search_hash = xxhash64("raw_uid", "key_word").alias("search")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_events, new_events = _append_to_history(
            history, batch_df.withColumn("bucket", bucket), batch_id
        )
        affected_buckets = new_events.select(search_hash, "bucket").selectExpr(
            "search", _NEARBY_BUCKETS
        )
        candidates = _filter_by_buckets(
            prior_events.select("*", search_hash), affected_buckets
        ).drop("search")
        table.upsert(
            attribution.attribute_clicks(new_events.unionByName(candidates)), batch_id
        )

    return TableStream(
        events.filter_traceable_events(events.search_activity(log)), apply_batch, table
    )


def search_sessions(log: DataFrame, out: Warehouse) -> TableStream:
    """Maintain each visitor's search sessions, merging any that a late event connects."""
    history = out.table("session_fragments")
    spans = out.table("session_spans")
    table = out.keyed("search_sessions", ["raw_uid", "start_ts"])

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_fragments, new_fragments = _append_to_history(
            history, sessions.session_fragments(batch_df), batch_id
        )
        if not spans.exists():
            upsert_sessions(new_fragments, batch_id)
            return
        # ``spans`` holds every session ever written. A superseded session is contained in the one
        # it was merged into, so matching it again is harmless.
        affected_spans = _filter_by_buckets(
            spans.read(), new_fragments.selectExpr("raw_uid", _NEARBY_BUCKETS)
        )
        with temporarily(
            affected_spans.select("raw_uid", "start_ts", "end_ts").distinct()
        ) as stale_sessions:
            reopened = _filter_by_buckets(
                prior_fragments,
                _session_buckets(stale_sessions).select("raw_uid", "bucket"),
            )
            upsert_sessions(
                new_fragments.unionByName(reopened), batch_id, stale_sessions
            )

    def upsert_sessions(
        fragments: DataFrame, batch_id: int, stale_sessions: DataFrame | None = None
    ) -> None:
        merged = sessions.merge_sessions(fragments)
        _, new_spans = _append_to_history(spans, _session_buckets(merged), batch_id)
        updates = new_spans.filter(
            col("bucket") == time_bucket("start_ts", sessions.SESSION_GAP_MS)
        )
        table.upsert(updates.select(merged.columns), batch_id, delete=stale_sessions)

    return TableStream(events.search_activity(log), apply_batch, table)


def _append_to_history(
    history: Table, df: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append ``df`` to ``history`` and return (rows of earlier batches, rows of this batch)."""
    tagged_df = df.selectExpr("*", f"{_PERIOD} AS period", f"{batch_id}L AS batch")
    history_df = history.append(
        tagged_df.sortWithinPartitions("period"), batch_id
    ).read()
    return history_df.filter(f"batch < {batch_id}"), history_df.filter(
        f"batch = {batch_id}"
    )


def _filter_by_buckets(history_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the rows of ``history_df`` that match a row in ``buckets``."""
    periods = [
        str(period) for (period,) in buckets.selectExpr(_PERIOD).distinct().collect()
    ]
    pruned_df = history_df.filter(
        f"period IN ({', '.join(periods)})" if periods else "false"
    )
    return join_groups(pruned_df, buckets.distinct(), buckets.columns, "left_semi")


def _session_buckets(spans: DataFrame) -> DataFrame:
    """Explode each session into one row per time bucket that it covers."""
    first_bucket, last_bucket = (
        time_bucket(ts, sessions.SESSION_GAP_MS) for ts in ("start_ts", "end_ts")
    )
    return spans.withColumn("bucket", explode(sequence(first_bucket, last_bucket)))
