"""Click streams. State is keyed, so the cost of a micro-batch stays constant throughout the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, lit

from aislemap.operators import catalog, events
from aislemap.operators.scoring import CLICK_WEIGHT, LAST_CLICK_BONUS
from aislemap.sources.scratch import materialize
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming.runner import TableStream, cached

_QUERY_DAY_KEYS = ["pt", "key_word"]
_SEARCH_KEYS = [*_QUERY_DAY_KEYS, "raw_uid"]
_QUERY_ITEM_KEYS = [*_QUERY_DAY_KEYS, "item_id"]


def click_ingest(log: DataFrame, out: Warehouse) -> TableStream:
    """Ingest search clicks into daily partitions, dropping duplicates however late they arrive."""
    clicks = events.search_clicks(log)
    table = out.dated("search_clicks")
    table.create(clicks.schema)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.append(batch_df, batch_id)

    return TableStream(clicks.dropDuplicates(), apply_batch, table)


def last_click_scores(log: DataFrame, out: Warehouse) -> TableStream:
    """Maintain daily keyword-item click weights, with a bonus for each visitor's latest click."""
    clicks = events.search_clicks(log)
    table = out.keyed("last_click_scores", _QUERY_ITEM_KEYS)
    totals = (
        clicks.selectExpr(*_QUERY_ITEM_KEYS, "1L AS n_clicks", "0L AS n_last")
        .unionByName(_compute_last_click_deltas(clicks).withColumn("n_clicks", lit(0)))
        .groupBy(*_QUERY_ITEM_KEYS)
        .agg(*[F.sum(name).alias(name) for name in ("n_clicks", "n_last")])
        .withColumn(
            "weight", expr(f"{CLICK_WEIGHT} * n_clicks + {LAST_CLICK_BONUS} * n_last")
        )
    )
    return TableStream(totals, table.upsert, table, output_mode="update")


def _compute_last_click_deltas(clicks: DataFrame) -> DataFrame:
    """Return the signed changes to each item's last-click count as ``n_last``.

    Each task pre-aggregates to its latest clicks per search, so a crawler's clicks are never all
    collected in one place. These candidates form the search's state, each tagged with the timestamp
    Spark logs for its micro-batch. The latest clicks overall receive the bonus, and it is retracted
    from the latest clicks of the previous batches.
    """

    def keep_latest_clicks(batches):
        for pdf in batches:
            latest = pdf[
                pdf.ts == pdf.groupby(_SEARCH_KEYS, dropna=False).ts.transform("max")
            ]
            yield latest.groupby(list(pdf.columns), dropna=False, as_index=False).size()

    def build_delta_sql(candidates_col: str, sign: str) -> str:
        latest = f"filter({candidates_col}, c -> c.ts = {candidates_col}_ts)"
        return f"transform({latest}, c -> struct(c.item_id AS item_id, {sign}c.size AS n_last))"

    timestamped_clicks = clicks.where("ts IS NOT NULL").select(
        *_SEARCH_KEYS, "ts", "item_id"
    )
    return (
        timestamped_clicks.mapInPandas(
            keep_latest_clicks, f"{timestamped_clicks.schema.toDDL()}, size bigint"
        )
        .withColumn("batch", current_timestamp())
        .groupBy(*_SEARCH_KEYS)
        .agg(expr("collect_list(struct(ts, item_id, size, batch)) AS after"))
        .withColumn(
            "before", expr("filter(after, c -> c.batch != current_timestamp())")
        )
        .selectExpr(
            "*", "array_max(after.ts) AS after_ts", "array_max(before.ts) AS before_ts"
        )
        .selectExpr(
            *_QUERY_DAY_KEYS,
            f"inline({build_delta_sql('after', '+')} || {build_delta_sql('before', '-')})",
        )
    )


def top_category(
    log: DataFrame, item: DataFrame, levels: DataFrame, out: Warehouse
) -> TableStream:
    """Maintain each keyword's most clicked leaf category per day, using a static catalog."""
    table = out.keyed("top_category", _QUERY_DAY_KEYS)
    leaf_items = materialize(
        catalog.filter_leaf_categories(catalog.item_categories(item), levels)
    )
    # The sketch is sized to hold every leaf category, so its counts are complete and exact.
    sketch_size = levels.count() + 1
    counts = expr(f"approx_top_k(cid, {sketch_size}, {max(sketch_size, 8)}) AS counts")
    top_categories = (
        catalog.join_items(events.search_clicks(log), leaf_items)
        .groupBy(*_QUERY_DAY_KEYS)
        .agg(counts, count("*").alias("total_clicks"))
        .selectExpr(
            *_QUERY_DAY_KEYS,
            "array_min(transform(counts, c -> struct(-c.count, c.item))).item AS cid",
            "array_max(counts.count) AS n_clicks",
            "total_clicks",
            "bigint(size(counts)) AS n_categories",
        )
    )
    return TableStream(top_categories, table.upsert, table, output_mode="update")
