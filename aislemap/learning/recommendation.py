"""Recommend additional items for a keyword from items co-clicked under other keywords.

This is an item-based nearest-neighbour model. The similarity of one item to another is the
probability of the most likely two-step random walk between them, via a keyword with clicks on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from aislemap.operators.groups import (
    join_groups,
    partition_by,
    top_per_group,
    with_global_rank,
    with_group_totals,
)
from aislemap.sources.scratch import materialize

_CHUNK_SIZE = 1024

# Growth factor for the neighbour limit when a keyword exhausts its neighbour lists.
_EXPANSION_FACTOR = 8


def item_neighbours(
    edges: DataFrame, k: int = 20, of: DataFrame | None = None
) -> DataFrame:
    """Return each item's exact ``k`` nearest neighbours as ``item, neighbour, similarity``.

    Similarities use all click edges. Only a keyword's ``k + 1`` most clicked items can be nearest
    neighbours via that keyword, which avoids a full self-join of its items. If ``of`` is given,
    neighbours are computed only for its items.
    """
    keyword_edges = with_group_totals(edges, ["key_word"], total=F.sum("n_clicks"))
    second_hop = top_per_group(
        keyword_edges, ["key_word"], [desc("n_clicks"), "item"], k + 1
    ).selectExpr("key_word", "item AS neighbour", "n_clicks / total AS next_step")
    source_edges = (
        edges
        if of is None
        else join_groups(edges, of.select("item"), ["item"], "left_semi")
    )
    first_hop = with_group_totals(source_edges, ["item"], total=F.sum("n_clicks"))
    similarities = (
        join_groups(
            partition_by(first_hop, "item", "key_word"),
            second_hop,
            ["key_word"],
            "left",
        )
        .groupBy("item", "neighbour")
        .agg(expr("max(n_clicks / total * next_step) AS similarity"))
        .filter("item IS DISTINCT FROM neighbour")
    )
    return top_per_group(
        similarities, ["item"], [desc("similarity"), "neighbour"], k
    ).drop("rank")


def item_popularity(edges: DataFrame) -> DataFrame:
    """Return every clicked item with its ``rank`` by total clicks."""
    totals = edges.groupBy("item").agg(F.sum("n_clicks").alias("n_clicks"))
    return with_global_rank(totals, [desc("n_clicks"), "item"])


def recommend(
    edges: DataFrame, neighbours: DataFrame, popularity: DataFrame, k: int = 10
) -> DataFrame:
    """Return each keyword's top ``k`` unclicked items as ``key_word, rank, item_id, score``.

    Items reachable from the keyword's clicked items have non-negative scores. If fewer than ``k``
    are reachable, the list is padded with the most popular items, which have negative scores.
    """
    join_keys = ["key_word", "item"]
    order_by = [desc("score"), "item"]
    candidates = _find_reachable_items(edges, neighbours, k)
    fallback = _popular_fallback_items(edges, candidates, popularity, k)
    fallback = fallback.join(
        edges.select(*join_keys).unionByName(candidates.select(*join_keys)),
        join_keys,
        "left_anti",
    )
    top_items = top_per_group(
        candidates.unionByName(fallback), ["key_word"], order_by, k
    )
    return top_items.selectExpr("key_word", "rank", "item AS item_id", "score")


def _find_reachable_items(edges: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Find at least ``k`` unclicked items per keyword, or all reachable ones if there are fewer.

    Keywords with too few candidates reuse them as seeds for the next expansion. When that finds
    nothing new, the neighbour limit is raised if any neighbour list may have been truncated.
    """
    clicked = edges.selectExpr(
        "key_word", "item", "double(n_clicks) AS score", "0 AS is_found"
    )
    candidates = _expand_seeds(clicked, neighbours, k)
    seeds = clicked.unionByName(candidates)
    limit = initial_limit = (
        neighbours.groupBy("item").count().agg(F.max("count")).first()[0] or 1
    )
    while True:
        seeds = with_group_totals(seeds, ["key_word"], n_found=F.sum("is_found"))
        seeds = materialize(seeds.filter(f"n_found < {k:d}").drop("n_found"))
        seed_items = seeds.select("item").distinct()
        if limit > initial_limit:
            neighbours = materialize(item_neighbours(edges, limit, of=seed_items))
        new_items = _expand_seeds(seeds, neighbours, k)
        if not new_items.isEmpty():
            candidates = candidates.unionByName(new_items)
            seeds = seeds.unionByName(new_items)
            continue
        items_at_limit = (
            neighbours.groupBy("item").count().filter(f"count >= {limit:d}")
        )
        if items_at_limit.join(seed_items, "item").isEmpty():
            return candidates.drop("is_found")
        limit *= _EXPANSION_FACTOR


def _expand_seeds(seeds: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` neighbours of each keyword's seed items, excluding the seeds."""
    keys = ["key_word", "item"]
    candidates = (
        join_groups(partition_by(seeds, *keys), neighbours, ["item"])
        .groupBy("key_word", col("neighbour").alias("item"))
        .agg(expr("round(sum(score * similarity), 9) AS score"))
        .join(seeds, keys, "left_anti")
    )
    top_items = top_per_group(candidates, ["key_word"], [desc("score"), "item"], k)
    return materialize(top_items.selectExpr(*keys, "score", "1 AS is_found"))


def _popular_fallback_items(
    edges: DataFrame, candidates: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """For keywords short of candidates, return enough popular items to include ``k`` unclicked."""
    depths = (
        edges.selectExpr("key_word", "true AS is_own")
        .unionByName(candidates.selectExpr("key_word", "false AS is_own"))
        .groupBy("key_word")
        .agg(
            expr(f"count_if(is_own) + {k:d} AS depth"),
            expr("count_if(NOT is_own) AS found"),
        )
        .filter(f"found < {k:d}")
    )
    # Generate ranks in chunks to avoid large arrays for keywords with many items.
    ranks = depths.selectExpr(
        "*", f"explode(sequence(1, depth, {_CHUNK_SIZE})) AS first"
    ).selectExpr(
        "key_word",
        f"explode(sequence(first, least(first + {_CHUNK_SIZE - 1}, depth))) AS rank",
    )
    return join_groups(ranks, popularity, ["rank"]).selectExpr(
        "key_word", "item", "1 / (rank + 1) - 1 AS score"
    )
