"""Bipartite click graph between keywords and clicked items."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from aislemap.functions.text import parse_item_id
from aislemap.operators.catalog import filter_by_valid_items, valid_items
from aislemap.operators.components import connected_components
from aislemap.operators.events import explode_impressions
from aislemap.operators.groups import join_groups, with_group_totals
from aislemap.sources.scratch import materialize

# Iterations in one query plan reuse the graph's shuffles, but a long plan is slow to optimise.
_ITERATIONS_PER_PLAN = 4


def click_edges(clicks: DataFrame, item: DataFrame) -> DataFrame:
    """Count clicks per keyword and valid item: ``key_word, item, n_clicks``."""
    return filter_by_valid_items(
        _group_by_keyword_item(clicks).agg(count("*").alias("n_clicks")), item
    )


def count_item_impressions(impressions: DataFrame, item: DataFrame) -> DataFrame:
    """Count impressions per keyword and valid item: ``key_word, item, show_pv``."""
    exploded = explode_impressions(impressions)
    return filter_by_valid_items(
        _group_by_keyword_item(exploded).agg(count("*").alias("show_pv")), item
    )


def confirmed_links(
    clicks: DataFrame, item: DataFrame, min_visitors: int = 2
) -> DataFrame:
    """Return ``key_word, item`` pairs clicked by at least ``min_visitors`` distinct visitors."""
    pairs = _group_by_keyword_item(clicks).agg(
        count_distinct("raw_uid").alias("n_visitors")
    )
    return filter_by_valid_items(
        pairs.filter(f"n_visitors >= {min_visitors:d}"), item
    ).drop("n_visitors")


def _group_by_keyword_item(events: DataFrame) -> GroupedData:
    return events.groupBy("key_word", parse_item_id("item_id").alias("item"))


def keyword_components(links: DataFrame) -> DataFrame:
    """Assign linked keywords to connected components: ``key_word, component, n_queries, n_items``.

    Each keyword is represented by its minimum item ID, with an edge to each of its other items.
    The resulting graph has only numeric nodes and no more edges than there are input links.
    """
    anchored = materialize(with_group_totals(links, ["key_word"], anchor=F.min("item")))
    roots = connected_components(anchored.selectExpr("anchor AS a", "item AS b"))
    assigned = join_groups(
        anchored, roots.withColumnRenamed("node", "item"), ["item"], "left"
    )
    assigned = assigned.withColumn("root", coalesce("root", "item"))
    components = assigned.groupBy("root").agg(
        F.min("key_word").alias("component"),
        F.expr("count_if(item = anchor) AS n_queries"),
        count_distinct("item").alias("n_items"),
    )
    keywords = assigned.filter("item = anchor").select("key_word", "root")
    return join_groups(keywords, components, ["root"]).drop("root")


def first_level_labels(item: DataFrame, levels: DataFrame) -> DataFrame:
    """Label items in leaf categories with their minimum first-level ID: ``item, cate1_id``."""
    return (
        valid_items(item)
        .join(levels, F.expr("cid = leaf_cate_id"))
        .groupBy(col("id").alias("item"))
        .agg(F.min("cate1_id").alias("cate1_id"))
    )


def propagate_labels(
    edges: DataFrame, labels: DataFrame, iterations: int = 10, retention: float = 0.5
) -> DataFrame:
    """Propagate items' first-level categories over the graph: ``key_word, cate1_id, share``.

    Each iteration sets a keyword's shares to the click-weighted mean of its items. Each item then
    blends its own label, weighted by ``retention``, with the mean of its keywords. There are few
    root categories, so each gets a column, which keeps the aggregation in whole-stage codegen.
    """
    graph = materialize(join_groups(edges, labels, ["item"]))
    roots = sorted(
        row.cate1_id for row in graph.select("cate1_id").distinct().collect()
    )
    if not roots:
        return graph.selectExpr("key_word", "cate1_id", "1D AS share")
    share_cols = [f"share_{root}" for root in roots]
    one_hot = [f"double(cate1_id = {root})" for root in roots]
    blended = [
        f"{retention}D * {a} + {1 - retention}D * {b}"
        for a, b in zip(one_hot, share_cols)
    ]

    def build_weighted_means(exprs: list[str]) -> list:
        means = [f"sum(n_clicks * ({expr})) / sum(n_clicks)" for expr in exprs]
        return [F.expr(f"{mean} AS {name}") for mean, name in zip(means, share_cols)]

    item_aggs = build_weighted_means(share_cols)
    keyword_aggs = build_weighted_means(blended)
    keywords = graph.groupBy("key_word").agg(*build_weighted_means(one_hot))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            keywords = materialize(keywords)
        items = (
            join_groups(keywords, graph, ["key_word"]).groupBy("item").agg(*item_aggs)
        )
        keywords = (
            join_groups(items, graph, ["item"]).groupBy("key_word").agg(*keyword_aggs)
        )
    stack_args = ", ".join(f"{root}L, {name}" for root, name in zip(roots, share_cols))
    return keywords.selectExpr(
        "key_word", f"stack({len(roots)}, {stack_args}) AS (cate1_id, share)"
    ).filter("share > 0")
