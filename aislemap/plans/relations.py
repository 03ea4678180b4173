"""Query relationships derived from visitor sessions and shared items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.operators import click_graph, sessions, similarity
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay


def query_reformulations(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Mine follow-up queries as candidates for query rewriting and related searches."""
    return sessions.query_reformulations(BusinessDay(spark, data_dir, day).impressions)


def related_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Find the ten most similar keywords for each keyword, based on clicked items."""
    return similarity.nearest_keywords(BusinessDay(spark, data_dir, day).click_edges)


def approx_similar_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY, exact: bool = False
) -> DataFrame:
    """Find keyword pairs with nearly identical result sets, so they can share predictions.

    Misses about 1% of pairs unless the much more expensive ``exact`` join is requested.
    """
    business_day = BusinessDay(spark, data_dir, day)
    join = similarity.similar_sets if exact else similarity.likely_similar_sets
    return join(
        click_graph.count_item_impressions(business_day.impressions, business_day.item)
    )


def query_click_components(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Group keywords into connected components linked by repeatedly clicked items."""
    business_day = BusinessDay(spark, data_dir, day)
    return click_graph.keyword_components(
        click_graph.confirmed_links(business_day.clicks, business_day.item)
    )


def click_graph_category_spread(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Smooth sparse keywords' first-level categories by label propagation on the click graph."""
    business_day = BusinessDay(spark, data_dir, day)
    labels = click_graph.first_level_labels(business_day.item, business_day.levels)
    return click_graph.propagate_labels(business_day.click_edges, labels)
