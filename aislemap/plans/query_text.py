"""Text-based query analysis and category prediction for queries without click data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions import text
from aislemap.operators import brands, grading, matching, scoring
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.scratch import materialize


def spelling_variants(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Map spelling variants with identical terms to the variant with the most impressions."""
    return matching.spelling_variants(BusinessDay(spark, data_dir, day).impressions)


def brand_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Detect brands in queries and split each matching query into brand and remaining terms."""
    facts = BusinessDay(spark, data_dir, day)
    aliases = brands.brand_aliases(facts.snapshot("brand_snapshot"))
    return matching.split_brand_queries(
        matching.viewed_queries(facts.impressions), aliases
    )


def query_category_name_matches(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Match each query to the three most similar category names."""
    facts = BusinessDay(spark, data_dir, day)
    queries = matching.viewed_queries(facts.impressions)
    return matching.match_category_names(queries, facts.snapshot("category_snapshot"))


def term_category_affinity(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute the affinity between each term and leaf category from product titles."""
    facts = BusinessDay(spark, data_dir, day)
    return matching.term_category_affinity(facts.product, facts.levels)


def unclicked_query_categories(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Predict three fallback leaf categories by term affinity for queries with no click score."""
    facts = BusinessDay(spark, data_dir, day)
    leaf_scores = scoring.filter_scored_leaves(facts.level_scores())
    viewed_queries = facts.viewed_terms.select("term_query").distinct()
    unscored_queries = viewed_queries.join(leaf_scores, "term_query", "left_anti")
    affinity = matching.term_category_affinity(facts.product, facts.levels)
    return matching.predict_categories_by_affinity(unscored_queries, affinity)


def best_query_leaves(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Assign each viewed query a leaf category by clicks, falling back to brand, then titles."""
    facts = BusinessDay(spark, data_dir, day)
    queries = facts.viewed_terms.select("term_query").distinct()
    best_scores = grading.top_categories(
        scoring.filter_scored_leaves(facts.level_scores()), k=1
    )
    by_clicks = materialize(
        queries.join(best_scores, "term_query", "left").selectExpr(
            "term_query", "cate_id AS cid"
        )
    )
    by_brand = (
        brands.brand_tiers(facts.alias_counts, facts.levels)
        .filter("level = 'leaf_cate' AND rank = 1")
        .select(text.terms("brand_name"), "cate_id")
        .toDF("term_query", "cid")
    )
    affinity = matching.term_category_affinity(facts.product, facts.levels)
    by_titles = matching.predict_categories_by_affinity(
        by_clicks.filter("cid IS NULL"), affinity, k=1
    )
    sources = {
        "clicks": by_clicks.filter("cid IS NOT NULL"),
        "brand": by_brand,
        "titles": by_titles,
    }
    return matching.coalesce_predictions(by_clicks, sources)


def zero_result_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Find zero-result keywords and count the products whose titles match them."""
    facts = BusinessDay(spark, data_dir, day)
    zero_result_keywords = matching.zero_result_keywords(facts.window("search_log"))
    return matching.count_title_matches(zero_result_keywords, facts.product)
