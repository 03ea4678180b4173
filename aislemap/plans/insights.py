"""Reports on the scores and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import WINDOW_DAYS, end_of_day_ms
from aislemap.operators import (
    attribution,
    demand,
    events,
    grading,
    ranking,
    scoring,
    sketches,
)
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay


def query_click_entropy(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute click entropy per query and category level as a measure of query ambiguity."""
    return grading.click_entropy(
        BusinessDay(spark, data_dir, day).segmented_level_scores
    )


def grader_agreement(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compare the entropy and threshold graders to assess the impact of switching."""
    return grading.grader_agreement(BusinessDay(spark, data_dir, day).level_scores())


def next_day_hit_rate(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compute the hit rate of the day's predicted categories against next-day clicks."""
    facts = BusinessDay(spark, data_dir, day)
    clicks = events.search_clicks(facts.next_day_log)
    tiers = grading.entropy_tiers(facts.level_scores())
    return demand.hit_rates(clicks, tiers, facts.item, facts.levels)


def category_boost_replay(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Evaluate boosting by re-ranking next-day search results with predicted categories first."""
    facts = BusinessDay(spark, data_dir, day)
    slots = attribution.build_result_slots(facts.next_day_log, name_lists=True)
    return attribution.replay_category_boost(
        slots, grading.entropy_tiers(facts.level_scores()), facts.item
    )


def scoring_backtest(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    horizons: Sequence[int] = (30, WINDOW_DAYS, 720),
    bonuses: Sequence[int] = (0, scoring.LAST_CLICK_BONUS, 200),
) -> DataFrame:
    """Backtest combinations of decay horizon and last-click bonus against next-day clicks.

    Clicks always come from the 180-day window; a longer horizon only slows their decay.
    """
    facts = BusinessDay(spark, data_dir, day)
    best_leaves = demand.best_leaf_per_setting(
        facts.activity,
        facts.item,
        facts.levels,
        as_of_ms=end_of_day_ms(day),
        settings=list(product(horizons, bonuses)),
    )
    clicks = events.search_clicks(facts.next_day_log)
    return demand.first_leaf_hit_rates(clicks, best_leaves, facts.item, facts.levels)


def category_top_queries(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """List the top 20 queries for each category."""
    return ranking.category_top_queries(
        BusinessDay(spark, data_dir, day).segmented_level_scores
    )


def category_demand_supply(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Compare search demand with the supply of active products, per category and overall."""
    facts = BusinessDay(spark, data_dir, day)
    return demand.category_demand_supply(facts.clicks, facts.item, facts.levels)


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Estimate score quantiles per category, for setting thresholds on weak predictions."""
    return sketches.score_quantiles(
        BusinessDay(spark, data_dir, day).segmented_level_scores
    )
