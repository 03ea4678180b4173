"""Score and grade categories for each query from click data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import end_of_day_ms
from aislemap.operators import grading, profiles, ranking, scoring, serving
from aislemap.operators.catalog import LEVELS
from aislemap.operators.scoring import ScoringOptions
from aislemap.parallel import for_each
from aislemap.plans.business_day import DEFAULT_DAY, SCORE_INPUTS, BusinessDay
from aislemap.sources.scratch import materialize
from aislemap.sources.warehouse import Warehouse

# Retention period for the daily category score archive.
SCORE_RETENTION_DAYS = 5


def predict_query_categories(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    dictionary: DataFrame | None = None,
    options: ScoringOptions = scoring.STANDARD_OPTIONS,
) -> DataFrame:
    """Predict and grade up to 15 categories per query at each level, from the raw log.

    Spelling variants are grouped by built-in tokens, or by a date-partitioned ``dictionary``.
    """
    scores = BusinessDay(spark, data_dir, day, options).level_scores(dictionary)
    entry_columns = ["cate_id", "cate_name", "wt_clk", "nm_wt_clk", "cat_lv", "is_peak"]
    return grading.entropy_tiers(scores).select(
        "term_query", "level", "rank", *entry_columns
    )


def query_item_scores(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    options: ScoringOptions = scoring.STANDARD_OPTIONS,
) -> DataFrame:
    """Score each (keyword, clicked item) pair, applying a last-click bonus and time decay."""
    return BusinessDay(spark, data_dir, day, options).item_scores


def query_category_scores(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
    options: ScoringOptions = scoring.STANDARD_OPTIONS,
) -> DataFrame:
    """Score each (keyword, category) pair and archive the day, unless it is already archived."""
    facts = BusinessDay(spark, data_dir, day, options)
    out = Warehouse(spark, out_dir)
    if day not in out.dated("query_category_scores").done_days():
        out = facts.output(out_dir, "search_log", "item_snapshot", "query_segments")
    return archive_category_scores(
        out, facts.category_scores(facts.table("query_segments")), day
    )


def archive_category_scores(
    out: Warehouse, scores: DataFrame, day: int, rebuild: bool = False
) -> DataFrame:
    """Archive a day's scores and expire old partitions; ``rebuild`` overwrites an archived day."""
    archive = out.dated("query_category_scores")
    if rebuild or day not in archive.done_days():
        daily_scores = scores.selectExpr(
            "key_word",
            "term_query",
            "tw_query",
            "cid",
            "click_score",
            f"{day:d}L AS pt",
        )
        archive.replace_days(daily_scores, [day])
    archive.expire(day, SCORE_RETENTION_DAYS)
    return archive.read([day])


def query_level_scores(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
    options: ScoringOptions = scoring.STANDARD_OPTIONS,
) -> DataFrame:
    """Roll up each normalized query's scores to leaf, second-level and first-level categories."""
    facts = BusinessDay(spark, data_dir, day, options)
    return store_level_scores(
        facts.output(out_dir, *SCORE_INPUTS), facts.segmented_level_scores
    )


def store_level_scores(out: Warehouse, level_scores: DataFrame) -> DataFrame:
    """Overwrite one table per level, clustered by query and sorted by descending score."""
    scores = materialize(level_scores)

    def store_level(level: str) -> None:
        level_df = scores.filter(f"level = '{level}'")
        out.table(f"query_{level}_scores").replace(
            ranking.partition_and_sort_scores(level_df)
        )

    for_each(out.spark, LEVELS, store_level)
    return read_level_scores(out)


def read_level_scores(out: Warehouse) -> DataFrame:
    """Read and union the three per-level score tables."""
    tables = [out.table(f"query_{level}_scores").read() for level in LEVELS]
    return reduce(DataFrame.unionByName, tables)


def query_profiles(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Serialize each query's scores into three sorted lists, stored under plain and Base64 keys."""
    facts = BusinessDay(spark, data_dir, day)
    return store_query_profiles(
        facts.output(out_dir, *SCORE_INPUTS), facts.segmented_level_scores
    )


def store_query_profiles(out: Warehouse, level_scores: DataFrame) -> DataFrame:
    """Overwrite both profile tables: one keyed by query, the other by Base64 row key."""
    profile_table = out.table("query_profiles").replace(
        profiles.build_query_profiles(level_scores)
    )
    keyed_profiles = profiles.add_rowkey(profile_table.read(), "term_query")
    return out.table("query_profiles_by_rowkey").replace(keyed_profiles).read()


def top_leaf_categories(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """List each query's grade-A leaf categories for search engine filtering or boosting."""
    facts = BusinessDay(spark, data_dir, day)
    return store_top_leaves(
        facts.output(out_dir, *SCORE_INPUTS), facts.segmented_level_scores
    )


def store_top_leaves(out: Warehouse, level_scores: DataFrame) -> DataFrame:
    """Overwrite the table of grade-A leaf categories."""
    tiers = grading.entropy_tiers(scoring.filter_scored_leaves(level_scores))
    return (
        out.table("top_leaf_categories")
        .replace(serving.top_leaf_categories(tiers))
        .read()
    )


def query_head_ranking(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank all queries by their top five leaf scores and write them in rank order."""
    facts = BusinessDay(spark, data_dir, day)
    ranked = ranking.rank_queries(
        ranking.query_head_score(facts.segmented_level_scores)
    )
    table = facts.output(out_dir, *SCORE_INPUTS).table("query_head_ranking")
    return table.replace(ranked.orderBy("rank")).read()


def corrected_leaf_scores(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    options: ScoringOptions = scoring.CORRECTED_OPTIONS,
) -> DataFrame:
    """Compare standard leaf scores with those under ``options`` to assess a switch's impact."""
    return scoring.compare_leaf_scores(
        standard=BusinessDay(spark, data_dir, day).segmented_level_scores,
        corrected=BusinessDay(spark, data_dir, day, options).segmented_level_scores,
    )


def click_time_category_scores(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Score keywords by item category at click time, and count clicks on recategorized items."""
    facts = BusinessDay(spark, data_dir, day)
    weights = scoring.last_click_weights(facts.clicks)
    item_history = facts.table("item_snapshot").filter(f"pt <= {day:d}")
    return scoring.click_time_category_scores(
        weights, item_history, day, end_of_day_ms(day)
    )
