"""Approximate aggregations using mergeable sketches, for when exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from aislemap.functions.days import add_days
from aislemap.sources.scratch import materialize

# A visitor sketch has 2^14 registers: at most 16 KB, with a standard error below 1%.
HLL_PRECISION = 14

# Number of groups used to merge the per-task frequent-items sketches.
_MERGE_GROUPS = 256


def daily_visitor_sketches(impressions: DataFrame) -> DataFrame:
    """Build a view count and HyperLogLog sketch for non-null visitors, per day and keyword."""
    return (
        impressions.filter("raw_uid IS NOT NULL")
        .groupBy("pt", "key_word")
        .agg(
            count("*").alias("show_pv"),
            # Hash first because the sketch ignores the empty string, which is a valid visitor ID.
            hll_sketch_agg(xxhash64("raw_uid"), HLL_PRECISION).alias("visitors"),
        )
    )


def estimate_period_visitors(
    sketches: DataFrame, day: int, periods: Sequence[int]
) -> DataFrame:
    """Sum views and estimate unique visitors per keyword over trailing windows ending on ``day``.

    ``periods`` gives the window lengths in days.
    """
    stack_args = ", ".join(f"{days:d}, {add_days(day, 1 - days)}" for days in periods)
    return (
        sketches.selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (days, first_pt)"
        )
        .filter(f"pt BETWEEN first_pt AND {day:d}")
        .groupBy("key_word", "days")
        .agg(
            F.sum("show_pv").alias("show_pv"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("show_uv"),
        )
    )


def heavy_hitter_keywords(impressions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find keywords with at least ``1 / one_in`` of all views: ``key_word, show_pv, total_pv``.

    Each task builds a fixed-size frequent-items sketch in a single pass. The error in the summed
    counts is below 25% of the threshold, so filtering at 75% of the threshold keeps every heavy
    hitter and excludes all keywords whose true count is below 50% of it.
    """
    max_items_tracked = 20 * one_in
    summaries = materialize(
        impressions.groupBy(
            pmod(spark_partition_id(), _MERGE_GROUPS).alias("group")
        ).agg(
            expr(
                f"approx_top_k(key_word, {max_items_tracked}, {max_items_tracked}) AS frequent"
            ),
            count("*").alias("views"),
        )
    )
    return (
        summaries.selectExpr("inline(frequent) AS (key_word, show_pv)")
        .groupBy("key_word")
        .agg(F.sum("show_pv").alias("show_pv"))
        .withColumn("total_pv", summaries.agg(F.sum("views")).scalar())
        .filter(f"4 * show_pv * {one_in:d} >= 3 * total_pv")
    )


def score_quantiles(level_scores: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count, min, max and approximate p50, p90 and p99 of scores per category."""
    quantiles = percentile_approx(
        "click_score", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        level_scores.filter("click_score IS NOT NULL")
        .groupBy("level", "cate_id")
        .agg(
            count("*").alias("n"),
            F.min("click_score").alias("min_score"),
            quantiles.alias("p"),
            F.max("click_score").alias("max_score"),
        )
        .selectExpr(
            "level",
            "cate_id",
            "n",
            "min_score",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_score",
        )
    )
