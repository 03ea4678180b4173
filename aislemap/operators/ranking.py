"""Sort, rank and sample queries by score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, row_number

from aislemap.operators.grading import SCORE_DECIMALS
from aislemap.operators.groups import join_groups, top_per_group, with_global_rank
from aislemap.operators.scoring import filter_scored_leaves

# The serving key of the row that lists the sampled queries.
SAMPLE_ROW_KEY = "random_id"


def partition_and_sort_scores(
    level_scores: DataFrame, total_order: bool = False
) -> DataFrame:
    """Sort by query and descending score, within partitions or globally if ``total_order``."""
    sort_cols = ["term_query", desc("click_score"), "cate_id"]
    if total_order:
        return level_scores.orderBy(*sort_cols)
    return level_scores.repartition("term_query").sortWithinPartitions(*sort_cols)


def query_head_score(level_scores: DataFrame, k: int = 5) -> DataFrame:
    """Sum each query's top ``k`` leaf scores into ``term_query, n_leaves, sum_click_score``."""
    score_rank = expr(
        "row_number() OVER (PARTITION BY term_query ORDER BY click_score DESC)"
    )
    return (
        filter_scored_leaves(level_scores)
        .withColumn("place", score_rank)
        .groupBy("term_query")
        .agg(
            count("*").alias("n_leaves"),
            expr(f"sum(click_score) FILTER (WHERE place <= {k:d}) AS sum_click_score"),
        )
    )


def rank_queries(head_scores: DataFrame) -> DataFrame:
    """Add a global ``rank`` by descending head score."""
    return with_global_rank(
        *_prepare_head_score_ordering(head_scores, ascending=False)
    ).drop("rounded")


def systematic_sample(
    head_scores: DataFrame,
    limit: int = 60_000,
    step: int = 10,
    offset: int = 7,
    ascending: bool = True,
) -> DataFrame:
    """Sample every ``step``-th query from rank ``offset`` up to rank ``limit``.

    Queries are ranked by head score, ascending by default. The limit is applied first, so the
    single-partition window processes at most ``limit`` rows.
    """
    rounded_scores, sort_cols = _prepare_head_score_ordering(head_scores, ascending)
    return (
        rounded_scores.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_cols)))
        .filter(f"rank >= {offset:d} AND (rank - {offset:d}) % {step:d} = 0")
        .drop("rounded")
    )


def pack_sample_row(sample: DataFrame) -> DataFrame:
    """Aggregate a bounded sample into one serving row: ``rowkey, query_info, n_queries``."""
    return sample.selectExpr(
        f"'{SAMPLE_ROW_KEY}' AS rowkey",
        "array_join(sort_array(collect_list(term_query)), ',') AS query_info",
        "count(*) AS n_queries",
    )


def _prepare_head_score_ordering(
    head_scores: DataFrame, ascending: bool
) -> tuple[DataFrame, list[Column]]:
    """Return rounded scores and their sort columns, so summation order cannot affect ranks."""
    rounded_scores = head_scores.withColumn(
        "rounded", F.round("sum_click_score", SCORE_DECIMALS)
    )
    return rounded_scores, [
        asc("rounded") if ascending else desc("rounded"),
        asc("term_query"),
    ]


def category_top_queries(level_scores: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` queries per category, with their shares of category and query totals."""
    category_keys = ["level", "cate_id"]
    scores = (
        level_scores.filter("click_score IS NOT NULL")
        .groupBy(*category_keys, "term_query")
        .agg(F.sum("click_score").alias("click_score"))
    )
    query_total = expr("sum(click_score) OVER (PARTITION BY term_query, level)")
    candidates = scores.withColumns(
        {"query_total": query_total, "rounded": F.round("click_score", SCORE_DECIMALS)}
    )
    category_totals = scores.groupBy(*category_keys).agg(
        F.sum("click_score").alias("category_total")
    )
    top_queries = top_per_group(
        candidates, category_keys, [desc("rounded"), "term_query"], k
    )
    return join_groups(top_queries, category_totals, category_keys).selectExpr(
        *category_keys,
        "rank",
        "term_query",
        "click_score",
        "click_score / category_total AS category_share",
        "click_score / query_total AS query_share",
    )
