"""Grade ranked categories as A, B or C.

A score list is the set of rows that share a key and a ``level``. Lists are truncated to their top
entries before the shuffle, and all subsequent windows reuse that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from aislemap.operators.groups import top_per_group

# Number of categories each grader keeps, and the precision scores are rounded to before ranking.
ENTROPY_TOP_K = 15
THRESHOLD_TOP_K = 5
SCORE_DECIMALS = 4

# Prevents floating-point error from adding an extra A grade or failing a threshold comparison.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class ScoreListSpec:
    """The key, score and tie-breaker columns of a score list."""

    key: str
    score: str
    ties: tuple[str, ...]

    @property
    def over(self) -> str:
        """The SQL window clause that partitions by score list."""
        return f"OVER (PARTITION BY {self.key}, level)"


QUERY_LISTS = ScoreListSpec("term_query", "click_score", ties=("cate_id", "cate_name"))
UNPACKED_LISTS = ScoreListSpec("term_query", "score", ties=("position",))
BRAND_LISTS = ScoreListSpec("brand_name", "prod_num", ties=("cate_id",))


@dataclass(frozen=True)
class Thresholds:
    """Grade cutoffs: A needs share >= ``peak`` or min-max >= ``promote``; B, share >= ``mid``."""

    peak: float = 0.7
    mid: float = 0.4
    promote: float = 0.6


def top_categories(
    scores: DataFrame, lists: ScoreListSpec = QUERY_LISTS, k: int = ENTROPY_TOP_K
) -> DataFrame:
    """Round scores into ``wt_clk`` and keep each list's top ``k`` positive ones, with ``rank``."""
    rounded = scores.withColumn("wt_clk", F.round(lists.score, SCORE_DECIMALS))
    order_by = [desc("wt_clk"), *lists.ties]
    return top_per_group(rounded, [lists.key, "level"], order_by, k).filter(
        "wt_clk > 0"
    )


def with_score_shares(
    ranked: DataFrame, lists: ScoreListSpec = QUERY_LISTS
) -> DataFrame:
    """Add ``share``: each entry's fraction of the total retained score in its list."""
    return ranked.withColumn("share", expr(f"wt_clk / sum(wt_clk) {lists.over}"))


def with_minmax_scores(
    ranked: DataFrame, lists: ScoreListSpec = QUERY_LISTS
) -> DataFrame:
    """Add ``nm_wt_clk``: the score min-max scaled to [0, 1] per list, or 1 if all scores tie."""
    low = f"min(wt_clk) {lists.over}"
    high = f"max(wt_clk) {lists.over}"
    scaled = expr(f"coalesce(try_divide(wt_clk - {low}, {high} - {low}), 1D)")
    return ranked.withColumn("nm_wt_clk", scaled)


def with_entropy(shares: DataFrame, lists: ScoreListSpec = QUERY_LISTS) -> DataFrame:
    """Add each list's size ``n``, its ``entropy`` in bits, and ``top_n``.

    ``top_n`` is the perplexity rounded up: the number of equally likely categories that would be
    as ambiguous as this list.
    """
    with_stats = shares.selectExpr(
        "*",
        f"int(count(*) {lists.over}) AS n",
        f"abs(sum(share * log2(share)) {lists.over}) AS entropy",
    )
    top_n = expr(f"int(least(n, ceil(pow(2, entropy) - {TOLERANCE})))")
    return with_stats.withColumn("top_n", top_n)


def entropy_tiers(
    scores: DataFrame, lists: ScoreListSpec = QUERY_LISTS, k: int = ENTROPY_TOP_K
) -> DataFrame:
    """Grade by entropy: the first ``top_n`` entries get an A, the last a C, the others a B.

    If a list has exactly one A, that entry is flagged with ``is_peak``.
    """
    ranked = with_minmax_scores(
        with_score_shares(top_categories(scores, lists, k), lists), lists
    )
    return with_entropy(ranked, lists).selectExpr(
        *ranked.columns,
        "CASE WHEN rank <= top_n THEN 'A' WHEN rank = n THEN 'C' ELSE 'B' END AS cat_lv",
        "if(rank = 1 AND top_n = 1, 'Y', 'N') AS is_peak",
    )


def threshold_tiers(
    scores: DataFrame,
    lists: ScoreListSpec = QUERY_LISTS,
    k: int = THRESHOLD_TOP_K,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Grade by fixed thresholds on an entry's share and min-max score."""
    return _grade_by_thresholds(top_categories(scores, lists, k), lists, thresholds)


# Graders available for publishing predictions.
GRADERS = {"entropy": entropy_tiers, "threshold": threshold_tiers}


def _grade_by_thresholds(
    ranked: DataFrame, lists: ScoreListSpec, thresholds: Thresholds
) -> DataFrame:
    is_peak = col("share") >= thresholds.peak - TOLERANCE
    is_promoted = col("nm_wt_clk") >= thresholds.promote - TOLERANCE
    is_mid = col("share") >= thresholds.mid - TOLERANCE
    return with_minmax_scores(with_score_shares(ranked, lists), lists).withColumns(
        {
            "cat_lv": when(is_peak | is_promoted, "A").when(is_mid, "B").otherwise("C"),
            "is_peak": when(is_peak, "Y").otherwise("N"),
        }
    )


def click_entropy(level_scores: DataFrame) -> DataFrame:
    """Compute click entropy per query and level. The level's category count bounds each window."""
    with_counts = level_scores.withColumn(
        "n_categories", expr(f"count(click_score) {QUERY_LISTS.over}")
    )
    return (
        with_entropy(with_score_shares(top_categories(with_counts)))
        .filter("rank = 1")
        .selectExpr(
            "term_query",
            "level",
            "n_categories",
            "n",
            "entropy",
            "share AS top_share",
            "top_n",
        )
    )


def grader_agreement(level_scores: DataFrame) -> DataFrame:
    """Cross-tabulate entropy and threshold grades; 'none' means outside ``THRESHOLD_TOP_K``."""
    in_top_k = f"rank <= {THRESHOLD_TOP_K}"
    entropy_grades = entropy_tiers(level_scores).withColumns(
        {
            "entropy_grade": col("cat_lv"),
            "wt_clk": expr(f"if({in_top_k}, wt_clk, NULL)"),
        }
    )
    return (
        _grade_by_thresholds(entropy_grades, QUERY_LISTS, Thresholds())
        .withColumn("threshold_grade", expr(f"if({in_top_k}, cat_lv, 'none')"))
        .groupBy("level", "entropy_grade", "threshold_grade")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("term_query").alias("n_queries"),
        )
    )
