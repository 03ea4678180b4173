"""Click model that computes query-category scores from click events.

Each click gets a base weight, plus a bonus if it is the visitor's last click for that query and
day. Weights are time-decayed, summed per item, rolled up to the item's category, and aggregated
across spelling variants of a query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from aislemap.functions import text
from aislemap.functions.days import DAY_MS, WINDOW_DAYS
from aislemap.operators import catalog
from aislemap.operators.groups import join_as_of_day, join_groups, with_group_totals
from aislemap.operators.terms import filter_usable_query_entries, with_term_query
from aislemap.sources.scratch import materialize

# Base weight per click, and the additional weight for a last click.
CLICK_WEIGHT = 10
LAST_CLICK_BONUS = 50


@dataclass(frozen=True)
class ScoringOptions:
    """Independent flags that control three quirks of the standard scoring.

    Attributes:
        numeric_versions: Compare app versions numerically, so '10.0' is greater than '4.1'.
        null_safe_visitors: Distinguish between visitors that have a missing device field.
        weight_by_days: Multiply a keyword's score by its number of dictionary entries in the
            window. If false, only the keyword's latest entry is used, with a multiplier of 1.
    """

    numeric_versions: bool = False
    null_safe_visitors: bool = False
    weight_by_days: bool = True


STANDARD_OPTIONS = ScoringOptions()
CORRECTED_OPTIONS = ScoringOptions(
    numeric_versions=True, null_safe_visitors=True, weight_by_days=False
)


def add_click_context(clicks: DataFrame) -> DataFrame:
    """Enrich each click with aggregates for the same visitor, query and day.

    ``raw_pv_cnt`` and ``min_ts`` cover clicks on the same item; ``max_ts`` covers all items.
    Null visitor IDs are grouped as one visitor, which can be a heavily skewed key.
    """
    clicks = materialize(clicks)
    search_keys = ["pt", "key_word", "raw_uid"]
    item_stats = clicks.groupBy(*search_keys, "item_id").agg(
        count("*").alias("raw_pv_cnt"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("latest"),
    )
    context = with_group_totals(item_stats, search_keys, max_ts=F.max("latest")).drop(
        "latest"
    )
    return join_groups(clicks, context, [*search_keys, "item_id"], "left")


def last_click_weights(
    clicks: DataFrame, base: int = CLICK_WEIGHT, bonus: int = LAST_CLICK_BONUS
) -> DataFrame:
    """Return additive click weight rows: ``pt, key_word, item_id, ts, n_clicks, weight``."""
    return visitor_click_weights(clicks, base, bonus).drop("raw_uid")


def visitor_click_weights(
    clicks: DataFrame, base: int = CLICK_WEIGHT, bonus: int = LAST_CLICK_BONUS
) -> DataFrame:
    """Return the rows of ``last_click_weights`` with the visitor ID ``raw_uid``.

    Bonuses are emitted as separate rows with ``n_clicks`` 0; all clicks tied for last get one.
    This makes last-click selection a top-1 per visitor that each task prunes before the shuffle,
    so hot keys such as crawlers or the null visitor are never collected in a single task.
    """
    click_counts = clicks.groupBy("pt", "key_word", "raw_uid", "item_id", "ts").count()
    return _weight_click_counts(click_counts, base, bonus)


def weights_and_viewed_days(
    activity: DataFrame, base: int = CLICK_WEIGHT, bonus: int = LAST_CLICK_BONUS
) -> tuple[DataFrame, DataFrame]:
    """Compute ``last_click_weights`` and the distinct viewed ``pt, key_word`` in one log scan.

    Both outputs reuse the same shuffle. They are split on the aggregated count because Spark would
    push a filter on any other column down to the source and scan the log twice.
    """
    click_only_cols = [
        expr(f"if(is_click, {name}, NULL) AS {name}") for name in ("raw_uid", "ts")
    ]
    click_counts = activity.groupBy("pt", "key_word", "item_id", *click_only_cols).agg(
        expr("count_if(is_click) AS count")
    )
    viewed_days = click_counts.filter("count = 0").select("pt", "key_word")
    return (
        _weight_click_counts(click_counts.filter("count > 0"), base, bonus).drop(
            "raw_uid"
        ),
        viewed_days,
    )


def _weight_click_counts(click_counts: DataFrame, base: int, bonus: int) -> DataFrame:
    # Clicks with null timestamps would all tie, so partition them by item too. Drop them only after
    # ranking, because an earlier filter would be pushed down to the log and cause a second scan.
    partition_keys = "pt, key_word, raw_uid, if(ts IS NULL, item_id, NULL)"
    recency_rank = expr(f"rank() OVER (PARTITION BY {partition_keys} ORDER BY ts DESC)")
    last_clicks = click_counts.withColumn("recency", recency_rank).filter(
        "recency = 1 AND ts IS NOT NULL"
    )
    key_cols = ["pt", "key_word", "raw_uid", "item_id", "ts"]
    return click_counts.selectExpr(
        *key_cols, "count AS n_clicks", f"count * {base} AS weight"
    ).unionByName(
        last_clicks.selectExpr(
            *key_cols, "0L AS n_clicks", f"count * {bonus} AS weight"
        )
    )


def add_time_decay(
    weights: DataFrame, as_of_ms: int, horizon_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add a logistic ``decay`` factor, from 0.99 at ``as_of_ms`` to 0.01 at the horizon.

    The factor is clamped outside that range, and is null when the timestamp is null.
    """
    weights_with_age = weights.withColumn(
        "age", expr(f"({as_of_ms:d} - double(ts)) / {DAY_MS}")
    )
    decay = expr(f"""CASE WHEN age <= 0 THEN 0.99D
                 WHEN age >= {horizon_days} THEN 0.01D
                 ELSE 1 / (1 + pow(99, 2 * age / {horizon_days} - 1)) END""")
    return weights_with_age.withColumn("decay", decay).drop("age")


def query_item_scores(weights: DataFrame, as_of_ms: int) -> DataFrame:
    """Sum decayed weights per keyword and item: ``key_word, item_id, n_clicks, click_score``."""
    return (
        add_time_decay(weights, as_of_ms)
        .groupBy("key_word", "item_id")
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            expr("sum(weight * decay) AS click_score"),
        )
    )


def aggregate_keyword_terms(
    dictionary: DataFrame, weight_by_days: bool = True
) -> DataFrame:
    """Aggregate daily dictionary entries into ``key_word, term_query, tw_query, n_days``.

    Pre-aggregating keeps the join to the scores from fanning out to one row per day.
    """
    entries = filter_usable_query_entries(dictionary).selectExpr(
        "raw_text AS key_word", "terms AS term_query", "term_weights AS tw_query", "pt"
    )
    if weight_by_days:
        variants = entries.groupBy("key_word", "term_query", "tw_query")
        return variants.agg(count("*").alias("n_days"))
    return (
        entries.groupBy("key_word")
        .agg(expr("min(struct(-pt, term_query, tw_query)) AS newest"))
        .selectExpr("key_word", "newest.term_query", "newest.tw_query", "1L AS n_days")
    )


def viewed_terms(viewed_days: DataFrame, weight_by_days: bool = True) -> DataFrame:
    """Return the same ``key_word, term_query, n_days`` as the built-in query dictionary would.

    Level scores need no term weights, so this skips the dictionary and tokenizes each keyword once.
    """
    n_days = count("*") if weight_by_days else lit(1)
    return with_term_query(viewed_days.groupBy("key_word").agg(n_days.alias("n_days")))


def attach_query_terms(scores: DataFrame, keyword_terms: DataFrame) -> DataFrame:
    """Join keyword terms and scale ``click_score`` by ``n_days``, dropping unmatched keywords."""
    return (
        join_groups(scores, keyword_terms, ["key_word"])
        .withColumn("click_score", expr("click_score * n_days"))
        .drop("n_days")
    )


def query_category_scores(
    item_scores: DataFrame, items: DataFrame, keyword_terms: DataFrame
) -> DataFrame:
    """Aggregate scores by keyword, terms and ``cid``.

    Clicks are attributed to the category in ``items``, regardless of when they occurred.
    """
    category_scores = (
        catalog.join_items(item_scores, catalog.item_categories(items))
        .groupBy("key_word", "cid")
        .agg(expr("sum(click_score * n_listings) AS click_score"))
    )
    return attach_query_terms(category_scores, keyword_terms)


def query_level_scores(category_scores: DataFrame, levels: DataFrame) -> DataFrame:
    """Roll up scores to all three levels: ``term_query, level, cate_id, cate_name, click_score``.

    Spelling variants of a query are merged. Input scores for non-leaf categories are dropped, as
    are missing or unnamed ancestors.
    """
    ancestors = catalog.leaf_ancestors(levels).filter(
        f"""level = 'leaf_cate'
            OR (cate_id != {catalog.MISSING_ID} AND cate_name != '{catalog.MISSING_NAME}')"""
    )
    path_counts = ancestors.groupBy(*ancestors.columns).agg(
        count("*").alias("n_chains")
    )
    return (
        category_scores.join(path_counts, "cid")
        .groupBy("term_query", "level", "cate_id", "cate_name")
        .agg(expr("sum(click_score * n_chains) AS click_score"))
    )


def filter_scored_leaves(level_scores: DataFrame) -> DataFrame:
    """Return the leaf-level rows with a non-null score."""
    return level_scores.filter("level = 'leaf_cate' AND click_score IS NOT NULL")


def compare_leaf_scores(standard: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return standard and corrected scores per query and leaf category, null where missing."""
    group_keys = ["term_query", "cate_id"]
    standard_leaves = filter_scored_leaves(standard).selectExpr(
        *group_keys, "click_score AS standard_score"
    )
    corrected_leaves = filter_scored_leaves(corrected).selectExpr(
        *group_keys, "click_score AS corrected_score"
    )
    return (
        standard_leaves.unionByName(corrected_leaves, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("standard_score", "corrected_score")
            ]
        )
    )


def click_time_category_scores(
    weights: DataFrame, item_history: DataFrame, day: int, as_of_ms: int
) -> DataFrame:
    """Aggregate scores by keyword and the item's category at click time.

    ``n_moved`` counts clicks on items that are no longer in that category on ``day``.
    """
    # Filter after aggregating so that base and bonus rows still share one scan.
    daily_scores = (
        add_time_decay(weights, as_of_ms)
        .groupBy("pt", "key_word", text.parse_item_id("item_id").alias("item"))
        .agg(
            expr("sum(n_clicks) FILTER (WHERE ts IS NOT NULL) AS n_clicks"),
            expr("sum(weight * decay) AS click_score"),
        )
        .filter("n_clicks > 0")
    )
    category_history = catalog.valid_items(item_history).selectExpr(
        "id AS item", "cid", "pt"
    )
    current_categories = (
        category_history.filter(f"pt = {day:d}")
        .selectExpr("item", "cid", "true AS stayed")
        .distinct()
    )
    return (
        join_groups(
            join_as_of_day(daily_scores, category_history, "item", "cid"),
            current_categories,
            ["item", "cid"],
            "left",
        )
        .groupBy("key_word", "cid")
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            F.sum("click_score").alias("click_score"),
            expr("sum(if(stayed, 0, n_clicks)) AS n_moved"),
        )
    )
