"""Click-based metrics for prediction hit rates and category demand versus supply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    try_divide,
)

from aislemap.functions import text
from aislemap.operators import catalog, scoring
from aislemap.operators.grading import SCORE_DECIMALS
from aislemap.operators.groups import join_groups

_SETTING_COLUMNS = ("horizon_days", "last_click_bonus")

_HIT_CONDITIONS = {
    "n_clicks": "true",
    "n_predicted": "listed IS NOT NULL",
    "n_listed": "arrays_overlap(actual, listed)",
    "n_grade_a": "arrays_overlap(actual, grade_a)",
    "n_first": "array_contains(actual, best)",
}


def hit_rates(
    clicks: DataFrame, tiers: DataFrame, item: DataFrame, levels: DataFrame
) -> DataFrame:
    """Compute per level how often ``clicks`` match a category ``tiers`` predicts for the query."""
    predicted = tiers.groupBy("term_query", "level").agg(
        collect_list("cate_id").alias("listed"),
        F.expr("collect_list(if(cat_lv = 'A', cate_id, NULL)) AS grade_a"),
        min_by("cate_id", "rank").alias("best"),
    )
    click_counts = _clicked_categories(clicks, item, levels)
    outcomes = join_groups(click_counts, predicted, ["term_query", "level"], "left")
    all_levels = clicks.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(catalog.LEVELS))).alias("level"), lit(0).alias("count")
    )
    return (
        outcomes.unionByName(all_levels, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            *[
                F.expr(f"sum(if({hit}, count, 0)) AS {name}")
                for name, hit in _HIT_CONDITIONS.items()
            ]
        )
        .withColumn("hit_rate", try_divide("n_grade_a", "n_predicted"))
    )


def best_leaf_per_setting(
    activity: DataFrame,
    item: DataFrame,
    levels: DataFrame,
    as_of_ms: int,
    settings: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return each query's top leaf ``cid`` for each ``horizon_days, last_click_bonus`` setting.

    Each setting is scored in its own column, so all settings share a single pass over the log.
    """
    score_cols = [f"score_{horizon}_{bonus}" for horizon, bonus in settings]
    weights, viewed_days = scoring.weights_and_viewed_days(activity, base=0, bonus=1)
    for horizon in {horizon for horizon, _ in settings}:
        decayed = scoring.add_time_decay(weights, as_of_ms, horizon)
        weights = decayed.withColumnRenamed("decay", f"decay_{horizon}")
    score_exprs = [
        f"({scoring.CLICK_WEIGHT} * n_clicks + {bonus} * weight) * decay_{horizon}"
        for horizon, bonus in settings
    ]
    item_scores = weights.groupBy("key_word", "item_id").agg(
        *[
            F.expr(f"sum({expr}) AS {name}")
            for expr, name in zip(score_exprs, score_cols)
        ]
    )
    path_counts = levels.groupBy(col("leaf_cate_id").alias("cid")).agg(
        count("*").alias("n_chains")
    )
    categorised = catalog.join_items(
        item_scores, catalog.item_categories(item).join(path_counts, "cid")
    )
    stack_args = ", ".join(
        f"{h}, {b}, {name}" for (h, b), name in zip(settings, score_cols)
    )
    leaf_scores = (
        join_groups(categorised, scoring.viewed_terms(viewed_days), ["key_word"])
        .groupBy("term_query", "cid")
        .agg(
            *[
                F.expr(f"sum({name} * n_listings * n_chains * n_days) AS {name}")
                for name in score_cols
            ]
        )
        .selectExpr(
            "term_query",
            "cid",
            f"stack({len(settings)}, {stack_args}) AS ({', '.join(_SETTING_COLUMNS)}, score)",
        )
        .filter("score IS NOT NULL")
    )
    best_leaf = F.expr(f"min(struct(-round(score, {SCORE_DECIMALS}), cid)).cid AS cid")
    return leaf_scores.groupBy("term_query", *_SETTING_COLUMNS).agg(best_leaf)


def first_leaf_hit_rates(
    clicks: DataFrame, best_leaves: DataFrame, item: DataFrame, levels: DataFrame
) -> DataFrame:
    """Compute the top-1 leaf hit rate per setting, over the ``clicks`` that have a prediction."""
    click_counts = _clicked_categories(clicks, item, levels).filter(
        "level = 'leaf_cate'"
    )
    return (
        join_groups(click_counts, best_leaves, ["term_query"])
        .groupBy(*_SETTING_COLUMNS)
        .agg(
            F.sum("count").alias("n_predicted"),
            F.expr("sum(if(array_contains(actual, cid), count, 0)) AS n_first"),
        )
        .withColumn("hit_rate", F.expr("n_first / n_predicted"))
    )


def _clicked_categories(
    clicks: DataFrame, item: DataFrame, levels: DataFrame
) -> DataFrame:
    """Count clicks per query and item, with the item's ``actual`` categories at each level."""
    actual = (
        catalog.valid_items(item)
        .join(_non_missing_ancestors(levels), "cid")
        .groupBy(col("id").alias("item"), "level")
        .agg(collect_set("cate_id").alias("actual"))
    )
    click_counts = clicks.groupBy("key_word", "item_id").count()
    return catalog.join_items(
        click_counts.withColumn("term_query", text.terms("key_word")), actual
    )


def category_demand_supply(
    clicks: DataFrame, item: DataFrame, levels: DataFrame
) -> DataFrame:
    """Aggregate active products and search demand per category, with a total at level 'all'."""
    category_keys = ["level", "cate_id"]
    total_exprs = ["'all' AS level", f"bigint({catalog.MISSING_ID}) AS cate_id"]
    ancestors = _non_missing_ancestors(levels).unionByName(
        levels.selectExpr("leaf_cate_id AS cid", *total_exprs).distinct()
    )
    category_items = catalog.valid_items(item).join(ancestors, "cid")
    all_categories = ancestors.select(*category_keys).unionByName(
        clicks.sparkSession.range(1, numPartitions=1).selectExpr(*total_exprs)
    )
    supply = (
        category_items.filter("status = 1 AND product_id > 0")
        .unionByName(all_categories, allowMissingColumns=True)
        .groupBy(*category_keys)
        .agg(count_distinct("product_id").alias("n_products"))
    )
    # Pre-aggregate keywords and visitors per item before the join fans out to its categories.
    click_counts = (
        clicks.selectExpr(
            "item_id", "stack(2, true, key_word, false, raw_uid) AS (is_query, who)"
        )
        .groupBy("item_id", "is_query", "who")
        .count()
    )
    demand = (
        catalog.join_items(
            click_counts,
            category_items.selectExpr("id AS item", *category_keys).distinct(),
        )
        .groupBy(*category_keys, "is_query", "who")
        .agg(F.sum("count").alias("count"))
        .groupBy(*category_keys)
        .agg(
            F.expr("sum(count) FILTER (WHERE is_query) AS n_clicks"),
            F.expr("count_if(is_query) AS n_queries"),
            F.expr("count(who) FILTER (WHERE NOT is_query) AS n_visitors"),
        )
    )
    return (
        supply.join(demand, category_keys, "left")
        .fillna(0)
        .withColumn("clicks_per_product", try_divide("n_clicks", "n_products"))
    )


def _non_missing_ancestors(levels: DataFrame) -> DataFrame:
    ancestors = catalog.leaf_ancestors(levels).filter(
        f"cate_id != {catalog.MISSING_ID}"
    )
    return ancestors.select("cid", "level", "cate_id").distinct()
