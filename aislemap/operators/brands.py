"""Product counts and category tiers for each brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from aislemap.operators import grading
from aislemap.operators.catalog import MISSING_ID, leaf_ancestors, valid_items


def brand_aliases(brand: DataFrame) -> DataFrame:
    """Split names on '/' into distinct lowercase, untrimmed aliases: ``brand_id, brand_name``."""
    return (
        brand.filter("id > 0")
        .selectExpr("id AS brand_id", "explode(split(name, '/')) AS alias")
        .filter("alias != ''")
        .selectExpr("brand_id", "lower(alias) AS brand_name")
        .distinct()
    )


def brand_product_counts(item: DataFrame) -> DataFrame:
    """Count distinct active products per brand and category: ``brand_id, cid, prod_num``."""
    return (
        valid_items(item, active=True)
        .groupBy(col("brand").alias("brand_id"), "cid")
        .agg(count_distinct("product_id").alias("prod_num"))
    )


def brand_alias_counts(item: DataFrame, brand: DataFrame) -> DataFrame:
    """Join each alias to its brand's full counts: ``brand_id, cid, prod_num, brand_name``."""
    return brand_product_counts(item).join(brand_aliases(brand), "brand_id")


def grade_brand_categories(alias_counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Roll up alias counts to each level: ``brand_name, level, cate_id, cate_name, prod_num``.

    Leaf rows are not aggregated, so brands that share an alias each keep their own count. Upper
    levels sum the leaf counts and keep the placeholder for branches with no second level.
    """
    level_counts = alias_counts.join(leaf_ancestors(levels), "cid").select(
        "brand_name", "level", "cate_id", "cate_name", "prod_num"
    )
    upper_levels = (
        level_counts.filter("level != 'leaf_cate'")
        .groupBy("brand_name", "level", "cate_id", "cate_name")
        .agg(F.sum("prod_num").alias("prod_num"))
    )
    return level_counts.filter("level = 'leaf_cate'").unionByName(upper_levels)


def brand_tiers(alias_counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Assign category tiers per alias as for queries, using product counts instead of clicks."""
    totals = (
        alias_counts.join(
            leaf_ancestors(levels).filter(f"cate_id != {MISSING_ID}"), "cid"
        )
        .groupBy("brand_name", "level", "cate_id")
        .agg(F.sum("prod_num").alias("prod_num"))
    )
    tiers = grading.entropy_tiers(totals, grading.BRAND_LISTS)
    return tiers.select(
        "brand_name",
        "level",
        "rank",
        "cate_id",
        "prod_num",
        "share",
        "cat_lv",
        "is_peak",
    )
