"""Catalogue jobs for the category tree, items and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.operators import brands, catalog, profiles
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.sources.inputs import read_table
from aislemap.sources.warehouse import Warehouse


def category_levels(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Flatten the day's category tree into one row per leaf, with its ancestors."""
    facts = BusinessDay(spark, data_dir, day)
    return store_levels(facts.output(out_dir, "category_snapshot"), facts)


def store_levels(out: Warehouse, facts: BusinessDay) -> DataFrame:
    """Overwrite the table of leaf categories and their ancestors."""
    return out.table("category_levels").replace(facts.levels).read()


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every item's category path, to any depth, on every snapshot day."""
    item = read_table(spark, data_dir, "item_snapshot")
    return catalog.item_ancestry(item, read_table(spark, data_dir, "category_snapshot"))


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the item snapshots into validity intervals per item and category."""
    return catalog.item_category_history(read_table(spark, data_dir, "item_snapshot"))


def brand_alias_counts(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Count active products per brand alias and category, including non-leaf categories."""
    return BusinessDay(spark, data_dir, day).alias_counts


def brand_level_counts(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Count active products per brand alias at the leaf, second and first category levels."""
    facts = BusinessDay(spark, data_dir, day)
    return brands.grade_brand_categories(facts.alias_counts, facts.levels)


def brand_category_profiles(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Pack each brand alias's product counts into three ordered lists, with a Base64 row key."""
    inputs = "item_snapshot", "brand_snapshot", "category_snapshot"
    out = BusinessDay(spark, data_dir, day).output(out_dir, *inputs)
    return store_brand_profiles(out, brand_level_counts(spark, data_dir, day))


def store_brand_profiles(out: Warehouse, level_counts: DataFrame) -> DataFrame:
    """Overwrite the brand profile table."""
    brand_profiles = profiles.add_rowkey(
        profiles.build_brand_profiles(level_counts), "brand_name"
    )
    return out.table("brand_category_profiles").replace(brand_profiles).read()


def brand_category_tiers(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Grade each brand alias's categories, so that brand queries do not need click data."""
    facts = BusinessDay(spark, data_dir, day)
    return brands.brand_tiers(facts.alias_counts, facts.levels)
