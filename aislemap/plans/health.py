"""Jobs for partition readiness, retention and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.functions.days import WINDOW_DAYS, end_of_day_ms
from aislemap.operators import audits
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.plans.publishing import ARCHIVE_RETENTION_DAYS
from aislemap.sources.inputs import RAW_TABLES, read_table
from aislemap.sources.scratch import materialize
from aislemap.sources.warehouse import Warehouse

RETENTION_DAYS = {
    "query_segments": WINDOW_DAYS,
    "serving_history": ARCHIVE_RETENTION_DAYS,
}


def partition_readiness(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Report each input's available partitions in the window, so a scheduler can gate jobs."""
    names = (*RAW_TABLES, "query_segments")
    return audits.partition_status(
        {name: read_table(spark, data_dir, name) for name in names}, day
    )


def expire_dated_tables(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Drop and report expired partitions of the stored query dictionary and prediction archive.

    Directories written by earlier runs are not deleted; they are listed in ``retired_folders``.
    """
    out = Warehouse(spark, out_dir)
    tables = {
        name: out.dated_copy(name, read_table(spark, data_dir, name))
        for name in RETENTION_DAYS
    }

    def count_rows(count_col: str) -> DataFrame:
        counts = audits.daily_row_counts(
            {name: table.read() for name, table in tables.items()}
        )
        return counts.withColumnRenamed("n_rows", count_col)

    counts_before = materialize(count_rows("rows_before"))
    for name, table in tables.items():
        table.expire(day, RETENTION_DAYS[name])
    out.record_retired_folders()
    return counts_before.join(
        count_rows("remaining"), ["table_name", "pt"], "left"
    ).selectExpr(
        *counts_before.columns,
        "coalesce(remaining, 0) AS rows_after",
        "remaining IS NULL AS expired",
    )


def click_filter_funnel(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Report daily click drop-off at each stage between the raw log and category scoring."""
    facts = BusinessDay(spark, data_dir, day)
    log = facts.window("search_log")
    dictionary = facts.window("query_segments")
    return audits.click_filter_funnel(log, facts.item, facts.levels, dictionary)


def version_gate_audit(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Report app versions for which lexicographic and numeric version filters disagree."""
    return audits.version_gate_audit(
        BusinessDay(spark, data_dir, day).window("search_log")
    )


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rows, bad timestamps and duplicates per log partition to assess completeness."""
    return audits.late_log_report(read_table(spark, data_dir, "search_log"))


def dominant_visitors(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Find scores dominated by a single visitor, which may indicate a crawler or click fraud."""
    facts = BusinessDay(spark, data_dir, day)
    return audits.dominant_visitors(facts.clicks, facts.item, end_of_day_ms(day))


def segmentation_conflicts(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Find keywords whose clicks are split across conflicting segmentations."""
    facts = BusinessDay(spark, data_dir, day)
    return audits.segmentation_conflicts(
        facts.window("query_segments"), facts.item_scores
    )


def catalog_integrity_audit(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """List items whose referential integrity errors drop or double-count clicks and products."""
    facts = BusinessDay(spark, data_dir, day)
    return audits.catalog_integrity_audit(
        item=facts.item,
        product=facts.snapshot("product_snapshot"),
        brand=facts.snapshot("brand_snapshot"),
        category=facts.snapshot("category_snapshot"),
    )
