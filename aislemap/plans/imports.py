"""Grade the serialized score lists imported from another search channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemap.operators import documents, grading, profiles
from aislemap.sources.inputs import repartition_if_small, read_table
from aislemap.sources.scratch import materialize
from aislemap.sources.warehouse import Warehouse

_ENTRY_KEY_COLUMNS = ["term_query", "level", "rank"]
_ENTRY_VALUE_COLUMNS = [
    "cate_id",
    "cate_name",
    "wt_clk",
    "share",
    "nm_wt_clk",
    "cat_lv",
    "is_peak",
]


def unpack_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the imported lists into typed rows, skipping malformed entries."""
    return profiles.unpack_profiles(
        repartition_if_small(read_table(spark, data_dir, "imported_profiles"))
    )


def entropy_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the imported lists, using entropy to determine the number of grade-A entries."""
    tiers = grading.entropy_tiers(
        unpack_profiles(spark, data_dir), grading.UNPACKED_LISTS
    )
    return tiers.select(*_ENTRY_KEY_COLUMNS, *_ENTRY_VALUE_COLUMNS)


def threshold_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grade the imported lists by fixed thresholds, and store a document for every query."""
    imported = read_table(spark, data_dir, "imported_profiles")
    graded = grading.threshold_tiers(
        unpack_profiles(spark, data_dir), grading.UNPACKED_LISTS
    )
    tiers = materialize(graded.select(*_ENTRY_KEY_COLUMNS, *_ENTRY_VALUE_COLUMNS))
    all_queries = tiers.unionByName(
        imported.select("term_query"), allowMissingColumns=True
    )
    documents_table = Warehouse(spark, out_dir).table("threshold_documents")
    documents_table.replace(documents.build_prediction_documents(all_queries))
    return tiers
