"""Input table schemas, readers and date partition filters.

A table is ``<data_dir>/<name>.parquet``: one file, a folder of files, or a folder partitioned by
``pt``. Scans filter ``pt`` with literal predicates to prune partitions and Parquet row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislemap.functions.days import WINDOW_DAYS, add_days, is_in_partitions

SCHEMAS = {
    "search_log": (
        "ts bigint, event_type string, os string, version string, imei string, imsi string, "
        "device_id string, userid string, kv map<string,string>, pt bigint"
    ),
    "item_snapshot": (
        "id bigint, product_id bigint, cid bigint, brand bigint, status int, pt bigint"
    ),
    "product_snapshot": "id bigint, cid bigint, title string, status int, pt bigint",
    "category_snapshot": (
        "id bigint, name string, cate_type int, parent_id bigint, is_parent int, status int, "
        "pt bigint"
    ),
    "brand_snapshot": "id bigint, name string, type int, pt bigint",
    "query_segments": (
        "raw_type string, raw_info string, raw_text string, terms string, term_weights string, "
        "pt bigint"
    ),
    "segmenter_lines": "line string, corpus string, pt bigint",
    "imported_profiles": (
        "term_query string, leaf_cate_score string, cate2_score string, cate1_score string"
    ),
    "serving_history": "rowkey string, cate_info string, pt bigint",
}

# Source tables produced by the shop. These are the only inputs the daily run requires.
RAW_TABLES = (
    "search_log",
    "item_snapshot",
    "product_snapshot",
    "category_snapshot",
    "brand_snapshot",
)


class InputError(ValueError):
    """Raised when an input table fails validation."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer files than cores, to parallelize expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def scan_snapshot(df: DataFrame, day: int) -> DataFrame:
    """Filter to the partition for ``day``."""
    return df.filter(f"pt = {day:d}")


def scan_trailing_window(df: DataFrame, day: int, days: int = WINDOW_DAYS) -> DataFrame:
    """Filter to the trailing window of ``days`` days ending on ``day``, inclusive."""
    return df.filter(f"pt BETWEEN {add_days(day, 1 - days)} AND {day:d}")


def scan_days(df: DataFrame, days: Iterable[int]) -> DataFrame:
    """Filter to the partitions listed in ``days``."""
    return df.filter(is_in_partitions(days))


def list_available_days(df: DataFrame) -> list[int]:
    """Return the distinct ``pt`` values, oldest first."""
    return sorted(row.pt for row in df.select("pt").distinct().collect())


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise ``InputError`` listing any declared columns that are missing or have the wrong type."""
    errors = []
    for name in table_names:
        dtypes = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        if dtypes.get("pt") == "int":
            # Spark infers the narrowest type that fits the partition values.
            dtypes["pt"] = "bigint"
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = dtypes.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise InputError("; ".join(errors))
