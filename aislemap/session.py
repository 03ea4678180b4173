"""Spark session setup and performance tuning. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on keywords, items and terms rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Date-partitioned tables have hundreds of small folders; avoid one listing task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # The daily jobs share most of their generated code, which exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


def build_session(
    app_name: str = "aislemap", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
