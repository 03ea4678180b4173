"""Skew-tolerant joins, aggregations and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from aislemap.session import task_count
from aislemap.sources.scratch import materialize


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values to rows using null-safe key equality.

    Aggregating and joining back replaces a window over the group, which would send a hot key to
    one task. Null-safe keys also force a separate shuffle on both sides, which adaptive execution
    needs to split a skewed partition: a plain join would reuse the aggregate's shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Compute the named aggregates per group and join them back to every row."""
    groups = rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
    return join_groups(rows, groups, keys)


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an operation that fans out rows.

    The partition count is explicit because adaptive execution would coalesce partitions based on
    their size before the fan-out. It differs from the default count; otherwise Spark might drop
    this shuffle in favour of an earlier one that it does coalesce.
    """
    return rows.repartition(2 * task_count(rows.sparkSession), *keys)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit before the shuffle, so a reducer receives at most ``k`` rows per group
    from each map task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {k:d}")


def with_global_rank(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number, ``rank``, without moving all rows to one partition.

    The sort range-partitions the rows, and only the partition sizes go to a single task to
    compute each partition's offset. The sorted rows are materialised first so that task retries
    cannot change the numbering.
    """
    numbered = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets = (
        numbered.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .selectExpr(
            "_slice", "sum(size) OVER (ORDER BY _slice) - size - first AS _offset"
        )
    )
    return numbered.join(offsets, "_slice").selectExpr(
        *rows.columns, "_serial + _offset + 1 AS rank"
    )


def join_as_of_day(
    facts: DataFrame, history: DataFrame, key: str, value: str, how: str = "inner"
) -> DataFrame:
    """As-of join each fact to its key's latest ``value`` in ``history`` on or before its ``pt``.

    If a key has several values on one day, the minimum is used. History is first collapsed into
    validity periods, so a fact is compared with only a few periods, at most one per day.
    """
    day_window = f"OVER (PARTITION BY {key} ORDER BY pt)"
    periods = (
        history.groupBy(key, "pt")
        .agg(F.min(value).alias(value))
        .selectExpr("*", f"lag({value}) {day_window} AS before")
        .filter(f"before IS DISTINCT FROM {value}")
        .selectExpr(
            f"{key} AS _key", value, "pt AS _from", f"lead(pt) {day_window} AS _until"
        )
    )
    in_period = expr(
        f"{key} <=> _key AND pt >= _from AND (_until IS NULL OR pt < _until)"
    )
    return facts.join(periods, in_period, how).drop("_key", "_from", "_until")
