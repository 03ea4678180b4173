"""Tests for query plan properties that let jobs scale to large, skewed logs."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from aislemap.operators import groups, scoring, sessions, sketches
from aislemap.plans.predictions import (
    click_time_category_scores,
    predict_query_categories,
)
from aislemap.plans.traffic import click_position_rates, search_click_events
from aislemap.sources.inputs import check_schemas, table_path
from tests import brute_force
from tests.support import DAY, arrow_table, click, rows_of


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture
def cluster_like(spark):
    """Return a session that disables auto-broadcast and splits small test data across tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize(
    "job", [predict_query_categories, click_time_category_scores, click_position_rates]
)
def test_job_avoids_slow_operators_and_scans_log_once(spark, data_dir, job):
    plan = final_plan(job(spark, data_dir))
    for slow_operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert slow_operator not in plan
    scans = [line for line in plan.splitlines() if "FileScan" in line and "kv#" in line]
    assert len(scans) == 1
    assert all("EqualTo(event_type" in scan for scan in scans)
    assert "ReusedExchange" in plan


def test_last_click_weights_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = final_plan(scoring.last_click_weights(search_click_events(spark, data_dir)))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_date_partitioned_log_uses_partition_pruning(spark, tmp_path):
    log = arrow_table(
        "search_log", [click(pt=pt) for pt in (20240124, 20240125, DAY, DAY + 1)]
    )
    pq.write_to_dataset(log, table_path(tmp_path, "search_log"), partition_cols=["pt"])
    check_schemas(spark, tmp_path, ["search_log"])
    clicks = search_click_events(spark, tmp_path)
    assert rows_of(clicks, "pt") == [(20240125,), (DAY,)]
    assert (
        "20240125"
        in final_plan(clicks).partition("PartitionFilters")[2].partition("]")[0]
    )


def test_group_totals_use_skew_join_for_hot_key(cluster_like):
    df = cluster_like.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 999) AS key"
    )
    totals = groups.with_group_totals(df, ["key"], n=count("*"))
    assert "skew=true" in final_plan(totals.agg(F.max(expr("id + n"))))


def test_global_rank_is_correct_across_partitions(cluster_like):
    df = cluster_like.range(30_000).selectExpr("id * 7919 % 30000 AS value")
    ranked = groups.with_global_rank(df, [desc("value")])
    assert rows_of(ranked) == [(value, 30_000 - value) for value in range(30_000)]


def test_query_transitions_with_identical_timestamps_span_partitions(cluster_like):
    views = cluster_like.range(20_000).selectExpr(
        "'crawler' AS raw_uid", "0L AS ts", "lpad(string(id), 5, '0') AS key_word"
    )
    transitions = rows_of(sessions.query_transitions(views), "from_word", "to_word")
    assert transitions == [(f"{n:05d}", f"{n + 1:05d}") for n in range(19_999)]


def test_heavy_hitters_are_found_when_sketch_capacity_is_exceeded(spark):
    views = spark.range(60_000).selectExpr(
        "string(if(id % 3 = 0, id % 10, id)) AS key_word"
    )
    counts = Counter(keyword for (keyword,) in rows_of(views))
    heavy_hitters = sketches.heavy_hitter_keywords(views, one_in=50).collect()
    assert len(heavy_hitters) == 10
    brute_force.assert_heavy_hitters(heavy_hitters, counts, one_in=50)


def test_visitor_sketches_have_bounded_size_and_merge_across_days(spark):
    views = spark.range(300_000).selectExpr(
        f"{DAY} - id div 100000 AS pt",
        "'hot' AS key_word",
        "string(id % 150000) AS raw_uid",
    )
    daily = sketches.daily_visitor_sketches(views)
    assert all(len(row.visitors) < 17_000 for row in daily.collect())
    estimates = dict(
        rows_of(
            sketches.estimate_period_visitors(daily, DAY, (1, 3)), "days", "show_uv"
        )
    )
    assert estimates == pytest.approx({1: 100_000, 3: 150_000}, rel=0.03)
