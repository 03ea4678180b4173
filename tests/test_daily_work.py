"""Tests that a daily run avoids redundant computation. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from aislemap.operators import scoring
from aislemap.plans import daily, dictionaries, incremental
from aislemap.plans.business_day import BusinessDay
from tests.support import (
    DAY,
    assert_rows_equal,
    click,
    make_df,
    item,
    rows_of,
    view,
    write_tables,
)

SCORING_PHASES = [
    {"query_term_dictionary": daily.PHASES[0]["query_term_dictionary"]},
    {"query_category_scores": daily.PHASES[1]["query_category_scores"]},
    {"incremental_item_scores": daily.INCREMENTAL_PHASE["incremental_item_scores"]},
]


def make_store_step(name, values, inputs=()) -> daily.Step:
    def write_table(ctx):
        ctx.out.table(name).replace(
            make_df(ctx.facts.spark, "value string", zip(values))
        )

    return daily.Step(inputs, write_table, lambda ctx, _: ctx.out.table(name).read())


def test_every_run_reports_stored_row_counts(spark, tmp_path, out):
    ctx = daily.RunContext(BusinessDay(spark, write_tables(tmp_path / "in"), DAY), out)
    blocked_steps = {"waiting": make_store_step("waiting", ["x"], ("search_log",))}
    ready_steps = {
        "empty": make_store_step("empty", []),
        "odd": make_store_step("odd", [None, None, "", "x", "x"]),
    }

    def run_phases(*phases):
        return rows_of(daily.run_steps(ctx, phases), "job", "pt", "n_rows")

    assert run_phases(blocked_steps) == [("waiting", None, 0)]
    assert run_phases(ready_steps, blocked_steps) == [
        ("empty", DAY, 0),
        ("odd", DAY, 5),
        ("waiting", None, 0),
    ]
    out.table("odd").append(make_df(spark, "value string", [("y",)]))
    assert run_phases(ready_steps) == [("empty", DAY, 0), ("odd", DAY, 6)]


def shop(data_dir, log) -> str:
    return write_tables(
        data_dir, search_log=log, item_snapshot=[item(1, 100), item(2, 11)]
    )


def assert_scores_match_log(ctx):
    expected_df = ctx.facts.category_scores(
        dictionaries.dictionary_table(ctx.out, "query").read()
    )
    archived_df = (
        ctx.out.dated("query_category_scores").read([DAY]).select(expected_df.columns)
    )
    assert archived_df.count() == 2
    assert_rows_equal(archived_df, rows_of(expected_df))


def test_first_run_scans_historical_views_and_clicks_once(spark, tmp_path, out):
    data_dir = shop(
        tmp_path / "in", [view(pt=DAY - 9), click(pt=DAY - 9), view(), click()]
    )
    read_counts = {
        event_type: spark.sparkContext.accumulator(0)
        for event_type in ("list_show", "event_click")
    }

    @udf("boolean")
    def track_read(event_type, pt):
        read_counts[event_type].add(pt < DAY)
        return True

    log_df = (
        BusinessDay(spark, data_dir)
        .table("search_log")
        .filter(track_read("event_type", "pt"))
    )
    business_day = BusinessDay(spark, data_dir, DAY, given={"search_log": log_df})
    daily.run_steps(daily.RunContext(business_day, out), SCORING_PHASES)
    assert [count.value for count in read_counts.values()] == [1, 1]


@pytest.mark.parametrize(
    "options", [scoring.STANDARD_OPTIONS, scoring.CORRECTED_OPTIONS]
)
def test_edge_case_click_scores_match_full_recompute(spark, tmp_path, out, options):
    edge_cases = [
        {},
        {},
        {"ts": None},
        {"item": None},
        {"keyword": None},
        {"version": "10.0"},
    ]
    edge_cases += [
        {"item": "2", "ts": 5},
        {"user": None},
        {"user": None, "imei": "a", "ts": 7},
    ]
    log = [
        click(pt=pt, **overrides)
        for pt in (20240124, 20240125, DAY, DAY + 1)
        for overrides in edge_cases
    ]
    ctx = daily.RunContext(
        BusinessDay(spark, shop(tmp_path / "in", [view(), *log]), DAY, options), out
    )
    daily.run_steps(ctx, SCORING_PHASES)
    assert_scores_match_log(ctx)


def test_scores_include_late_arriving_clicks_for_processed_day(spark, tmp_path, out):
    log = [view(pt=DAY - 1), click(pt=DAY - 1)]
    daily.run_steps(
        daily.RunContext(BusinessDay(spark, shop(tmp_path / "a", log), DAY - 1), out),
        SCORING_PHASES,
    )
    updated_data_dir = shop(
        tmp_path / "b", [*log, click(item="2", pt=DAY - 1), click()]
    )
    ctx = daily.RunContext(BusinessDay(spark, updated_data_dir, DAY), out)
    daily.run_steps(ctx, SCORING_PHASES)
    assert_scores_match_log(ctx)


@pytest.mark.parametrize(
    "log", [[], [{"pt": DAY - 3}, view(pt=DAY - 1), view(None), click()]]
)
def test_initial_backfill_marks_landed_days_done_even_without_output(
    spark, tmp_path, out, log
):
    business_day = BusinessDay(spark, shop(tmp_path / "in", log), DAY)
    state = incremental.state_table(out)
    landed_days = sorted({row["pt"] for row in log})
    assert (
        incremental.advance_window(state, business_day.table("search_log"), DAY)
        == state.done_days()
        == landed_days
    )
    assert dictionaries.fill_window(business_day, out, "query").count() == bool(log)
    assert dictionaries.dictionary_table(out, "query").done_days() == landed_days
    assert incremental.current_item_scores(state, DAY).count() == bool(log)
