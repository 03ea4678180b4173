"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

from __future__ import annotations

import random
import threading
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aislemap.operators.catalog import flatten_categories
from aislemap.sources.inputs import InputError
from aislemap.sources.tables import StoredTable
from aislemap.streaming import clicks, counters, documents, jobs, visits
from aislemap.streaming.runner import stream_table
from tests.support import (
    DAY,
    HALF_HOUR,
    MINUTE,
    arrow_table,
    assert_rows_equal,
    make_categories,
    click,
    connect,
    make_df,
    item,
    spec_rows,
    view,
    write_tables,
)


@pytest.fixture
def run(tmp_path, out):
    """Return a runner that streams ``early`` then ``late`` rows, failing the late batch twice."""

    def run_stream(build_stream, early, late, name="search_log"):
        source_dir = tmp_path / f"{name}.parquet"
        source_dir.mkdir()
        pq.write_table(arrow_table(name, early), source_dir / "early.parquet")
        stream = build_stream(stream_table(tmp_path, name, out), out)
        stream.catch_up()

        def fail_before_final_commit(batch, batch_id):
            with patch.object(
                stream.table, "_commit", side_effect=RuntimeError("stopped")
            ):
                stream.apply_batch(batch, batch_id)

        def fail_before_checkpoint(batch, batch_id):
            stream.apply_batch(batch, batch_id)
            raise RuntimeError("stopped")

        pq.write_table(arrow_table(name, late), source_dir / "late.parquet")
        for failing_handler in (fail_before_final_commit, fail_before_checkpoint):
            with pytest.raises(StreamingQueryException, match="RuntimeError: stopped"):
                replace(stream, apply_batch=failing_handler).catch_up()
        return stream.catch_up()

    return run_stream


def test_single_file_source_is_split_into_micro_batches(tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in", search_log=[click(ts=ts) for ts in range(10)]
    )
    batch_sizes = []
    writer = stream_table(data_dir, "search_log", out).writeStream.trigger(
        availableNow=True
    )
    query = writer.foreachBatch(lambda batch, _: batch_sizes.append(batch.count()))
    query.start(checkpointLocation=out.path("checkpoint")).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 10


def test_modified_single_file_source_is_rejected(tmp_path, out):
    stream_table(
        write_tables(tmp_path / "in", search_log=[click()] * 3), "search_log", out
    )
    with pytest.raises(InputError, match="has changed"):
        stream_table(
            write_tables(tmp_path / "in", search_log=[click()] * 6), "search_log", out
        )


@pytest.mark.parametrize(
    "job",
    [jobs.stream_click_ingest, jobs.stream_last_click_scores, jobs.stream_top_category],
)
def test_click_stream_batches_do_not_read_stored_tables(spark, tmp_path, job):
    tables = {"item_snapshot": [item(1, 100)], "category_snapshot": make_categories()}
    data_dir = write_tables(
        tmp_path, search_log=[click(ts=ts) for ts in range(9)], **tables
    )
    reader_threads = []
    original_load = StoredTable._load

    def load_spy(*args):
        reader_threads.append(threading.current_thread())
        return original_load(*args)

    with patch.object(StoredTable, "_load", load_spy):
        assert not job(spark, data_dir).isEmpty()
    assert set(reader_threads) == {threading.current_thread()}


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_last_click_scores,
        jobs.stream_click_attribution,
        jobs.stream_search_sessions,
    ],
)
def test_results_are_independent_of_arrival_order(spark, tmp_path, job):
    rng = random.Random(7)
    log = [
        make_event(
            rng.choice("ab"),
            rng.choice(items),
            rng.randrange(-300, 300) * 10 * MINUTE,
            user,
        )
        for make_event, items in [(click, ["1", "2"]), (view, ["1,2", "2,1,1", "3"])]
        for user in ("u1", "u2", None)
        for _ in range(250)
    ]
    rng.shuffle(log)
    data_dir = write_tables(tmp_path, search_log=log)
    with connect(data_dir) as connection:
        assert_rows_equal(job(spark, data_dir), spec_rows(connection, job.__name__))


def test_click_ingest_deduplicates_across_batches(run):
    early = [click(ts=1), click(ts=1), click(ts=None, user=None)]
    late = [*early, click(ts=1, pt=DAY - 1)]
    assert_rows_equal(
        run(clicks.click_ingest, early, late).select("pt", "ts", "raw_uid"),
        [(DAY, 1, "u1"), (DAY, None, None), (DAY - 1, 1, "u1")],
    )


def test_newer_click_retracts_previous_last_click_bonus(run):
    early = [
        click(item="a", ts=5, user=None),
        click(item="b", ts=5),
        click(item="t", ts=None),
    ]
    late = [
        click(item="c", ts=6, user=None),
        click(item="d", ts=5),
        click(item="b", ts=4),
    ]
    assert_rows_equal(
        run(clicks.last_click_scores, early, late).drop("pt", "key_word"),
        [
            ("a", 1, 0, 10),
            ("b", 2, 1, 70),
            ("c", 1, 1, 60),
            ("d", 1, 1, 60),
            ("t", 1, 0, 10),
        ],
    )


def test_last_click_bonus_is_reassigned_without_python_state_operators(tmp_path, out):
    log = [
        click(item=item_id, ts=ts) for item_id, ts in zip("abcdea", (1, 1, 3, 2, 3, 0))
    ]
    data_dir = write_tables(tmp_path / "in", search_log=log)
    stream = clicks.last_click_scores(stream_table(data_dir, "search_log", out), out)
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert {state.operatorName for state in query.lastProgress.stateOperators} == {
        "stateStoreSave"
    }
    assert_rows_equal(
        stream.table.read().select("item_id", "n_last"), zip("abcde", (0, 0, 1, 0, 1))
    )


def test_hourly_traffic_counts_very_late_events(run):
    early = [view(ts=1), view(ts=10**15), view(ts=-1)]
    late = [view(ts=2, version="1.0"), click(ts=3), click(ts=4, version="1.0")]
    assert_rows_equal(
        run(counters.hourly_query_traffic, early, late),
        [(0, "milk", 2, 1), (10**15 - 10**15 % 3_600_000, "milk", 1, 0)],
    )


def test_running_dictionary_includes_late_events_from_earlier_days(run):
    late = [view("Milk 奶"), view("Milk 奶", pt=20230101), view("NULL"), view("?")]
    assert_rows_equal(
        run(counters.running_query_dictionary, [view("Milk 奶")], late),
        [("Milk 奶", "milk 奶", 20230101, DAY, 2, 3), ("?", "", DAY, DAY, 1, 1)],
    )


def test_top_category_updates_across_batches(spark, run):
    items = make_df(
        spark, "item_snapshot", [item(1, 100), item(1, 100), item(2, 101), item(3, 10)]
    )
    levels = flatten_categories(make_df(spark, "category_snapshot", make_categories()))
    top_categories = run(
        lambda log, out: clicks.top_category(log, items, levels, out),
        [click(item="1"), click("other", item="1")],
        [click(item="2"), click(item="2"), click(item="3")],
    )
    assert_rows_equal(
        top_categories, [(DAY, "milk", 101, 2, 3, 2), (DAY, "other", 100, 1, 1, 1)]
    )


def test_click_attribution_handles_late_impressions(run):
    early = [
        click(item="a", ts=HALF_HOUR),
        click(item="a", ts=HALF_HOUR + 1),
        view(ids="b", ts=40 * MINUTE),
        click(item="b", ts=65 * MINUTE),
    ]
    late = [view(ids="x,, a,a", ts=0), click(item="b", ts=70 * MINUTE)]
    assert_rows_equal(
        run(visits.click_attribution, early, late).drop("raw_uid", "key_word"),
        [
            ("a", HALF_HOUR, 0, 3),
            ("a", HALF_HOUR + 1, None, None),
            ("b", 65 * MINUTE, 40 * MINUTE, 1),
            ("b", 70 * MINUTE, 40 * MINUTE, 1),
        ],
    )


def test_late_event_merges_two_sessions(run):
    early = [
        *[view("first", ts=n * HALF_HOUR) for n in range(-3, 1)],
        click("second", "b", ts=2 * HALF_HOUR),
        click("second", "a", ts=2 * HALF_HOUR),
        view("apart", ts=3 * HALF_HOUR + 1),
    ]
    assert_rows_equal(
        run(visits.search_sessions, early, [view("first", ts=HALF_HOUR)]),
        [
            ("u1", -3 * HALF_HOUR, 2 * HALF_HOUR, 5, 2, 2, "a"),
            ("u1", 3 * HALF_HOUR + 1, 3 * HALF_HOUR + 1, 1, 0, 1, None),
        ],
    )


def test_serving_upsert_ignores_stale_and_quarantines_malformed_documents(run, out):
    # The truncated JSON document is synthetic test data.
    late = [("a", '{"v": 1}', 1), ("a", '{"v": ', 3), ("b", "{}", 1)]
    served = run(
        documents.serving_upsert, [("a", '{"v": 2}', 2)], late, name="serving_history"
    )
    assert_rows_equal(served, [("a", '{"v": 2}', 2), ("b", "{}", 1)])
    assert_rows_equal(out.table("quarantined_documents").read(), [late[1]])
