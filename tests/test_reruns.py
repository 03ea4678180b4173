"""Tests for job outputs, idempotent reruns, late-arriving data and failure recovery."""

from __future__ import annotations

import json
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aislemap.functions.log_fields import LogRules
from aislemap.learning import segmentation
from aislemap.plans import (
    daily,
    dictionaries,
    health,
    imports,
    incremental,
    predictions,
    publishing,
    segmenter,
    traffic,
)
from aislemap.sources.inputs import RAW_TABLES, InputError, table_path
from aislemap.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    arrow_table,
    assert_rows_equal,
    make_categories,
    click,
    data_file_mtimes,
    make_df,
    item,
    rows_of,
    view,
    write_tables,
)

KEYWORDS = [f"query {n}" for n in range(12)]

SHOP_TABLES = {
    "search_log": [
        event(keyword, str(1 + visitor % 2), user=f"u{visitor}")
        for n, keyword in enumerate(KEYWORDS)
        for visitor in range(n + 1)
        for event in (view, click)
    ],
    "item_snapshot": [item(1, 100), item(2, 11)],
    "product_snapshot": [
        (7, 100, "Milk powder", 1, DAY),
        (8, 11, "two\tfields", 1, DAY),
    ],
    "category_snapshot": make_categories(),
    "brand_snapshot": [(1, "Acme", 0, DAY)],
    "query_segments": [
        ("1", "1", keyword, keyword, "query:1", DAY) for keyword in KEYWORDS
    ],
    "serving_history": [("old", "older", 20240601), ("old", "newer", 20240701)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


def column_in_file_order(table, column):
    files = [
        path for folder in table.live_folders() for path in data_file_mtimes(folder)
    ]
    return [
        value
        for path in files
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def test_query_dictionary_backfills_missing_days_and_skips_completed_days(
    spark, tmp_path, out
):
    initial_dir = write_tables(
        tmp_path / "a", search_log=[view("aged", pt=20240125), view("first")]
    )
    dictionaries.query_term_dictionary(spark, initial_dir, DAY, out.root.path)
    table = dictionaries.dictionary_table(out, "query")
    assert table.done_days() == [20240125, DAY]

    late_dir = write_tables(
        tmp_path / "b", search_log=[view("gap", pt=DAY - 1), view("too late")]
    )
    result = dictionaries.query_term_dictionary(spark, late_dir, DAY + 1, out.root.path)
    assert rows_of(result, "pt", "raw_text") == [(DAY - 1, "gap"), (DAY, "first")]
    assert table.done_days() == [DAY - 1, DAY]


def test_daily_dictionary_requires_snapshot_and_allows_empty_output(
    spark, shop, tmp_path, out
):
    table = dictionaries.dictionary_table(out, "brand")
    assert dictionaries.brand_term_dictionary(
        spark, shop, DAY + 1, out.root.path
    ).isEmpty()
    assert not table.exists()
    assert (
        dictionaries.brand_term_dictionary(spark, shop, DAY, out.root.path).count() == 1
    )
    null_name_dir = write_tables(
        tmp_path / "nameless", brand_snapshot=[(1, "null", 0, DAY)]
    )
    assert dictionaries.brand_term_dictionary(
        spark, null_name_dir, DAY, out.root.path
    ).isEmpty()
    assert table.done_days() == [DAY]


def test_title_merge_matches_latest_snapshot_and_is_idempotent(spark, tmp_path, out):
    titles = [
        (1, "same", 21),
        (1, "same", 22),
        (2, "old", 21),
        (2, "new", 22),
        (3, "gone", 21),
    ]
    products = [
        (product_id, 5, title, 1, 20240700 + day) for product_id, title, day in titles
    ]
    data_dir = write_tables(tmp_path / "in", product_snapshot=products)
    dictionaries.title_dictionary_merge(spark, data_dir, DAY, out.root.path)
    mtimes = data_file_mtimes(out.root.path)
    assert (
        dictionaries.title_dictionary_merge(spark, data_dir, DAY, out.root.path).count()
        == 3
    )
    current = out.keyed("current_titles", ["raw_info", "raw_text"]).read()
    assert rows_of(current) == [("1_5", "same", "same"), ("2_5", "new", "new")]
    assert data_file_mtimes(out.root.path) == mtimes


def test_title_merge_applies_changes_from_skipped_days(spark, tmp_path, out):
    titles = [("kept", 20), ("gone", 20), ("kept", 21), ("kept", 22)]
    products = [(1, 5, title, 1, 20240700 + day) for title, day in titles]
    data_dir = write_tables(tmp_path / "in", product_snapshot=products)
    dictionaries.title_dictionary_merge(spark, data_dir, DAY - 2, out.root.path)
    changes = dictionaries.title_dictionary_merge(spark, data_dir, DAY, out.root.path)
    assert rows_of(changes, "raw_text", "action") == [("gone", "delete")]


def test_title_merge_is_skipped_until_snapshot_is_available(spark, tmp_path, out):
    products = [
        (1, 5, "same", 1, DAY - 1),
        (2, 5, "old", 1, DAY - 1),
        (1, 5, "same", 1, DAY),
    ]
    initial_dir = write_tables(tmp_path / "early", product_snapshot=products[:2])
    dictionaries.title_dictionary_merge(spark, initial_dir, DAY - 1, out.root.path)
    changes = dictionaries.title_dictionary_merge(
        spark, initial_dir, DAY, out.root.path
    )
    assert rows_of(changes, "action") == [("delete",)] * 2
    assert dictionaries.current_titles(out).read().count() == 2
    late_dir = write_tables(tmp_path / "landed", product_snapshot=products[2:])
    dictionaries.title_dictionary_merge(spark, late_dir, DAY, out.root.path)
    assert rows_of(dictionaries.current_titles(out).read(), "raw_text") == [("same",)]


def test_scores_are_not_written_when_inputs_are_missing(spark, shop, tmp_path, out):
    incomplete_dir = write_tables(
        tmp_path / "early", **{**SHOP_TABLES, "item_snapshot": []}
    )
    assert predictions.query_category_scores(
        spark, incomplete_dir, DAY, out.root.path
    ).isEmpty()
    assert (
        predictions.query_category_scores(spark, shop, DAY, out.root.path).count() == 23
    )
    predictions.top_leaf_categories(spark, shop, DAY, out.root.path)
    assert predictions.top_leaf_categories(
        spark, incomplete_dir, DAY, out.root.path
    ).isEmpty()
    assert out.table("top_leaf_categories").read().count() == 12


def test_backfill_rerun_preserves_existing_partitions(spark, tmp_path, out):
    log = [view("late"), view("missed", pt=DAY - 1)]
    data_dir = write_tables(
        tmp_path / "in", search_log=log, query_segments=[{"pt": DAY}]
    )

    def run_backfill():
        report = dictionaries.dictionary_backfill(spark, data_dir, DAY, out.root.path)
        return rows_of(report.filter("action != 'empty'"))

    assert run_backfill() == [(DAY - 1, "built", 1, 0), (DAY, "kept", 1, 1)]
    mtimes = data_file_mtimes(out.root.path)
    assert run_backfill() == [(DAY - 1, "kept", 1, 0), (DAY, "kept", 1, 1)]
    assert data_file_mtimes(out.root.path) == mtimes


def test_score_archive_skips_completed_days_and_retains_five_days(spark, shop, out):
    scores = predictions.query_category_scores(spark, shop, DAY, out.root.path)
    mtimes = data_file_mtimes(out.root.path)
    predictions.query_category_scores(spark, shop, DAY, out.root.path)
    assert data_file_mtimes(out.root.path) == mtimes
    for day in (DAY + 1, DAY + 5):
        predictions.archive_category_scores(out, scores, day)
    assert out.dated("query_category_scores").done_days() == [DAY + 1, DAY + 5]


def test_rankings_are_written_in_sorted_order(spark, shop, out):
    predictions.query_head_ranking(spark, shop, DAY, out.root.path)
    assert (
        column_in_file_order(out.table("query_head_ranking"), "term_query")
        == KEYWORDS[::-1]
    )
    traffic.query_impression_stats(spark, shop, DAY, out.root.path)
    assert (
        column_in_file_order(out.dated("query_impression_stats"), "key_word")
        == KEYWORDS[::-1]
    )
    predictions.query_level_scores(spark, shop, DAY, out.root.path)
    for path in data_file_mtimes(out.path("query_leaf_cate_scores")):
        rows = pq.ParquetFile(path).read().to_pylist()
        assert rows == sorted(
            rows, key=lambda row: (row["term_query"], -row["click_score"])
        )


def test_publishing_is_idempotent(spark, shop, out):
    archive = out.dated("prediction_archive")
    archive.replace_days(
        make_df(spark, "serving_history", SHOP_TABLES["serving_history"])
    )
    first_run = rows_of(publishing.publish_predictions(spark, shop, DAY, out.root.path))
    assert (
        len(first_run) == len(KEYWORDS) + 1
        and ("old", "newer", 20240701, None) in first_run
    )
    assert (
        rows_of(publishing.publish_predictions(spark, shop, DAY, out.root.path))
        == first_run
    )
    assert archive.done_days() == [20240701, DAY]


def test_partition_expiry_is_idempotent(spark, shop, out):
    first_run = health.expire_dated_tables(spark, shop, DAY, out.root.path)
    assert rows_of(first_run.filter("expired"), "pt") == [(20240601,)]
    mtimes = data_file_mtimes(out.root.path)
    assert (
        health.expire_dated_tables(spark, shop, DAY, out.root.path)
        .filter("expired")
        .isEmpty()
    )
    assert data_file_mtimes(out.root.path) == mtimes


def test_expiry_reports_but_does_not_delete_preexisting_folders(
    spark, shop, out, tmp_path, caplog
):
    out.dated_copy(
        "serving_history",
        make_df(spark, "serving_history", SHOP_TABLES["serving_history"]),
    )
    warehouse_copy = Warehouse(
        spark, shutil.copytree(out.root.path, tmp_path / "inherited")
    )
    expired_folder = warehouse_copy.dated("serving_history").live_folders()[0]
    with caplog.at_level(logging.INFO, "aislemap"):
        health.expire_dated_tables(spark, shop, DAY, warehouse_copy.root.path)
    assert rows_of(warehouse_copy.table("retired_folders").read()) == [
        (expired_folder,)
    ]
    assert expired_folder in caplog.text and data_file_mtimes(expired_folder)


def test_advance_window_processes_late_arriving_partition(spark, out):
    state = out.dated("click_weights")
    log = [click("on time"), view(pt=DAY - 2)]
    assert incremental.advance_window(
        state, make_df(spark, "search_log", log), DAY
    ) == [DAY - 2, DAY]
    updated_log = make_df(spark, "search_log", [*log, click("late", pt=DAY - 1)])
    assert incremental.advance_window(state, updated_log, DAY) == [DAY - 1]
    scores = incremental.current_item_scores(state, DAY)
    assert rows_of(scores, "key_word") == [("late",), ("on time",)]


def test_advance_window_reads_only_new_partition(spark, out):
    state = out.dated("click_weights")
    log = [click("leaving", pt=20240125), click("staying"), click("new", pt=DAY + 1)]
    incremental.advance_window(state, make_df(spark, "search_log", log), DAY)
    new_partition = make_df(spark, "search_log", log[-1:])
    assert incremental.advance_window(state, new_partition, DAY + 1) == [DAY + 1]
    assert incremental.advance_window(state, new_partition, DAY + 1) == []
    assert min(state.done_days()) > 20240125
    decayed_score = 60 / (1 + 99 ** (1 / 90 - 1))
    assert_rows_equal(
        incremental.current_item_scores(state, DAY + 1),
        [("staying", "1", 1, decayed_score), ("new", "1", 1, decayed_score)],
    )


def test_load_delivery_records_counts_and_quarantines_malformed_lines(spark, out):
    # Synthetic lines, three of which are intentionally malformed.
    valid = [("\t\t\t\t", "query", 1)]
    malformed = [
        ("a\tb\tc\td", "query", 1),
        ("\t\t\t\t\t", "query", 2),
        ("", "brand", 1),
    ]
    loaded = segmenter.load_delivery(
        out, make_df(spark, "segmenter_lines", valid + malformed)
    )
    assert rows_of(loaded) == [("query", 1, "", "", "", "", "")]
    assert_rows_equal(out.table("rejected_lines").read(), malformed)
    assert rows_of(out.table("delivery_counts").read()) == [
        ("brand", 1, 0, 1),
        ("query", 1, 1, 1),
        ("query", 2, 0, 1),
    ]
    assert out.dated("query_segments").done_days() == [1, 2]


def test_corpus_export_quarantines_unexportable_texts(spark, shop, out):
    segmenter.corpus_export(spark, shop, DAY, out.root.path)
    assert rows_of(out.table("unexportable_texts").read(), "raw_text") == [
        ("two\tfields",)
    ]
    (folder,) = out.text("title_export").live_folders()
    exported = "".join(path.read_text("utf-8") for path in Path(folder).glob("*.txt"))
    assert exported == "3\t7_100\tMilk powder\n"


def test_threshold_tiers_writes_a_document_per_imported_query(spark, tmp_path, out):
    profiles = [("a", "1:x:3,2:y:1", None, ""), ("b", "NULL", None, None)]
    data_dir = write_tables(tmp_path / "in", imported_profiles=profiles)
    imports.threshold_tiers(spark, data_dir, out.root.path)
    docs = {
        key: json.loads(doc)
        for key, doc in rows_of(out.table("threshold_documents").read())
    }
    assert [entry["cat_lv"] for entry in docs["YQ=="]["leaf_cate"]] == ["A", "C"]
    assert docs["Yg=="] == {"leaf_cate": [], "cate2": [], "cate1": []}


def test_daily_run_resumes_after_failure(spark, shop, out, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    *upstream_phases, last_phase = daily.PHASES
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            last_phase,
            "query_profiles",
            replace(last_phase["query_profiles"], store=fail),
        )
        daily.daily_run(spark, shop, DAY, out.root.path, jobs_at_once=1)
    assert not publishing.serving_table(out).exists()

    failing_phases = [
        {name: replace(step, store=fail) for name, step in phase.items()}
        for phase in upstream_phases
    ]
    monkeypatch.setattr(daily, "PHASES", [*failing_phases, last_phase])
    assert dict(
        rows_of(daily.daily_run(spark, shop, DAY, out.root.path), "job", "n_rows")
    ) == {
        "category_levels": 5,
        "query_term_dictionary": 12,
        "title_term_dictionary": 2,
        "category_term_dictionary": 11,
        "brand_term_dictionary": 1,
        "daily_click_context": 78,
        "query_category_scores": 23,
        "brand_category_profiles": 1,
        "query_level_scores": 58,
        "query_profiles": 12,
        "publish_predictions": 12,
        "top_leaf_categories": 12,
        "demo_query_sample": 1,
    }

    mtimes = data_file_mtimes(out.root.path)
    no_input_run = daily.daily_run(spark, shop, DAY + 1, out.root.path)
    assert (
        rows_of(no_input_run, "n_rows") == [(0,)] * 13
        and data_file_mtimes(out.root.path) == mtimes
    )


def test_daily_run_applies_custom_settings(spark, tmp_path, out):
    log = [
        event(None, item_id, user=user, kv={"q": "奶粉罐"}, os="web")
        for user, item_id in [("a", "1"), ("b", "1"), ("c", "2")]
        for event in (view, click)
    ]
    data_dir = write_tables(tmp_path / "in", **{**SHOP_TABLES, "search_log": log})
    words = make_df(spark, "raw_text string", [("奶粉",), ("罐",)])
    settings = {
        "rules": LogRules.from_settings(
            {"keyword_keys": ["q"], "minimum_versions": {"web": "1"}}
        ),
        "lexicon": segmentation.train(segmentation.examples_from_names(words)),
        "grader": "threshold",
        "database": "own_settings",
    }
    daily.daily_run(spark, data_dir, DAY, out.root.path, **settings)
    assert rows_of(spark.table("own_settings.query_profiles"), "term_query") == [
        ("奶粉 罐",)
    ]
    document = json.loads(spark.table("own_settings.serving").first().cate_info)
    assert [entry["cat_lv"] for entry in document["leaf_cate"]] == ["A", "C"]


def test_daily_run_reprocesses_day_after_another_day_overwrites_its_tables(
    spark, tmp_path, out, monkeypatch
):
    input_tables = dict.fromkeys(RAW_TABLES, [{"pt": DAY}, {"pt": DAY + 1}])
    data_dir = write_tables(tmp_path / "in", **input_tables)
    days_run = []

    step = daily.Step(
        (), lambda run: days_run.append(run.facts.day), lambda run, _: run.facts.item
    )
    monkeypatch.setattr(daily, "PHASES", [{"step": step}])
    for day in (DAY, DAY, DAY + 1, DAY):
        daily.daily_run(spark, data_dir, day, out.root.path)
    assert days_run == [DAY, DAY + 1, DAY]


def test_daily_run_validates_input_schema_before_writing(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        arrow_table("id string, pt bigint", []), table_path(data_dir, "brand_snapshot")
    )
    with pytest.raises(
        InputError, match="id should be bigint but is string.*name .* is missing"
    ):
        daily.daily_run(spark, data_dir, DAY, out.root.path)
    assert not out.root.exists()


def test_daily_run_reports_missing_input_partitions(
    spark, tmp_path, out, monkeypatch, caplog
):
    data_dir = write_tables(tmp_path / "in", **{**SHOP_TABLES, "brand_snapshot": []})
    with pytest.raises(InputError, match="no rows for 20240722 in brand_snapshot"):
        daily.daily_run(spark, data_dir, DAY, out.root.path, require_inputs=True)
    assert not out.root.exists()

    steps = {
        name: daily.PHASES[0][name]
        for name in ("category_levels", "brand_term_dictionary")
    }
    monkeypatch.setattr(daily, "PHASES", [steps])
    first_run = daily.daily_run(spark, data_dir, DAY, out.root.path)
    assert "brand_term_dictionary waits for 20240722 in brand_snapshot" in caplog.text
    assert [marker.stem for marker in Path(out.path("done")).glob("*/*.json")] == [
        "category_levels"
    ]
    rerun = daily.daily_run(
        spark, write_tables(tmp_path / "later", **SHOP_TABLES), DAY, out.root.path
    )
    assert (rows_of(first_run, "n_rows"), rows_of(rerun, "n_rows")) == (
        [(0,), (5,)],
        [(1,), (5,)],
    )
