"""Tests for stored tables: atomic writes, retention and safe deletion."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from aislemap.sources import scratch, tables
from aislemap.sources.files import Location
from aislemap.sources.warehouse import Warehouse
from tests.support import data_file_mtimes, make_df, rows_of


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, pt bigint", values)


def test_partition_overwrite_preserves_other_partitions(out, rows):
    table = out.dated("t").replace_days(rows(("a", 1), ("b", 2), ("c", 3)))
    (first_partition,) = [
        folder for folder in table.live_folders() if folder.endswith("pt=1")
    ]
    mtimes = data_file_mtimes(first_partition)
    table.replace_days(rows(("new", 2)), days=[2, 3])
    assert rows_of(table.read()) == [("a", 1), ("new", 2)]
    assert table.done_days() == [1, 2, 3] and table.read([3]).isEmpty()
    assert data_file_mtimes(first_partition) == mtimes


def test_rows_outside_target_partitions_are_rejected(out, rows):
    with pytest.raises(ValueError, match="not asked for"):
        out.dated("t").replace_days(rows(("a", 1), ("b", 2)), days=[1])
    assert not out.dated("t").exists()


def test_failed_write_leaves_table_unchanged(out, rows):
    table = out.dated("t").replace_days(rows(("a", 1)), [1])
    failing_df = rows(("b", 1), ("c", 1)).withColumn(
        "key",
        expr("if(key = 'c' AND spark_partition_id() >= 0, raise_error('lost'), key)"),
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace_days(failing_df, [1])
    assert rows_of(table.read()) == [("a", 1)]


def test_backfill_builds_only_missing_days(out, rows):
    def build(days):
        return rows(*[("built", day) for day in days])

    table = out.dated("t").replace_days(rows(("kept", 2)), [2])
    assert table.backfill([1, 2, 3], build) == [1, 3]
    assert table.backfill([1, 2, 3], build) == []
    assert rows_of(table.read()) == [("built", 1), ("built", 3), ("kept", 2)]


def test_expiry_drops_old_partitions_and_completion_markers(out, rows):
    days = [20230101, 20240124, 20240125, 20240801]
    table = out.dated("t").replace_days(rows(*[("a", day) for day in days]))
    assert table.expire(20240722, keep_days=180) == days[:2]
    assert table.expire(20240722, keep_days=180) == []
    assert table.done_days() == days[2:]
    assert {path.parent.name for path in data_file_mtimes(table.path)} == {
        "pt=20240125",
        "pt=20240801",
    }


def test_folders_from_other_runs_are_retired_but_not_deleted(
    spark, out, rows, tmp_path
):
    out.dated("dated").replace_days(rows(("old", 20240101), ("new", 20240722)))
    out.table("whole").replace(rows(("old", 1)))
    warehouse_copy = Warehouse(
        spark, shutil.copytree(out.root.path, tmp_path / "inherited")
    )
    mtimes = data_file_mtimes(warehouse_copy.root.path)
    replaced = (
        warehouse_copy.dated("dated").live_folders()[:1]
        + warehouse_copy.table("whole").live_folders()
    )

    warehouse_copy.dated("dated").expire(20240722, keep_days=1)
    warehouse_copy.table("whole").replace(rows(("new", 1)))
    assert rows_of(warehouse_copy.dated("dated").read()) == [("new", 20240722)]
    assert mtimes.items() <= data_file_mtimes(warehouse_copy.root.path).items()
    assert warehouse_copy.retired_folders() == replaced


@pytest.mark.parametrize("below_own_folder", [None, "..", "../precious"])
def test_discard_does_not_delete_unowned_folders(spark, tmp_path, below_own_folder):
    (tmp_path / "precious").mkdir()
    root = Location(spark, str(tmp_path))
    owned_folder = root.new_folder("own-")
    Path(owned_folder.path).mkdir()
    (owned_folder / below_own_folder if below_own_folder else root).discard_if_own()
    assert (tmp_path / "precious").exists()


def test_upsert_preserves_other_keys_and_applies_deletes(out, rows):
    table = out.keyed("t", ["key"]).upsert(
        rows(("a", 1), ("b", 1), ("c", 1), (None, 1))
    )
    table.upsert(rows(("b", 2), ("d", 2), (None, 2)), delete=rows(("b", 1), ("c", 1)))
    assert dict(rows_of(table.read())) == {"a": 1, "b": 2, "d": 2, None: 2}


def test_upsert_keeps_latest_record_regardless_of_write_order(out, rows):
    table = out.keyed("t", ["key"], prefer=["pt DESC"])
    table.upsert(rows(("a", 5), ("a", 4), ("b", 1)))
    assert rows_of(table.read()) == [("a", 5), ("b", 1)]
    assert rows_of(table.upsert(rows(("a", 3), ("b", 3))).read()) == [
        ("a", 5),
        ("b", 3),
    ]


def test_merged_table_needs_no_deduplication_on_read(out, rows):
    table = out.keyed("t", ["key"], prefer=["pt DESC"])
    table.upsert(rows(("old", 1), ("gone", 1))).upsert(rows(), delete=rows(("gone", 1)))
    for day in (2, 3, 6, 4, 5):
        table.merge(rows(("daily", day)))
    assert rows_of(table.read()) == [("daily", 6), ("old", 1)]
    assert "Window" not in table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(table.upsert(rows(("old", 7))).read()) == [("daily", 6), ("old", 7)]


def test_catalog_tables_reflect_every_write(spark, tmp_path, rows):
    out = Warehouse(spark, tmp_path / "the shop's", database="named")
    writes_by_table = {
        out.table("whole"): [
            lambda table: table.replace(rows(("a", 1))),
            lambda table: table.append(rows(("b", 1))),
            lambda table: table.replace(rows(("c", 1))),
        ],
        out.dated("dated"): [
            lambda table: table.replace_days(
                rows(*zip("abc", range(20240101, 20240104)))
            ),
            lambda table: table.replace_days(
                rows(("new", 20240102)), [20240102, 20240103]
            ),
            lambda table: table.expire(20240102, keep_days=1),
        ],
        out.keyed("keyed", ["key"]): [
            lambda table: table.merge(rows(("a", 1), ("b", 1))),
            lambda table: table.upsert(rows(("a", 2)), delete=rows(("b", 1))),
        ],
    }
    for table, writes in writes_by_table.items():
        for write in writes:
            write(table)
            catalog_df = spark.sql(f"SELECT * FROM named.{Path(table.path).name}")
            assert rows_of(catalog_df) == rows_of(table.read())
    assert rows_of(spark.sql("SHOW PARTITIONS named.dated")) == [("pt=20240102",)]

    Warehouse(spark, out.root.path, database="reopened").table("whole")
    assert rows_of(spark.table("reopened.whole")) == [("c", 1)]


def test_existing_managed_table_is_not_replaced(spark, tmp_path, rows):
    out = Warehouse(spark, tmp_path, database="shared")
    rows(("theirs", 1)).write.saveAsTable("shared.t")
    with pytest.raises(ValueError, match="owns its data"):
        out.table("t").replace(rows(("ours", 1)))
    assert rows_of(spark.table("shared.t")) == [("theirs", 1)]


def test_batches_are_applied_exactly_once_across_compactions(out, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AT", 2)
    plain = out.table("plain")
    dated = out.dated("dated")
    keyed = out.keyed("keyed", ["pt"])
    for batch_id, key in [(0, "a"), (0, "again"), (1, "b"), (2, "c"), (2, "again")]:
        plain.append(rows((key, 1)), batch_id)
        dated.append(rows((key, 1)), batch_id)
        keyed.upsert(rows((key, 1)), batch_id)
    assert (
        rows_of(plain.read()) == rows_of(dated.read()) == [("a", 1), ("b", 1), ("c", 1)]
    )
    assert rows_of(keyed.read()) == [("c", 1)]
    assert all(len(table.live_folders()) <= 2 for table in (plain, dated, keyed))


def test_partial_compaction_preserves_deletes(out, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AT", 3)
    table = out.keyed("t", ["key"])
    for n, key in enumerate("abcdef"):
        table.upsert(rows((key, n)), delete=rows(("a", 0)) if key == "d" else None)
    assert len(table.live_folders()) == 2
    assert rows_of(table.read(), "key") == list(zip("bcdef"))


def test_scratch_scope_deletes_its_files_on_exit(rows):
    outer_df = scratch.materialize(rows(("a", 1)))
    with scratch.scratch_scope():
        inner_files = scratch.materialize(outer_df).inputFiles()
    assert not any(Path(urlparse(uri).path).exists() for uri in inner_files)
    assert rows_of(outer_df) == [("a", 1)]


def test_scratch_scope_preserves_files_from_other_threads(rows):
    with scratch.scratch_scope(), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(scratch.materialize, rows(("a", 1))).result()
    assert rows_of(other_thread_df) == [("a", 1)]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
