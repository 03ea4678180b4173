"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislemap.sources.files import Location

_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder. Local mode falls back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="aislemap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Reserve a new folder in shared scratch storage."""
    folder = Location(spark, checkpoint_dir(spark)).new_folder("aislemap-")
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch folders on exit. Other threads' folders are unaffected."""
    folders: list[Location] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard_if_own()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage for reuse and to truncate its lineage.

    Unlike a checkpoint, Parquet output has accurate size statistics, so downstream joins are
    planned from actual sizes rather than estimates that compound with each iteration.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams do not leak files."""
    spark = rows.sparkSession
    folder = Location(spark, checkpoint_dir(spark)).new_folder("aislemap-")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.discard_if_own()


def _materialize_to_parquet(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
