"""Helpers for reading a table as a stream and writing a stream to a stored table."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislemap.session import task_count
from aislemap.sources.files import Location
from aislemap.sources.inputs import SCHEMAS, InputError, read_table, table_path
from aislemap.sources.tables import DatedTable, KeyedTable
from aislemap.sources.warehouse import Warehouse

MAX_FILES_PER_BATCH = 10_000
_MIN_SPLIT_ROWS = 15_000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = threading.Lock()


@dataclass(frozen=True)
class TableStream:
    """A stream of ``changes`` and the callback that applies each micro-batch to ``table``.

    ``apply_batch`` must write to ``table`` last, and must tag that write with the batch ID.
    """

    changes: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    table: DatedTable | KeyedTable
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes.writeStream.foreachBatch(self._process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
        )
        with _state_store_defaults(self.changes.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_batch():
            self.apply_batch(batch_df, batch_id)
        else:
            # The query stopped after the table write. Replay the batch to update the state store.
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for the unset session configs that a query copies at startup.

    Without a watermark, state outgrows the heap, so it is stored in RocksDB. No row counts as late
    either, so Spark's late-data correctness check for chained stateful operators can be disabled.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stream_table(
    data_dir: str, name: str, out: Warehouse, n_batches: int = 3
) -> DataFrame:
    """Read an input table as a file stream, consuming existing data in about ``n_batches`` batches.

    A directory is streamed in place, and files added later are picked up. A single-file table is
    first split into smaller files under ``out``, because a micro-batch reads whole files. If that
    file later changes, new rows cannot be distinguished from old ones, so ``InputError`` is raised.
    """
    source_df = read_table(out.spark, data_dir, name)
    path = table_path(data_dir, name)
    files = source_df.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        staging = out.table(f"{name}_pieces")
        _check_source_unchanged(
            Location(out.spark, path), Location(out.spark, staging.path) / "source"
        )
        if not staging.exists():
            rows_per_batch = math.ceil(source_df.count() / n_batches)
            rows_per_task = max(
                rows_per_batch // task_count(out.spark), _MIN_SPLIT_ROWS
            )
            staging.replace(
                source_df, max_rows_per_file=min(rows_per_batch, rows_per_task)
            )
        (path,), files = staging.live_folders(), staging.read().inputFiles()
    files_per_batch = min(
        max(math.ceil(len(files) / n_batches), 1), MAX_FILES_PER_BATCH
    )
    reader = out.spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def _check_source_unchanged(source: Location, fingerprint_file: Location) -> None:
    fingerprint = f"{source.size()} bytes, changed at {source.modified_ms()}"
    if not fingerprint_file.exists():
        fingerprint_file.create_text(fingerprint)
    elif fingerprint_file.read_text() != fingerprint:
        raise InputError(
            f"{source.path} has changed since the stream began; "
            "deliver new rows as new files in a folder, or use a new output folder"
        )
