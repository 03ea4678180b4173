"""Helpers for running this package on executors and materialising intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import aislemap
from aislemap.llm.arrays import slice_by_weight
from aislemap.sources.files import Location
from aislemap.sources.scratch import checkpoint_dir, materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors as a zip so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(aislemap.__file__).parent
    # If the package is not a directory, it was already submitted to Spark as an archive.
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    staging_dir = Location(spark, checkpoint_dir(spark)).new_folder("aislemap-code-")
    archive_path = staging_dir / f"{staging_dir.name}.zip"
    archive_path.create_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())
    _shipped_application_ids.add(sc.applicationId)


class WorkerLocal:
    """A lazily initialised value cached per worker process.

    The cache is backed by a broadcast variable, which a worker evicts when a task does not use it.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast(_LazyValue(factory))

    @property
    def value(self):
        """The current process's instance, created on first access."""
        return self._shared.value.built


@dataclass
class _LazyValue:
    build: Callable[[], object]

    @cached_property
    def built(self) -> object:
        return self.build()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``n_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_weight(sizes, n_bytes))
    # Worker processes are reused, and Arrow would otherwise retain its largest buffers.
    pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    convert: Callable[[pa.RecordBatch], dict],
    schema: str,
    n_bytes: int,
) -> DataFrame:
    """Map each batch of about ``n_bytes`` of ``text`` to output columns using ``convert``."""
    ship_library(rows.sparkSession)

    def convert_partition(batches):
        return (
            pa.record_batch(convert(batch))
            for batch in split_text_batches(batches, n_bytes)
        )

    return rows.mapInArrow(convert_partition, schema)


def materialise_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory and delete the upstream shuffle files.

    Spark otherwise retains shuffle files until the plan is garbage-collected, so disk usage
    accumulates across a job's steps. Once materialised, the rows also survive executor loss.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
