"""Access to the tables in an output directory shared by multiple jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislemap.sources import naming
from aislemap.sources.files import Location
from aislemap.sources.scratch import create_scratch_folder
from aislemap.sources.tables import DatedTable, KeyedTable, StoredTable, Table
from aislemap.sources.tsv import TextFolder

logger = logging.getLogger(__name__)

SomeTable = TypeVar("SomeTable", bound=StoredTable)


class Warehouse:
    """Named tables stored under ``out_dir``, or under a new scratch directory by default.

    If ``database`` is set, every table opened here is queryable in SQL as ``<database>.<name>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = (
            Location(spark, str(out_dir)) if out_dir else create_scratch_folder(spark)
        )
        self.database = database
        self._named: set[str] = set()
        if database:
            naming.create_database(spark, database, self.path("_database"))

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return (self.root / name).path

    def table(self, name: str) -> Table:
        """Open a table that supports full overwrites and appends."""
        return self._with_name(name, Table(self.spark, self.path(name)))

    def dated(self, name: str) -> DatedTable:
        """Open a table partitioned by day."""
        return self._with_name(name, DatedTable(self.spark, self.path(name)))

    def dated_copy(self, name: str, df: DataFrame) -> DatedTable:
        """Open a table partitioned by day, initializing it from ``df`` if it does not exist."""
        table = self.dated(name)
        return table if table.exists() else table.replace_days(df)

    def keyed(
        self, name: str, key: Sequence[str], prefer: Sequence[str] = ()
    ) -> KeyedTable:
        """Open a table with one row per key."""
        return self._with_name(
            name, KeyedTable(self.spark, self.path(name), key, prefer)
        )

    def text(self, name: str) -> TextFolder:
        """Open a directory of text files."""
        return TextFolder(self.spark, self.path(name))

    def retired_folders(self) -> list[str]:
        """Return the directories that are no longer referenced by any table."""
        tables = [
            StoredTable(self.spark, self.path(name)) for name in self.root.children()
        ]
        return [
            folder
            for table in tables
            if table.exists()
            for folder in table.retired_folders()
        ]

    def record_retired_folders(self) -> None:
        """Log unreferenced directories from earlier runs and record them in ``retired_folders``."""
        folders = self.retired_folders()
        table = self.table("retired_folders")
        for folder in folders:
            logger.info("no longer used, but left on storage: %s", folder)
        if not table.exists() or {row.folder for row in table.read().collect()} != set(
            folders
        ):
            arrow_table = pa.table({"folder": pa.array(folders, pa.string())})
            table.replace(self.spark.createDataFrame(arrow_table))

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write a single row of metrics to the named table and log it."""
        logger.info(
            "%s: %s", name, self.table(name).replace(metrics).read().first().asDict()
        )

    def _with_name(self, name: str, table: SomeTable) -> SomeTable:
        if self.database:
            table.on_change = partial(naming.point_at, f"{self.database}.{name}", table)
            if name not in self._named and table.exists():
                table.on_change()
            self._named.add(name)
        return table
