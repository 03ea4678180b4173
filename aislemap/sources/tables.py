"""Versioned Parquet tables with atomic commits, without a table-format plugin.

Each write goes to a new folder and then commits a small version file listing the table's live
folders. Readers use the latest version file, so a job that fails midway leaves the table
unchanged, and data files are never rewritten in place. Concurrent writers are not supported.

    <table>/versions/0000000007.json
    <table>/data/write=w<id>/[pt=<day>/]part-*.parquet

An unreferenced folder is deleted only if this run wrote it. ``retired_folders`` lists the rest
for external cleanup.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.types import StructType

from aislemap.functions.days import add_days
from aislemap.session import task_count
from aislemap.sources.files import Location

# Number of folders of similar age that triggers compaction during an append or upsert.
COMPACT_AT = 16


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    done_days: list[int] = field(default_factory=list)
    last_batch: int = -1
    # Whether the folders may contain duplicate keys or tombstones.
    has_rivals: bool = True

    def holds_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch

    def split_for_compaction(self) -> tuple[list[str], list[str]]:
        """Return the folders that the next write retains and the newer ones that it compacts.

        Compaction is tiered, triggered when the next version is a multiple of a power of
        ``COMPACT_AT``, so each row is rewritten only O(log n) times over n writes.
        """
        number, num_to_compact = self.number + 1, 0
        while number % COMPACT_AT == 0:
            number = number // COMPACT_AT
            num_to_compact = num_to_compact + COMPACT_AT - 1
        split_index = max(len(self.folders) - num_to_compact, 0)
        return self.folders[:split_index], self.folders[split_index:]


class StoredTable:
    """Base class that manages a stored table's versions and data folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._data = Location(spark, self.path) / "data"
        self._versions = Location(spark, self.path) / "versions"
        self._superseded: set[str] = set()
        # Called after each commit, while the previous version's folders still exist.
        self.on_change: Callable[[], None] = lambda: None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current().number > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        version = self._current()
        if version.number == 0:
            self._commit(version, schema=schema.jsonValue())

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self._current().last_batch

    def file_schema(self) -> StructType:
        """Return the schema of the table's data files."""
        return StructType.fromJson(self._current().schema)

    def live_folders(self) -> list[str]:
        """Return the folder paths referenced by the current version."""
        return [(self._data / folder).path for folder in self._current().folders]

    def retired_folders(self) -> list[str]:
        """List superseded, expired and orphaned folders, safe to delete while no job is writing."""
        live = set(self._current().folders)
        live_write_dirs = {folder.partition("/")[0] for folder in live}
        retired = []
        for write_dir in self._data.children():
            if write_dir not in live_write_dirs:
                retired.append(write_dir)
            elif write_dir not in live:
                retired += [
                    folder
                    for folder in self._day_folders(write_dir)
                    if folder not in live
                ]
        return [(self._data / folder).path for folder in retired]

    def _current(self) -> _Version:
        latest_file = self._versions.last_child("*.json")
        return (
            _Version(**json.loads(latest_file.read_text()))
            if latest_file
            else _Version()
        )

    def _commit(
        self, previous: _Version, batch_id: int | None = None, **changes
    ) -> None:
        if batch_id is not None:
            changes["last_batch"] = batch_id
        version = replace(previous, number=previous.number + 1, **changes)
        (self._versions / f"{version.number:010d}.json").create_text(
            json.dumps(asdict(version))
        )
        self.on_change()
        # Running queries may still read the previous version, so retain it for one more commit.
        self._discard_superseded()
        self._superseded = set(previous.folders) - set(version.folders)

    def _discard_superseded(self) -> None:
        while self._superseded:
            (self._data / self._superseded.pop()).discard_if_own()

    def _new_write(self) -> Location:
        return self._data.new_folder("write=w")

    def _day_folders(self, write_dir: str) -> list[str]:
        names = (self._data / write_dir).children()
        return [f"{write_dir}/{name}" for name in names if name.startswith("pt=")]

    def _load(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_cols).filter("false")
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*[(self._data / name).path for name in folders]).select(
            schema.names
        )


class Table(StoredTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self._current()
        return self._load(version, version.folders)

    def replace(self, df: DataFrame, max_rows_per_file: int | None = None) -> Table:
        """Overwrite the table with ``df``."""
        version = self._current()
        write_dir = self._new_write()
        options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        df.write.options(**options).parquet(write_dir.path)
        self._commit(version, schema=df.schema.jsonValue(), folders=[write_dir.name])
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Append ``df``, unless micro-batch ``batch_id`` is already committed."""
        version = self._current()
        write_dir = self._new_write()
        if version.holds_batch(batch_id):
            return self
        retained, to_compact = version.split_for_compaction()
        if to_compact:
            df = self._load(version, to_compact).unionByName(df)
        df.write.parquet(write_dir.path)
        self._commit(
            version,
            batch_id,
            schema=df.schema.jsonValue(),
            folders=[*retained, write_dir.name],
        )
        return self


class KeyedTable(StoredTable):
    """A table with one row per key. ``upsert`` is merge-on-read; ``merge`` rewrites the table.

    Deduplication keeps the first row per key in the SQL ordering ``prefer``, breaking ties by the
    latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        prefer: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        order = ", ".join([*prefer, "_version DESC", "_deleted"])
        self.place_in_key = (
            f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
        )

    def has_rivals(self) -> bool:
        """Return whether reads must deduplicate by key and filter out tombstones."""
        return self._current().has_rivals

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self._current()
        df = self._load(version, version.folders)
        if version.has_rivals:
            df = self._winners(df).filter("NOT _deleted")
        return df.drop("_version", "_deleted")

    def merge(self, df: DataFrame) -> KeyedTable:
        """Upsert ``df`` by rewriting the whole table, so reads need no deduplication.

        Best for updates that affect most keys, such as daily predictions.
        """
        version = self._current()
        write_dir = self._new_write()
        changes = df.selectExpr(
            "*", "false AS _deleted", f"{version.number + 1} AS _version"
        )
        if version.folders:
            changes = self._load(version, version.folders).unionByName(changes)
        self._winners(changes).filter("NOT _deleted").write.parquet(write_dir.path)
        schema = changes.schema.jsonValue()
        self._commit(version, schema=schema, folders=[write_dir.name], has_rivals=False)
        return self

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete: DataFrame | None = None,
    ) -> KeyedTable:
        """Delete the rows in ``delete`` and then upsert ``df``, in one atomic commit.

        This is a no-op if micro-batch ``batch_id`` is already committed.
        """
        version = self._current()
        if version.holds_batch(batch_id):
            return self
        changes = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.withColumn("_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version.number + 1))
        retained, to_compact = version.split_for_compaction()
        if to_compact:
            merged = self._winners(self._load(version, to_compact).unionByName(changes))
            # Tombstones must be kept while an older folder may still contain their keys.
            changes = (merged if retained else merged.filter("NOT _deleted")).orderBy(
                *self.key
            )
        write_dir = self._new_write()
        changes.write.parquet(write_dir.path)
        schema = changes.schema.jsonValue()
        folders = [*retained, write_dir.name]
        self._commit(version, batch_id, schema=schema, folders=folders, has_rivals=True)
        return self

    def _winners(self, changes: DataFrame) -> DataFrame:
        ranked_df = changes.withColumn("_place", expr(self.place_in_key))
        return ranked_df.filter("_place = 1").drop("_place")


class DatedTable(StoredTable):
    """A table partitioned by ``pt`` that tracks completed days, including empty ones."""

    def done_days(self) -> list[int]:
        """Return the days marked complete, oldest first."""
        return self._current().done_days

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing any other partitions."""
        version = self._current()
        folders = [
            name
            for name in version.folders
            if days is None or _parse_partition_day(name) in days
        ]
        return self._load(version, folders)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[int] | None = None,
        order_by: Sequence[Column | str] = (),
        clustered: bool = False,
    ) -> DatedTable:
        """Overwrite only the partitions for ``days`` with ``df`` and mark them complete.

        ``days`` defaults to the days present in ``df``; a listed day with no rows becomes empty.
        ``order_by`` sorts each partition within and across its files. Set ``clustered`` if ``df``
        is already clustered by day, to avoid an extra shuffle.
        """
        version = self._current()
        if order_by:
            df = _repartition_by_day(df, order_by)
        elif not clustered and (days is None or len(days) > 1):
            # Rebalancing avoids range partitioning's sampling, which would compute the input twice.
            df = df.hint("rebalance", "pt")
        new_folders = self._write(df)
        written_days = {_parse_partition_day(folder) for folder in new_folders}
        target_days = written_days if days is None else set(days)
        if not written_days <= target_days:
            raise ValueError(
                f"rows for days that were not asked for: {sorted(written_days - target_days)}"
            )
        self._commit(
            version,
            schema=df.schema.jsonValue(),
            folders=[
                name
                for name in version.folders
                if _parse_partition_day(name) not in target_days
            ]
            + new_folders,
            done_days=sorted(target_days.union(version.done_days)),
        )
        return self

    def backfill(
        self,
        days: Collection[int],
        build: Callable[[list[int]], DataFrame],
        clustered: bool = False,
    ) -> list[int]:
        """Backfill any of ``days`` not yet marked complete in one Spark job, and return them."""
        missing_days = sorted(set(days) - set(self.done_days()))
        if missing_days:
            self.replace_days(build(missing_days), missing_days, clustered=clustered)
        elif not self.exists():
            self.create(build(missing_days).schema)
        return missing_days

    def append(self, df: DataFrame, batch_id: int | None = None) -> DatedTable:
        """Append ``df`` to its partitions, unless micro-batch ``batch_id`` is already committed."""
        version = self._current()
        if version.holds_batch(batch_id):
            return self
        folders_per_day = Counter(map(_parse_partition_day, version.folders))
        to_compact = [
            name
            for name in version.folders
            if folders_per_day[_parse_partition_day(name)] >= COMPACT_AT
        ]
        if to_compact:
            df = self._load(version, to_compact).unionByName(df)
        retained = [name for name in version.folders if name not in to_compact]
        new_folders = self._write(_repartition_by_day(df))
        self._commit(
            version,
            batch_id,
            schema=df.schema.jsonValue(),
            folders=retained + new_folders,
        )
        return self

    def expire(self, day: int, keep_days: int) -> list[int]:
        """Drop partitions at least ``keep_days`` days before ``day``; return the expired days."""
        version = self._current()
        cutoff_day = add_days(day, 1 - keep_days)
        stored_days = {*version.done_days, *map(_parse_partition_day, version.folders)}
        expired_days = sorted(pt for pt in stored_days if pt < cutoff_day)
        if expired_days:
            self._commit(
                version,
                folders=[
                    name
                    for name in version.folders
                    if _parse_partition_day(name) >= cutoff_day
                ],
                done_days=[pt for pt in version.done_days if pt >= cutoff_day],
            )
            self._discard_superseded()
        return expired_days

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = self._new_write()
        df.write.partitionBy("pt").parquet(write_dir.path)
        return self._day_folders(write_dir.name)


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("pt=")[2])


def _repartition_by_day(
    df: DataFrame, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Range-partition evenly by day, so small days get one file and peak days span many tasks."""
    salt = xxhash64(*[name for name, dtype in df.dtypes if "map<" not in dtype])
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), "pt", *order_by, salt
    )
    return partitioned_df.sortWithinPartitions("pt", *order_by)
