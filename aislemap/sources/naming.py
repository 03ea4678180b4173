"""Register stored tables in the session catalog so SQL and other tools can query them.

Each is registered as an external table over its live folders, partitioned by day if the stored
table is. If streaming writes left multiple folders or row versions to reconcile, it is instead a
view over the external table ``<name>_files``. External tables do not own their data, so this
module never deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aislemap.sources.tables import DatedTable, KeyedTable, StoredTable

# Table property that records which write folder each partition points to.
_FOLDERS_PROPERTY = "aislemap.folders"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database in the catalog if it does not exist."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(path)}"
    )


def point_at(name: str, table: StoredTable) -> None:
    """Create or update the catalog entry ``name`` to expose the table's current rows."""
    file_schema = table.file_schema()
    public_schema = StructType(
        [field for field in file_schema if not field.name.startswith("_")]
    )
    partition_cols = ["pt"] if isinstance(table, DatedTable) else []
    folders = table.live_folders()
    needs_dedup = isinstance(table, KeyedTable) and table.has_rivals() and bool(folders)
    if not needs_dedup and len(
        {_format_partition_spec(folder, partition_cols) for folder in folders}
    ) == len(folders):
        _register_table(name, table, public_schema, partition_cols)
        return
    source = f"{name}_files"
    _register_table(
        source, table, file_schema.add("write", "string"), ["write", *partition_cols]
    )
    if needs_dedup:
        source = f"(SELECT *, {table.place_in_key} AS _place FROM {source})"
        source += " WHERE _place = 1 AND NOT _deleted"
    _drop_if_incompatible(table.spark, name, "VIEW", public_schema)
    columns = ", ".join(f"`{column}`" for column in public_schema.names)
    table.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {source}")


def _register_table(
    name: str, table: StoredTable, schema: StructType, partition_cols: Sequence[str]
) -> None:
    spark, folders = table.spark, table.live_folders()
    location = _quote_sql_string(
        folders[0] if folders and not partition_cols else f"{table.path}/data"
    )
    _drop_if_incompatible(spark, name, "EXTERNAL", schema)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION {location}")
    if partition_cols:
        _sync_partitions(
            spark,
            name,
            {
                _format_partition_spec(folder, partition_cols): folder
                for folder in folders
            },
        )
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    spark.catalog.refreshTable(name)


def _sync_partitions(
    spark: SparkSession, name: str, target_paths: dict[str, str]
) -> None:
    """Add, relocate or drop only the partitions that have changed."""
    existing_specs = {
        _format_partition_spec(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    registered_ids = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        .get(_FOLDERS_PROPERTY, "")
        .split()
    )
    folder_ids = {
        spec: folder.rpartition("write=")[2] for spec, folder in target_paths.items()
    }
    if new_specs := target_paths.keys() - existing_specs:
        add_clauses = " ".join(
            f"{spec} LOCATION {_quote_sql_string(target_paths[spec])}"
            for spec in new_specs
        )
        spark.sql(f"ALTER TABLE {name} ADD {add_clauses}")
    for spec in existing_specs & target_paths.keys():
        if folder_ids[spec] not in registered_ids:
            spark.sql(
                f"ALTER TABLE {name} {spec} SET LOCATION {_quote_sql_string(target_paths[spec])}"
            )
    if stale_specs := existing_specs - target_paths.keys():
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(stale_specs)}")
    property_value = _quote_sql_string(" ".join(folder_ids.values()))
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_FOLDERS_PROPERTY}' = {property_value})"
    )


def _drop_if_incompatible(
    spark: SparkSession, name: str, expected_type: str, schema: StructType
) -> None:
    """Drop the catalog entry if its table type or column names differ. Raise if it is managed."""
    if not spark.catalog.tableExists(name):
        return
    actual_type = spark.catalog.getTable(name).tableType
    if actual_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{name} is a table that owns its data")
    if actual_type != expected_type or set(spark.table(name).columns) != set(
        schema.names
    ):
        spark.sql(f"DROP {'VIEW' if actual_type == 'VIEW' else 'TABLE'} {name}")


def _format_partition_spec(
    folder: str, partition_cols: Sequence[str] | None = None
) -> str:
    """Build a ``PARTITION`` clause from one trailing path part per column (default: all parts)."""
    parts = folder.split("/")
    parts = (
        parts if partition_cols is None else parts[len(parts) - len(partition_cols) :]
    )
    return "PARTITION ({})".format(
        ", ".join("{} = '{}'".format(*p.split("=")) for p in parts)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
