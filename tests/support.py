"""Test data builders and row comparison helpers. All rows here are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislemap import specs
from aislemap.functions.days import end_of_day_ms
from aislemap.sources.inputs import SCHEMAS, table_path

DAY = 20240722
MIDNIGHT = end_of_day_ms(DAY)
MINUTE = 60_000
HALF_HOUR = 30 * MINUTE

# (id, name, parent id) rows, including one node past the depth limit, one orphan and one invalid id.
CATEGORY_TREE = [
    (1, "Baby", 0),
    (2, "Toys", None),
    (3, "Books", 0),
    (10, "Feeding", 1),
    (11, "Diapers", 1),
    (20, "Blocks", 2),
    (100, "Formula", 10),
    (101, "Bottles", 10),
    (1000, "Stage1", 100),
    (50, "Orphan", 99),
    (0, "Bad", 0),
]


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, base: Path | None = None, **tables: list) -> str:
    """Write every input table as Parquet, appending the given rows to those from ``base``, if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(table_path(base, name)).cast(table.schema), table]
            )
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def make_event(
    event_type: str, kv: dict | None, ts: int | None, user: str | None, **columns
) -> dict:
    defaults = {
        "os": "ios",
        "version": "4.0",
        "imei": "",
        "imsi": "",
        "device_id": "",
        "pt": DAY,
    }
    return {
        **defaults,
        "event_type": event_type,
        "kv": kv,
        "ts": ts,
        "userid": user,
        **columns,
    }


def click(keyword="milk", item="1", ts=MIDNIGHT, user="u1", kv=None, **columns) -> dict:
    attributes = {
        "page": "搜索结果页",
        "keyword": keyword,
        "item_id": item,
        **(kv or {}),
    }
    return make_event("event_click", attributes, ts, user, **columns)


def view(keyword="milk", ids="1,2", ts=MIDNIGHT, user="u1", kv=None, **columns) -> dict:
    attributes = {"page": "搜索结果页", "keyword": keyword, "ids": ids, **(kv or {})}
    return make_event("list_show", attributes, ts, user, **columns)


def make_categories(
    nodes: Iterable[tuple] = CATEGORY_TREE, pt: int = DAY
) -> list[tuple]:
    return [
        (category_id, name, 0, parent_id, 0, 1, pt)
        for category_id, name, parent_id in nodes
    ]


def item(item_id, category_id, product=7, brand=1, status=1, pt=DAY) -> tuple:
    return (item_id, product, category_id, brand, status, pt)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return conn


def spec_rows(conn, name: str, columns: str = "*") -> list[tuple]:
    """Run the named SQL spec and return its rows."""
    return conn.sql(f"SELECT {columns} FROM ({specs.build_statement(name)})").fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order and tolerating floating-point summation error."""
    actual_rows = (
        rows_of(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(folder).rglob("*.parquet"))
    }


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _row_sort_key(row: tuple) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot misalign two results."""
    non_float_keys = [
        (1, i, v)
        for i, v in enumerate(row)
        if v is not None and not isinstance(v, float)
    ]
    return non_float_keys + [
        (0, i, v) for i, v in enumerate(row) if isinstance(v, float)
    ]
