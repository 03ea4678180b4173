"""TSV I/O in the format used by external segmenters: no header, quoting or escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, size, split
from pyspark.sql.types import StructField, StructType

from aislemap.sources.tables import StoredTable


class TextFolder(StoredTable):
    """A folder of UTF-8 text files that is fully overwritten on each write."""

    def replace(self, lines: DataFrame) -> TextFolder:
        """Overwrite the contents with the ``line`` column, partitioned by any other columns."""
        partition_cols = [name for name in lines.columns if name != "line"]
        lines = lines.select("line", *partition_cols)
        write_dir = self._new_write()
        lines.write.partitionBy(*partition_cols).text(write_dir.path)
        self._commit(
            self._current(), schema=lines.schema.jsonValue(), folders=[write_dir.name]
        )
        return self

    def read(self) -> DataFrame:
        """Return one row per line, including its partition columns."""
        (folder,) = self.live_folders()
        return read_lines(
            self.spark, folder, StructType.fromJson(self._current().schema)
        )


def read_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read text files into ``line``, taking other columns from ``name=value`` partition folders."""
    lines = spark.read.schema("line string").text(str(folder))

    def resolve_column(field: StructField) -> Column:
        # An empty folder has no partitions to discover, so fill missing columns with nulls.
        column = col(field.name) if field.name in lines.columns else lit(None)
        return column.cast(field.dataType).alias(field.name)

    return lines.select(*map(resolve_column, schema))


def format_tsv(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Serialize ``fields`` into a tab-separated ``line`` column. Nulls become empty fields.

    Returns the lines, and the rows rejected because a field contains a tab or line break.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    has_delimiter = concat(*values).rlike("[\t\r\n]")
    lines = df.filter(~has_delimiter).withColumn("line", concat_ws("\t", *values))
    return lines.drop(*fields), df.filter(has_delimiter)


def parse_tsv(lines: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Parse the ``line`` column into untrimmed, non-null string ``fields``.

    Returns the parsed rows, and the lines rejected for having the wrong number of fields.
    """
    parts = split("line", "\t")
    is_valid = size(parts) == len(fields)
    valid_df = lines.filter(is_valid).withColumns(
        {name: parts[i] for i, name in enumerate(fields)}
    )
    return valid_df.drop("line"), lines.filter(~is_valid)
