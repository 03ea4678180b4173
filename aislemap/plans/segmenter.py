"""Text file export and import for an external word segmenter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from aislemap.operators.terms import CORPUS_FIELDS, DICTIONARY_FIELDS
from aislemap.parallel import for_each
from aislemap.plans.business_day import DEFAULT_DAY, BusinessDay
from aislemap.plans.dictionaries import CORPORA, corpus_texts
from aislemap.sources.inputs import (
    SCHEMAS,
    list_available_days,
    read_table,
    scan_snapshot,
)
from aislemap.sources.scratch import materialize
from aislemap.sources.tsv import format_tsv, parse_tsv, read_lines
from aislemap.sources.warehouse import Warehouse


def text_corpora(
    spark: SparkSession, data_dir: str, day: int = DEFAULT_DAY
) -> DataFrame:
    """Return the day's distinct queries, category names, titles and brand names."""
    business_day = BusinessDay(spark, data_dir, day)
    return _union_corpora(
        {name: scan_snapshot(corpus_texts(business_day, name), day) for name in CORPORA}
    )


def corpus_export(
    spark: SparkSession,
    data_dir: str,
    day: int = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each of the day's corpora as a folder of TSV files.

    Texts containing a tab or line break cannot be exported and are written to a separate table.
    """
    warehouse = Warehouse(spark, out_dir)
    lines, rejected_df = format_tsv(
        materialize(text_corpora(spark, data_dir, day)), CORPUS_FIELDS
    )
    warehouse.table("unexportable_texts").replace(rejected_df)

    def export_corpus(name: str) -> DataFrame:
        corpus_lines = lines.filter(f"corpus = '{name}'").select("line")
        return warehouse.text(f"{name}_export").replace(corpus_lines).read()

    return _union_corpora(for_each(spark, CORPORA, export_corpus))


def segmenter_output_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load well-formed lines of segmenter output into date-partitioned dictionary tables.

    Files are read from ``<delivery_dir>/corpus=<name>/pt=<day>/``. If ``delivery_dir`` is omitted,
    the ``segmenter_lines`` table is first exported in that layout.
    """
    warehouse = Warehouse(spark, out_dir)
    if delivery_dir is None:
        lines = read_table(spark, data_dir, "segmenter_lines")
        (delivery_dir,) = (
            warehouse.text("segmenter_delivery").replace(lines).live_folders()
        )
    schema = StructType.fromDDL(SCHEMAS["segmenter_lines"])
    return load_delivery(warehouse, read_lines(spark, delivery_dir, schema))


def load_delivery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load ``line, corpus, pt`` into each corpus's partitioned table and return the loaded rows.

    Each delivered day overwrites its partition, even if all of its lines are malformed. Rejected
    lines, along with valid and rejected line counts, are stored for inspection.
    """
    valid_df, rejected_df = parse_tsv(lines, DICTIONARY_FIELDS)
    warehouse.table("rejected_lines").replace(rejected_df)
    counts_table = warehouse.table("delivery_counts").replace(
        valid_df.selectExpr("corpus", "pt", "true AS kept")
        .unionByName(rejected_df.selectExpr("corpus", "pt", "false AS kept"))
        .groupBy("corpus", "pt")
        .agg(expr("count_if(kept) AS n_kept"), expr("count_if(NOT kept) AS n_rejected"))
    )
    delivered_partitions = counts_table.read().collect()
    unknown_corpora = {row.corpus for row in delivered_partitions} - set(CORPORA)
    if unknown_corpora:
        raise ValueError(f"the delivery holds unknown corpora: {unknown_corpora}")

    def load_corpus(name: str) -> DataFrame:
        days = [row.pt for row in delivered_partitions if row.corpus == name]
        corpus_df = valid_df.filter(f"corpus = '{name}'").select(
            *DICTIONARY_FIELDS, "pt"
        )
        return (
            warehouse.dated(f"{name}_segments").replace_days(corpus_df, days).read(days)
        )

    return _union_corpora(for_each(warehouse.spark, CORPORA, load_corpus)).select(
        "corpus", "pt", *DICTIONARY_FIELDS
    )


def dictionary_day_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite only the delivered partitions of the query dictionary and return the full table."""
    existing_df = read_table(spark, data_dir, "query_segments")
    table = Warehouse(spark, out_dir).dated_copy("query_segments", existing_df)
    lines = read_table(spark, data_dir, "segmenter_lines").filter("corpus = 'query'")
    valid_df, _ = parse_tsv(lines, DICTIONARY_FIELDS)
    return table.replace_days(
        valid_df.select(*existing_df.columns), list_available_days(lines)
    ).read()


def _union_corpora(dfs_by_corpus: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [
        df.selectExpr(f"'{name}' AS corpus", "*") for name, df in dfs_by_corpus.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
