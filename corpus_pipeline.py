"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the previous stage's full output.
All stages but the last preserve the input schema and keep ``n_chars`` up to date.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from aislemap.llm.columns import unique_column_name
from aislemap.llm.jaccard import drop_near_duplicates
from aislemap.llm.jobs import read_table, sequence_layout
from aislemap.llm.language import identify_languages, train_language_filters
from aislemap.llm.line_dedup import remove_duplicate_lines
from aislemap.llm.runtime import materialise_and_free_shuffles
from aislemap.llm.substring_dedup import remove_duplicate_passages

# Minimum fraction of a text's n-grams that must occur in its predicted language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no language.

    Texts that are null or contain no letters are dropped. Existing labels are preserved, and null
    labels are filled with the prediction. If nothing is labelled, all texts with a letter are kept.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    def filter_and_label(df: DataFrame) -> DataFrame:
        identified_df = identify_languages(df, filters).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )
        return identified_df.withColumn("lang", coalesce("lang", "lang_pred"))

    return _apply_preserving_columns(docs, filter_and_label)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop any documents left blank as a result."""
    return _apply_preserving_columns(
        docs,
        lambda df: _filter_remaining_docs(
            remove_duplicate_lines(df), "n_lines_removed"
        ),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop any documents left blank as a result."""
    return _apply_preserving_columns(
        docs,
        lambda df: _filter_remaining_docs(
            remove_duplicate_passages(df), "n_bytes_removed"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the position of each chunk."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with extra columns nested in a struct so it cannot overwrite them."""
    core_cols = [
        name for name in docs.columns if name in ("doc_id", "text", "lang", "n_chars")
    ]
    extra_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name not in core_cols
    ]
    struct_col = unique_column_name(docs, "further")
    transformed_df = transform(
        docs.select(*core_cols, struct(*extra_cols).alias(struct_col))
    )
    return transformed_df.select(
        *[
            name if name in core_cols else col(struct_col)[name].alias(name)
            for name in docs.columns
        ]
    )


def _filter_remaining_docs(deduped_df: DataFrame, removed_count_col: str) -> DataFrame:
    remaining_df = deduped_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return remaining_df.withColumn("n_chars", length("text").cast("bigint"))
