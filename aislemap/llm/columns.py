"""Shared column expressions and helpers for joining operator results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, struct, xxhash64

DOCUMENT_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build an (id, text hash) key to identify and sort documents despite null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc``, along with ``text``."""
    return docs.select(
        document_key().alias("doc"), col("text").cast("string").alias("text")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would re-evaluate it for each element. Aggregating an empty array passes
    the initial value straight to the finish function, at the cost of one call.
    """
    empty_array = array().cast("array<int>")
    return aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_edits(
    docs: DataFrame,
    edits: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``edits`` to ``docs`` and set the columns ``build_columns`` derives from each edit.

    ``edits`` must have at most one row per ``doc`` key. Unmatched documents get a null edit.
    """
    edit_col = unique_column_name(docs, "edit")
    edit_structs = edits.select(struct("*").alias(edit_col))
    joined = docs.join(edit_structs, document_key() == col(edit_col)["doc"], "left")
    return joined.withColumns(build_columns(col(edit_col))).drop(edit_col)
