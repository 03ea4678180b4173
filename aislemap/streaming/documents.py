"""Streaming upserts of prediction documents into the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislemap.operators.documents import broken_documents, parse_documents
from aislemap.plans.publishing import serving_table
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming.runner import TableStream, cached


def serving_upsert(feed: DataFrame, out: Warehouse) -> TableStream:
    """Upsert the latest valid document for each key, even if days arrive out of order.

    Invalid documents are written to a quarantine table and never overwrite a valid one.
    """
    table = serving_table(out)
    quarantine = out.table("quarantined_documents")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(broken_documents(batch_df), batch_id)
            table.upsert(batch_df.filter("is_valid").drop("is_valid"), batch_id)

    return TableStream(parse_documents(feed).drop("document"), apply_batch, table)
