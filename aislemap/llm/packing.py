"""Pack documents into training sequences, splitting only oversized ones (Ding et al., 2024).

The whole corpus is treated as a single bin-packing problem. Only the piece length histogram is
collected to the driver, which is at most ``capacity`` rows. The resulting packing plan is
broadcast, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislemap.llm.arrays import lengths_to_offsets, pack_uint32, rows_of
from aislemap.llm.bin_plan import Placement, plan_bins
from aislemap.llm.columns import select_id_and_text
from aislemap.llm.runtime import map_texts, materialise_and_free_shuffles
from aislemap.llm.tokenizing import BYTES_PER_BATCH, DocumentEncoder
from aislemap.operators.groups import with_global_rank


def encode_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split oversized ones, returning ``doc_id, piece, start, length, ids``.

    Every piece of a document except the first has exactly ``capacity`` tokens. ``piece`` is
    zero-based, ``start`` is the token offset within the document, and ``ids`` holds little-endian
    32-bit integers. Each input row is a separate document regardless of its id. Null or empty text
    encodes to just the end-of-document token.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def encode_and_split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder(batch["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        rows = rows_of(piece_offsets)
        piece_indices = np.arange(piece_offsets[-1])
        bounds = np.append(
            0,
            offsets[rows + 1]
            - capacity * (piece_offsets[rows + 1] - piece_indices - 1),
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": (piece_indices - piece_offsets[rows]).astype(np.int32),
            "start": bounds[:-1] - offsets[rows],
            "length": np.diff(bounds),
            "ids": pack_uint32(ids, bounds),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_id_and_text(docs), encode_and_split_batch, schema, BYTES_PER_BATCH
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and have no gaps. Rows of equal length are assigned slots in row
    hash order, and each duplicate row gets its own slot. Both columns are null for rows whose
    length is null or outside ``[1, capacity]``.
    """
    row = col("row")
    hashable_cols = [row[name] for name, dtype in pieces.dtypes if "map<" not in dtype]
    materialised = materialise_and_free_shuffles(
        pieces.select(struct("*").alias("row")).select(
            row,
            when(row["length"].between(1, capacity), row["length"]).alias("length"),
            xxhash64(*hashable_cols).alias("lot"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    valid_pieces = materialised.drop("row").filter("length IS NOT NULL")
    length_counts = dict(valid_pieces.groupBy("length").count().collect())
    plan = pieces.sparkSession.createDataFrame(
        _with_first_rank(plan_bins(length_counts, capacity))
    )
    assignments = (
        with_global_rank(valid_pieces, ["length", "lot", "serial"])
        .join(broadcast(plan), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < per_bin * n_bins")
        .selectExpr(
            "serial",
            "first_bin + nth DIV per_bin AS sequence_id",
            "offset + nth % per_bin * length AS offset",
        )
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return materialised.join(assignments, "serial", "left").select(
        *[row[name].alias(name) for name in passthrough_cols], "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, lengths`` rows.

    ``doc_ids`` and ``lengths`` have one element per piece.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    # Casting between binary and string preserves the bytes.
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _with_first_rank(plan: list[Placement]) -> pa.Table:
    """Return the plan with ``first_rank``: each placement's starting global rank by piece length."""
    plan = sorted(plan)
    ranks = accumulate(
        (placement.per_bin * placement.n_bins for placement in plan), initial=1
    )
    column_names = [*Placement._fields, "first_rank"]
    values = np.array(
        [(*placement, rank) for placement, rank in zip(plan, ranks)], np.int64
    )
    return pa.table(list(values.reshape(-1, len(column_names)).T), column_names)
