"""Count corpus-wide occurrences of hashed text pieces without exploding to one row per piece.

Texts are partitioned into blocks of bounded size. Each block pre-aggregates its keys and sends the
packed counts to buckets partitioned by hash range. Each bucket sums the counts and returns the
totals to each block in request order. Even a key present in every text reaches its bucket only once
per block, and each key costs about five shuffle bytes when a block has more keys than there are
buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislemap.llm.arrays import ArrowColumn, pack_uint32, run_start_mask, unpack_uint32
from aislemap.llm.runtime import materialise_and_free_shuffles, ship_library
from aislemap.session import task_count

KEYS_PER_BLOCK = 600_000
BLOCKS_PER_BUCKET = 4
# With less than one block per task, split the input by up to this factor to keep all cores busy.
FINEST_CUT = 16


class HashedPieces(Protocol):
    """The pieces of a block's texts, with an unsigned 64-bit hash for each in ``keys``."""

    keys: np.ndarray


SomePieces = TypeVar("SomePieces", bound=HashedPieces)


def map_with_corpus_counts(
    df: DataFrame,
    n_keys: Column,
    split_fn: Callable[[ArrowColumn], SomePieces],
    map_fn: Callable[[pa.Table, SomePieces, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(block, pieces, counts)`` to each block and return the materialized result.

    ``split_fn`` splits the ``text`` column into pieces, and ``n_keys`` estimates their number per
    row. ``counts`` holds the corpus-wide frequency of each piece's key. Buckets compare only 32
    bits, so collisions can inflate a count, but it is never too low and is the same wherever the
    key occurs.
    """
    spark = df.sparkSession
    ship_library(spark)
    estimated_blocks = (df.agg(F.sum(n_keys + 1)).first()[0] or 1) / KEYS_PER_BLOCK
    n_tasks = min(task_count(spark), math.ceil(estimated_blocks * FINEST_CUT))
    n_blocks = n_tasks * math.ceil(estimated_blocks / n_tasks)
    n_buckets = n_tasks * math.ceil(estimated_blocks / BLOCKS_PER_BUCKET / n_tasks)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def request_counts(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(split_fn(block["text"]).keys, return_counts=True)
        return _build_count_requests(block["block"][0].as_py(), keys, counts, n_buckets)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        pieces = split_fn(block["text"])
        keys, inverse = np.unique(pieces.keys, return_inverse=True)
        counts, _ = unpack_uint32(responses.sort_by("bucket")["counts"])
        if len(counts) != len(keys):
            raise ValueError("the rows changed between two reads; store them first")
        return map_fn(block.drop_columns("block"), pieces, counts[inverse]).cast(
            arrow_schema
        )

    # Salt the hash with the input partition id so that identical rows are also distributed.
    row_hash = xxhash64(*df.columns, spark_partition_id())
    blocks = df.withColumn("block", pmod(row_hash, lit(n_blocks)).cast("int"))
    blocks = blocks.repartitionById(n_tasks, "block").groupBy("block")
    responses = (
        blocks.applyInArrow(
            request_counts, "block int, bucket int, tags binary, counts binary"
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_count_requests, "block int, bucket int, counts binary")
        .repartitionById(n_tasks, "block")
        .groupBy("block")
    )
    return materialise_and_free_shuffles(
        blocks.cogroup(responses).applyInArrow(map_block, schema)
    )


def _build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack sorted keys into a row per bucket. The high 32 bits select it; the low 32 are sent."""
    shift = np.uint64(32)
    buckets = ((keys >> shift) * np.uint64(n_buckets) >> shift).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block, np.int32),
            "bucket": buckets[starts],
            "tags": pack_uint32(keys, offsets),
            "counts": pack_uint32(counts, offsets),
        }
    )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    tags, offsets = unpack_uint32(requests["tags"])
    counts, _ = unpack_uint32(requests["counts"])
    _, inverse = np.unique(tags, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=np.iinfo(np.uint32).max)
    packed_totals = pack_uint32(totals[inverse], offsets)
    return requests.select(["block", "bucket"]).append_column("counts", packed_totals)
