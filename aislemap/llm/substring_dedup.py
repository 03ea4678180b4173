"""Substring deduplication using content-defined chunking.

A rolling gear hash (Xia et al., 2016) is computed over each text, and chunk boundaries are placed
at its sliding-window minima. Boundaries therefore depend only on nearby bytes: a passage is chunked
the same way wherever it occurs, and an insertion shifts only adjacent boundaries. Chunks are then
deduplicated by digest.

Chunks are kept short so that little is missed at the edges of a duplicate passage. Such short
strings repeat by chance in a large corpus, so each chunk is hashed together with the following
chunks, up to a length that makes chance matches unlikely. These spans are called ``stretches``.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    first,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from aislemap.llm.arrays import (
    ArrowColumn,
    byte_strings,
    lengths_to_offsets,
    splitmix64,
    to_lists,
)
from aislemap.llm.columns import (
    DOCUMENT_KEY,
    apply_edits,
    select_keyed_texts,
    bind_once,
)
from aislemap.llm.counting import map_with_corpus_counts
from aislemap.llm.runtime import materialise_and_free_shuffles

# One pseudorandom value per byte. The hash is 16 bits wide, so it covers only the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Chunk boundary kinds, from most to least preferred. The hash breaks ties within a kind.
LINE_START, WORD_START, IN_WORD, IN_CHARACTER = range(4)
BOUNDARY_KIND_AFTER_BYTE = np.full(256, IN_WORD, np.int64)
BOUNDARY_KIND_AFTER_BYTE[list(b" \t")] = WORD_START
BOUNDARY_KIND_AFTER_BYTE[ord("\n")] = LINE_START

SPANS_TYPE = "array<struct<start: int, end: int>>"
HASHED_SPANS_TYPE = "array<struct<start: int, end: int, high: bigint, low: bigint>>"


class HashedSpans(NamedTuple):
    """Each span's digest (high and low 64 bits) and byte range, plus each text's first span index."""

    keys: np.ndarray
    low: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def remove_duplicate_passages(
    docs: DataFrame, min_bytes: int = 100, max_chunk: int = 48
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``n_bytes_removed``.

    Every removed byte belongs to a run of whole chunks, at least ``min_bytes`` long, that also
    starts at an earlier position. Any duplicate of at least ``min_bytes + 3 * max_chunk + 16``
    bytes is detected and removed, except for a chunk or two at its edges; whole lines are removed
    exactly. Occurrences are ordered by ``doc_id`` (nulls first), text hash and offset, so repeats
    within a document are removed too. Spans are UTF-8 byte offsets into the original text and
    never split a character.

    All rows are preserved. Null text and text shorter than ``min_bytes`` are unchanged, while
    longer exact duplicates become empty. Rows with the same id and text are treated as one document
    and get the same result.
    """
    if min_bytes < 1 or max_chunk < 4:
        raise ValueError("min_bytes must be at least 1, and max_chunk at least 4")
    duplicate_spans = map_with_corpus_counts(
        select_keyed_texts(docs),
        octet_length("text") / min(max_chunk / 2, 8),
        partial(_hash_spans, min_bytes, max_chunk),
        _find_duplicate_spans,
        f"doc {DOCUMENT_KEY}, stretches {HASHED_SPANS_TYPE}",
    )
    first_occurrences = (
        duplicate_spans.select(
            "doc.*", posexplode("stretches").alias("place", "stretch")
        )
        .groupBy("stretch.high", "stretch.low")
        .agg(F.min(struct("doc_id", "text_hash", "place")).alias("first"))
        .groupBy(struct("first.doc_id", "first.text_hash").alias("doc"))
        .agg(collect_list("first.place").alias("originals"))
    )
    span_indices = sequence(lit(0), size("starts") - 1)
    spans_to_remove = transform(
        array_except(span_indices, coalesce("originals", array())),
        lambda i: struct(get("starts", i).alias("start"), get("ends", i).alias("end")),
    )
    edits = (
        duplicate_spans.groupBy("doc")
        .agg(
            first("stretches.start").alias("starts"),
            first("stretches.end").alias("ends"),
        )
        .join(first_occurrences, "doc", "left")
        .select("doc", bind_once(spans_to_remove, _merge_spans).alias("spans"))
    )
    return apply_edits(
        docs,
        materialise_and_free_shuffles(edits),
        lambda edit: _span_removal_columns(edit["spans"]),
    )


def chunk_bounds(text: bytes, max_chunk: int) -> np.ndarray:
    """Return the start offsets of chunks of at most ``max_chunk`` bytes, then the text length."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= max_chunk:
        return np.array([0, len(data)])
    # Vectorised rolling ``hash = 2 * hash + GEAR_TABLE[byte]``; each pass doubles the window.
    hashes = GEAR_TABLE.take(data[:-1])
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    ranks = BOUNDARY_KIND_AFTER_BYTE.take(data[:-1])
    ranks[data[1:] & 0xC0 == 0x80] = IN_CHARACTER
    ranks = (ranks << 16 | hashes) << 32 | np.arange(1, len(data))
    window = 1
    while window < max_chunk:
        step = min(window, max_chunk - window)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        window = window + step
    cut_points = ranks[1:][ranks[1:] != ranks[:-1]]
    return np.concatenate([[0], ranks[:1], cut_points, [len(data)]]) & 0xFFFFFFFF


def _hash_spans(min_bytes: int, max_chunk: int, texts: ArrowColumn) -> HashedSpans:
    all_starts = []
    all_ends = []
    digests = bytearray()
    for text in byte_strings(texts):
        starts, ends = _find_chunk_runs(text, chunk_bounds(text, max_chunk), min_bytes)
        for start, end in zip(starts.tolist(), ends.tolist()):
            digests += xxh3_128_digest(text[start:end])
        all_starts.append(starts)
        all_ends.append(ends)
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    offsets = lengths_to_offsets([len(starts) for starts in all_starts])
    return HashedSpans(
        high, low, np.concatenate(all_starts), np.concatenate(all_ends), offsets
    )


def _find_chunk_runs(
    text: bytes, bounds: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the shortest chunk run of at least ``min_bytes`` from each chunk and to each line end."""
    starts = bounds[bounds <= len(text) - min_bytes]
    end_indices = bounds.searchsorted(starts + min_bytes)
    is_line_end = np.frombuffer(b" " + text[:-1] + b"\n", np.uint8)[bounds] == ord("\n")
    is_line_end[end_indices] = False
    ends = bounds[is_line_end & (bounds >= min_bytes)]
    starts = np.concatenate(
        [starts, bounds[bounds.searchsorted(ends - min_bytes, "right") - 1]]
    )
    # No run is strictly nested in another, so starts and ends can be sorted independently.
    return np.sort(starts), np.sort(np.concatenate([bounds[end_indices], ends]))


def _find_duplicate_spans(
    block: pa.Table, stretches: HashedSpans, counts: np.ndarray
) -> pa.Table:
    duplicate_indices = np.flatnonzero(counts > 1)
    fields = {
        "start": stretches.starts[duplicate_indices].astype(np.int32),
        "end": stretches.ends[duplicate_indices].astype(np.int32),
        "high": stretches.keys[duplicate_indices].view(np.int64),
        "low": stretches.low[duplicate_indices].view(np.int64),
    }
    offsets = duplicate_indices.searchsorted(stretches.offsets)
    spans_per_doc = to_lists(
        pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
    )
    return pa.table({"doc": block["doc"], "stretches": spans_per_doc}).filter(
        np.diff(offsets) > 0
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must already be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    ).cast(SPANS_TYPE)


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    spans = coalesce(spans, array().cast(SPANS_TYPE))

    def remove_spans(text_bytes: Column) -> Column:
        segments = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    deduplicated_text = bind_once(col("text").cast("binary"), remove_spans)
    zero = lit(0).cast("bigint")
    return {
        "text": when(size(spans) > 0, deduplicated_text).otherwise(col("text")),
        "removed_spans": spans,
        "n_bytes_removed": aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
    }
