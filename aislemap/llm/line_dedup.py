"""Exact and fuzzy line-level deduplication.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each
(Bocek, Hunt and Stiller, 2007). Lines are therefore joined on the hashes of their deletion variants,
and each candidate pair's edit distance is verified. Two steps shrink the join input without
affecting the result: exact deduplication, and a pigeonhole filter that skips lines sharing none of
their ``k + 1`` segments with another line, since ``k`` edits must leave one segment intact.
"""

from __future__ import annotations

import math
import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    udf,
    when,
)

from aislemap.llm.arrays import (
    ArrowColumn,
    code_points,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from aislemap.llm.columns import (
    DOCUMENT_KEY,
    apply_edits,
    select_keyed_texts,
    bind_once,
)
from aislemap.llm.counting import map_with_corpus_counts
from aislemap.llm.runtime import materialise_and_free_shuffles
from aislemap.operators.groups import join_groups

LINE_SCHEMA = f"doc {DOCUMENT_KEY}, line_no int, text string"
TRIM_CHARACTERS = " \t\r\f\v"
# Base of the polynomial hash. It is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


class Segments(NamedTuple):
    """The hash and row index of each segment."""

    keys: np.ndarray
    rows: np.ndarray


class Variants(NamedTuple):
    """The hash and row index of each deletion variant, plus a hash of its deleted positions."""

    keys: np.ndarray
    rows: np.ndarray
    gaps: np.ndarray


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Remove lines from ``text`` that duplicate an earlier line, and add ``n_lines_removed``.

    Lines are split on line feeds and trimmed before comparison. Two lines are duplicates if they
    are equal, or if both have at least ``min_length`` characters and their Levenshtein distance is
    at most ``max_edits``. This applies even if the earlier line is itself removed. Lines are
    ordered by ``doc_id`` (nulls first), then by document text hash, then by line number. A line of
    n characters that passes the segment filter generates about ``n ** max_edits`` variants, so
    ``max_edits > 1`` is only practical for short lines.

    All input rows are returned. Blank lines and null texts are preserved, and a text with all its
    lines removed becomes empty. Rows with the same id and text are treated as one document and
    get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = (
        select_keyed_texts(docs)
        .select("doc", posexplode(split("text", "\n")).alias("line_no", "text"))
        .withColumn("text", btrim("text", lit(TRIM_CHARACTERS)))
        .filter("text != ''")
    )
    candidates = _filter_by_shared_segment(lines, max_edits)
    first_occurrences = candidates.groupBy("text").agg(
        F.min(struct("doc", "line_no")).alias("first")
    )
    first_occurrences = materialise_and_free_shuffles(
        first_occurrences.select("first.*", "text")
    )
    fuzzy_candidates = _filter_by_shared_segment(
        first_occurrences.filter(length("text") >= min_length), max_edits
    )
    tagged_lines = (
        candidates.selectExpr("doc", "line_no", "'suspect' AS role")
        .union(first_occurrences.selectExpr("doc", "line_no", "'first'"))
        .union(
            _find_near_duplicate_lines(fuzzy_candidates, max_edits).selectExpr(
                "doc", "line_no", "'near'"
            )
        )
    )

    def collect_line_nos(role: str) -> Column:
        return collect_set(when(col("role") == role, col("line_no")))

    removed = array_except(
        collect_line_nos("suspect"),
        array_except(collect_line_nos("first"), collect_line_nos("near")),
    )
    edits = (
        tagged_lines.groupBy("doc")
        .agg(removed.alias("removed"))
        .filter("size(removed) > 0")
    )
    return apply_edits(
        docs,
        materialise_and_free_shuffles(edits),
        lambda edit: _line_removal_columns(edit["removed"]),
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check if the Levenshtein distance is at most ``max_edits``, in time linear in the length."""
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    return prefix_len == min(len(a), len(b)) or any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _filter_by_shared_segment(lines: DataFrame, max_edits: int) -> DataFrame:
    def select_candidates(
        block: pa.Table, segments: Segments, counts: np.ndarray
    ) -> pa.Table:
        return block.take(np.unique(segments.rows[counts > 1]))

    # Hashing four characters uses about as much memory as one key.
    n_keys = (max_edits + 1) ** 3 + octet_length("text") / 4
    return map_with_corpus_counts(
        lines, n_keys, partial(_segments, max_edits), select_candidates, LINE_SCHEMA
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the lines within ``max_edits`` of an earlier line. Input lines must be distinct.

    The edits between two lines that share a variant depend only on the deleted positions. Each
    line is therefore compared only with the earliest line for each set of deleted positions, so a
    variant shared by a million lines yields only about a million candidate pairs.
    """
    variants = map_with_corpus_counts(
        lines,
        F.pow(length("text") + 1, max(max_edits, 1)) / math.factorial(max_edits),
        partial(_deletion_variants, max_edits),
        _shared_variants,
        f"{LINE_SCHEMA}, variant bigint, gaps bigint",
    )
    line = struct("doc", "line_no", "text")
    earliest_lines = (
        variants.groupBy("variant", "gaps").agg(F.min(line).alias("other")).drop("gaps")
    )
    within_distance_udf = udf(
        lambda a, b: is_within_edit_distance(a, b, max_edits), "boolean", useArrow=True
    )
    candidate_pairs = join_groups(variants, earliest_lines, ["variant"]).filter(
        col("other") < line
    )
    return candidate_pairs.filter(within_distance_udf("text", "other.text"))


def _shared_variants(
    block: pa.Table, variants: Variants, counts: np.ndarray
) -> pa.Table:
    """Return one row per line and variant, keeping only variants shared with another line."""
    repeated_idx = np.flatnonzero(counts > 1)
    repeated_idx = repeated_idx[
        np.lexsort((variants.keys[repeated_idx], variants.rows[repeated_idx]))
    ]
    keys, rows, gaps = (column[repeated_idx] for column in variants)
    # Deleting either letter of a double letter gives the same variant, so sum the position hashes.
    starts = np.flatnonzero(run_start_mask(rows, keys))
    gaps = np.add.reduceat(gaps, starts)
    is_shared = counts[repeated_idx[starts]] > np.diff(starts, append=len(keys))
    return (
        block.take(rows[starts[is_shared]])
        .append_column("variant", pa.array(keys[starts[is_shared]].view(np.int64)))
        .append_column("gaps", pa.array(gaps[is_shared].view(np.int64)))
    )


def _segments(max_edits: int, lines: ArrowColumn) -> Segments:
    """Compute segment hashes such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, some segment i contains no edits
    and has at most i edits before it. It appears in the longer line shifted by at most i characters.
    """
    characters, offsets = code_points(lines)
    prefix_sums, inverse_powers = _prefix_hashes(characters)
    lengths = np.diff(offsets)
    keys, rows = [], []
    for shorter_len in (lengths - length_diff for length_diff in range(max_edits + 1)):
        width = shorter_len // (max_edits + 1)
        for index in range(max_edits + 1):
            salt = splitmix64((shorter_len * (max_edits + 1) + index).astype(np.uint64))
            for start in (index * width + shift for shift in range(-index, index + 1)):
                valid_rows = np.flatnonzero(
                    (shorter_len >= 0) & (start >= 0) & (start + width <= lengths)
                )
                pos = offsets[valid_rows] + start[valid_rows]
                keys.append(
                    (prefix_sums[pos + width[valid_rows]] - prefix_sums[pos])
                    * inverse_powers[pos]
                    + salt[valid_rows]
                )
                rows.append(valid_rows)
    return Segments(splitmix64(np.concatenate(keys)), np.concatenate(rows))


def _deletion_variants(max_edits: int, lines: ArrowColumn) -> Variants:
    """Hash all variants of each line with up to ``max_edits`` deletions, applied left to right."""
    characters, offsets = code_points(lines)
    prefix_sums, inverse_powers = _prefix_hashes(characters)
    rows = np.arange(len(lines))
    next_pos = offsets[:-1]
    hashes = (prefix_sums[offsets[1:]] - prefix_sums[next_pos]) * inverse_powers[
        next_pos
    ]
    gaps = np.zeros(len(lines), np.uint64)
    parts = [(hashes, rows, gaps)]
    for n_deleted in range(max_edits):
        n_positions = offsets[rows + 1] - next_pos
        delete_pos = concat_ranges(next_pos, n_positions)
        rows = np.repeat(rows, n_positions)
        next_pos = delete_pos + 1
        line_starts = offsets[rows]
        end_sums = prefix_sums[offsets[rows + 1]]
        # Characters after the deleted position shift left by one.
        delta = (end_sums - prefix_sums[next_pos]) * np.uint64(INVERSE_HASH_BASE) - (
            end_sums - prefix_sums[delete_pos]
        )
        scale = inverse_powers[line_starts] * np.uint64(
            pow(INVERSE_HASH_BASE, n_deleted, 1 << 64)
        )
        hashes = np.repeat(hashes, n_positions) + delta * scale
        gaps = splitmix64(
            np.repeat(gaps, n_positions) + (next_pos - line_starts).astype(np.uint64)
        )
        parts.append((hashes, rows, gaps))
    hashes, rows, gaps = map(np.concatenate, zip(*parts))
    return Variants(splitmix64(hashes), rows, gaps)


def _prefix_hashes(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix hashes and inverse powers that make substring hashes position-independent."""

    def powers(base: int) -> np.ndarray:
        values = np.full(len(characters) + 1, base, np.uint64)
        return np.cumprod(values, out=values)

    prefix_sums = powers(HASH_BASE)
    prefix_sums[1:] *= characters + 1
    return np.cumsum(prefix_sums, out=prefix_sums), powers(INVERSE_HASH_BASE)


def _line_removal_columns(removed_line_nos: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    deduplicated_text = bind_once(split("text", "\n"), join_remaining_lines)
    return {
        "text": when(removed_line_nos.isNotNull(), deduplicated_text).otherwise(
            col("text")
        ),
        "n_lines_removed": coalesce(array_size(removed_line_nos), lit(0)).cast(
            "bigint"
        ),
    }
