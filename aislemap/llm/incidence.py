"""Build document-shingle incidence matrix rows and compute overlaps between blocks of rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aislemap.llm.arrays import (
    ArrowColumn,
    Ragged,
    byte_strings,
    contiguous,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    rows_of,
    run_start_mask,
    splitmix64,
)

CELLS_AT_ONCE = 1 << 21
# Cost of one scatter-add relative to computing one cell of a dense product.
DENSE_ADVANTAGE = 200


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order."""

    keys: np.ndarray
    offsets: np.ndarray


def shingle_sets(width: int, texts: ArrowColumn) -> ShingleSets:
    """Compute 64-bit hashes of ``width``-word shingles; a text with fewer words is one shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    texts = contiguous(texts.cast(pa.large_string())).fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    nonempty_idx = np.flatnonzero(pc.binary_length(words.dictionary).to_numpy()[codes])
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, byte_strings(words.dictionary)), np.uint64
    )
    n_words = np.diff(nonempty_idx.searchsorted(word_lists.offsets.to_numpy()))
    # Right-pad each text with zeros so that a short text still forms one full shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[codes[nonempty_idx]]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(rolling_hashes)]
        )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    keys = splitmix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        keys[start:end].sort()
    distinct_idx = np.flatnonzero(run_start_mask(keys, rows_of(offsets)))
    return ShingleSets(keys[distinct_idx], distinct_idx.searchsorted(offsets))


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Multiplies one incidence matrix by the transpose of the other, accumulating over column
    panels. Dense columns use matrix multiplication and sparse columns use scatter-add.
    """
    (left_values, left_offsets), (right_values, right_offsets) = left, right
    values, columns = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    a = _CscMatrix(columns[: len(left_values)], left_offsets, len(values))
    b = _CscMatrix(columns[len(left_values) :], right_offsets, len(values))
    overlaps = np.zeros((a.n_rows, b.n_rows), np.int64)
    n_pairs = a.sizes * b.sizes
    is_dense = n_pairs * DENSE_ADVANTAGE > overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    for panel in slice_by_weight(
        np.full(len(dense_cols), a.n_rows + b.n_rows), CELLS_AT_ONCE
    ):
        overlaps += (
            a.matrix(dense_cols[panel]) @ b.matrix(dense_cols[panel]).T
        ).astype(np.int32)
    sparse_cols = np.flatnonzero(~is_dense & (n_pairs > 0))
    for panel in slice_by_weight(n_pairs[sparse_cols], CELLS_AT_ONCE):
        entry_cols = np.repeat(sparse_cols[panel], a.sizes[sparse_cols[panel]])
        flat_idx = np.repeat(
            a.rows(sparse_cols[panel]) * b.n_rows, b.sizes[entry_cols]
        ) + b.rows(entry_cols)
        np.add.at(overlaps.ravel(), flat_idx, 1)
    return overlaps


class _CscMatrix:
    """An incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, offsets: np.ndarray, n_columns: int):
        self.n_rows = len(offsets) - 1
        self.sizes = np.bincount(columns, minlength=n_columns)
        self._starts = lengths_to_offsets(self.sizes)
        self._rows = rows_of(offsets)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.n_rows, len(columns)), np.float32)
        dense[
            self.rows(columns), np.repeat(np.arange(len(columns)), self.sizes[columns])
        ] = 1
        return dense
