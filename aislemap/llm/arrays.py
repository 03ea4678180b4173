"""Task-local helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that differ from the previous entry in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``, or of one oversized entry."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def contiguous(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def byte_strings(texts: ArrowColumn) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def utf8_bytes(texts: ArrowColumn) -> Ragged:
    """Convert texts to a ragged array of UTF-8 bytes, treating nulls as empty."""
    texts = contiguous(texts.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: ArrowColumn) -> Ragged:
    """Return each text's code points. Nulls are empty, and invalid UTF-8 becomes U+FFFD."""
    decoded = [text.decode(errors="replace") for text in byte_strings(texts)]
    characters = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return characters, lengths_to_offsets([len(text) for text in decoded])


def from_lists(lists: ArrowColumn) -> Ragged:
    """Convert an Arrow list column to a ragged array, treating nulls as empty."""
    lists = contiguous(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_ragged(table: Ragged, indices: Ragged) -> Ragged:
    """Replace each index with the values of the corresponding row of ``table``."""
    (values, table_offsets), (indices, offsets) = table, indices
    gathered = to_lists(values, table_offsets).take(indices)
    return gathered.values.to_numpy(), gathered.offsets.to_numpy()[offsets].astype(
        np.int64
    )


def pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, storing each value's low 32 bits little-endian."""
    buffers = [
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_uint32(packed: ArrowColumn) -> Ragged:
    """Unpack a binary column produced by ``pack_uint32`` into a ragged array."""
    data, offsets = utf8_bytes(packed)
    return data.view("<u4"), offsets // 4
