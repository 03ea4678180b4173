"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from aislemap.llm.arrays import (
    ArrowColumn,
    Ragged,
    byte_strings,
    lengths_to_offsets,
    gather_ragged,
    utf8_bytes,
)
from aislemap.llm.runtime import WorkerLocal

BYTES_PER_BATCH = 3 << 20
# A worker process resets its cache when either limit is exceeded. This only affects performance.
CACHED_WORDS = 1_500_000
MAX_CACHED_IDS = 10_000_000
TEXTS_PER_CALL = 4096

# Fall back to full-text encoding if encoding this text word by word gives different ids.
PROBE_TEXT = "It's  the end of the line,\tin 1,024.5 ways!?\n\n  Déjà vu; 你好 世界: a.b (c) \r\nd "

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\r\n"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in _BYTES])
_IS_GRAPHIC = (_BYTES > 0x20) & (_BYTES < 0x7F)
# UTF-8 lead bytes of the two-byte and three-byte ranges that contain no whitespace characters.
_IS_TWO_BYTE_LEAD = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)
_IS_THREE_BYTE_LEAD = (_BYTES == 0xE0) | (_BYTES >= 0xE4) & (_BYTES <= 0xEF)


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def split_into_words(texts: ArrowColumn) -> tuple[pa.Array, Ragged]:
    """Split texts into words, returning the distinct words and each text's indices into them.

    Each word includes its leading whitespace. Splits occur only where whitespace follows
    non-whitespace or punctuation follows a letter or digit, so a word may contain several tokens
    but no token of a byte-level vocabulary spans two words.
    """
    data, offsets = utf8_bytes(texts)
    candidates = np.flatnonzero((_IS_WHITESPACE | _IS_PUNCTUATION).take(data))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    after_non_space = (
        _IS_GRAPHIC.take(prev1)
        | _IS_TWO_BYTE_LEAD.take(prev2)
        | _IS_THREE_BYTE_LEAD.take(prev3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_WHITESPACE[data[candidates]], after_non_space, _IS_ALPHANUMERIC.take(prev1)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return words.dictionary, (
        words.indices.to_numpy(),
        boundaries.searchsorted(offsets),
    )


class DocumentEncoder:
    """Encodes texts in Spark tasks using a ``tokenizers`` JSON file, appending ``end_id`` to each.

    The file is read on the driver, so executors do not need it. No other special tokens are added,
    and special token strings in the input are encoded as plain text. Nulls are treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._encoder = WorkerLocal(spark, partial(_WordEncoder, tokenizer_json))

    def __call__(self, texts: ArrowColumn) -> Ragged:
        ids, offsets = self._encoder.value.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    def __init__(self, tokenizer_json: str):
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache()
        probe = pa.array([PROBE_TEXT])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        encodings_match = np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])
        self._splits_words = encodings_match and all(
            token.special for token in added_tokens
        )

    def encode(self, texts: ArrowColumn) -> Ragged:
        return self._by_word(texts) if self._splits_words else self._whole(texts)

    def _whole(self, texts: ArrowColumn) -> Ragged:
        ids, lengths = [np.empty(0, np.int32)], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = byte_strings(texts[start : start + TEXTS_PER_CALL])
            decoded = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _by_word(self, texts: ArrowColumn) -> Ragged:
        if self._known.is_full():
            self._known = _WordCache()
        words, (word_indices, offsets) = split_into_words(texts)
        cache_rows = self._known.rows_of(words, self._whole)
        return gather_ragged(self._known.encoded, (cache_rows[word_indices], offsets))


class _WordCache:
    """Caches token ids by 128-bit word hash, in flat arrays that use a quarter of a dict's memory."""

    def __init__(self):
        self.encoded: Ragged = np.empty(0, np.int32), np.zeros(1, np.int32)
        # Hash halves, sorted by the high half. A trailing sentinel keeps searches in bounds.
        self._high = self._low = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def is_full(self) -> bool:
        return len(self._rows) > CACHED_WORDS or len(self.encoded[0]) > MAX_CACHED_IDS

    def rows_of(
        self, words: pa.Array, encode: Callable[[pa.Array], Ragged]
    ) -> np.ndarray:
        """Return each distinct word's row index in ``encoded``, encoding and adding cache misses."""
        digests = b"".join(map(xxh3_128_digest, byte_strings(words)))
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        positions = self._high.searchsorted(high)
        misses = np.flatnonzero(
            (self._high[positions] != high) | (self._low[positions] != low)
        )
        misses = misses[np.argsort(high[misses])]
        (ids, offsets), (new_ids, new_offsets) = self.encoded, encode(
            words.take(misses)
        )
        rows = self._rows[positions]
        rows[misses] = len(offsets) - 1 + np.arange(len(misses))
        end_offsets = (len(ids) + new_offsets[1:]).astype(np.int32)
        self.encoded = np.append(ids, new_ids), np.append(offsets, end_offsets)
        self._high = np.insert(self._high, positions[misses], high[misses])
        self._low = np.insert(self._low, positions[misses], low[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return rows
