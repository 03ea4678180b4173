"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved so that each
slot holds one bit per language, and ANDing an n-gram's slots gives a bitmask of the languages that
contain it. A text is assigned the language with the highest n-gram hit rate, after correcting for
each filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from aislemap.llm.arrays import (
    ArrowColumn,
    code_points,
    slice_by_weight,
    run_start_mask,
    splitmix64,
)
from aislemap.llm.columns import unique_column_name
from aislemap.llm.runtime import map_texts, materialise_and_free_shuffles, ship_library

UNDETERMINED = "und"
# N-gram lengths. Short n-grams are needed for scripts with thousands of characters.
NGRAM_ORDERS = (1, 3, 5)
# Slots per n-gram, each indexed by one half of its 64-bit hash.
NUM_PROBES = 2
CHARACTERS_PER_BATCH = 1 << 16
BYTES_PER_BATCH = 1 << 20
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters; ``languages[i]`` uses bit ``i % 8`` of ``slots[i // 8]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return corrected hit rates per text and language, and a mask of texts with letters."""
        letters, offsets, has_letter = _normalise_texts(texts)
        mask_counts = np.zeros((len(self.slots), len(texts) * 256), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for rows, hashes in _iter_ngram_hashes(letters, offsets):
            probes = hashes.view(np.uint32) & np.uint32(self.slots.shape[1] - 1)
            ngram_counts += np.bincount(rows, minlength=len(texts))
            for slots, counts in zip(self.slots, mask_counts):
                masks = slots.take(probes)
                batch_counts = np.bincount(
                    (rows - rows[0]) * 256 + (masks[::2] & masks[1::2])
                )
                counts[rows[0] * 256 :][: len(batch_counts)] += batch_counts
        mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hits = np.hstack(
            [counts.reshape(-1, 256) @ mask_bits for counts in mask_counts]
        )
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(
            0, 1
        ), has_letter


def train_language_filters(
    labelled_docs: DataFrame,
    sample_characters: int = 8_000_000,
    slot_bits: int = 22,
    min_relative_frequency: float = 0.1,
) -> LanguageFilters:
    """Train Bloom filters with ``2 ** slot_bits`` slots on the ``text`` and ``lang`` columns.

    A language with more than ``sample_characters`` of text is downsampled to that expected size
    by hashing whole texts. An n-gram is added to a language's filter if its frequency there is at
    least ``min_relative_frequency`` times its highest frequency in any language. Without this
    cutoff, quotations and mislabelled rows would put every n-gram into every filter.

    Rows with a null ``lang`` or no letters are ignored. Duplicate texts are counted once.
    """
    if not 1 <= slot_bits <= 30:
        raise ValueError("slot_bits must be between 1 and 30")
    valid_docs = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    )
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    sample_rates = (
        valid_docs.select("lang", "draw", length("text").alias("size"))
        .distinct()
        .groupBy("lang")
        .agg(greatest(sample_characters / F.sum("size"), F.min("draw")))
    )
    sample_rates = dict(sorted(sample_rates.collect()))
    slots = np.zeros((max(1, -(-len(sample_rates) // 8)), 1 << slot_bits), np.uint8)
    if sample_rates:
        language_idx = (array_position(lit(list(sample_rates)), col("lang")) - 1).cast(
            "int"
        )
        sample = valid_docs.filter(
            col("draw") <= get(lit(list(sample_rates.values())), language_idx)
        )
        sample = sample.select(language_idx.alias("language"), "text").distinct()
        slot_masks = _build_filter_slots(
            _typical_ngrams(sample, min_relative_frequency), slot_bits
        ).toArrow()
        slots[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy()
        )
    n_set_bits = [
        np.count_nonzero(slots[i // 8] & (1 << i % 8)) for i in range(len(sample_rates))
    ]
    return LanguageFilters(
        tuple(sample_rates),
        slots,
        (np.array(n_set_bits) / (1 << slot_bits)) ** NUM_PROBES,
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's n-gram hit rate over the full text.

    Each row is classified independently from its ``text``, without a shuffle. A text that is null
    or has no letters gets ``und`` and 0, as does every text if no languages were trained. Ties are
    broken by language name in ascending order.
    """
    ship_library(docs.sparkSession)
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(texts: pa.Array) -> pa.Array:
        labels = [*filters_bc.value.languages, UNDETERMINED]
        best_idx = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for rows in (
            slice_by_weight(sizes + 256, BYTES_PER_BATCH)
            if filters_bc.value.languages
            else ()
        ):
            hit_rates, has_letter = filters_bc.value.shares(texts[rows])
            best_idx[rows] = np.where(
                has_letter, hit_rates.argmax(axis=1), best_idx[rows]
            )
            scores[rows] = hit_rates.max(axis=1) * has_letter
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(best_idx), scores], ["lang", "score"]
        )

    temp_col = unique_column_name(docs, "language")
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    predict_udf = arrow_udf(identify, "lang string, score double").asNondeterministic()
    prediction = predict_udf(col("text").cast("string"))
    output_cols = {"lang_pred": col(temp_col)["lang"], "score": col(temp_col)["score"]}
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)


def _typical_ngrams(sample: DataFrame, min_relative_frequency: float) -> DataFrame:
    schema = "language int, gram bigint, n bigint"
    partial_counts = map_texts(sample, _count_ngrams, schema, BYTES_PER_BATCH)
    counts = materialise_and_free_shuffles(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(broadcast(totals), "language")
        .withColumn("frequency", col("n") / col("total"))
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(col("frequency") >= min_relative_frequency * col("highest"))
    )


def _build_filter_slots(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    hash_halves = [
        shiftrightunsigned("gram", 32 * probe) for probe in range(NUM_PROBES)
    ]
    probes = array(
        *[half.bitwiseAND((1 << slot_bits) - 1).cast("int") for half in hash_halves]
    )
    return (
        ngrams.select("language", explode(probes).alias("slot"))
        .groupBy(expr("int(language DIV 8) AS plane"), "slot")
        .agg(expr("bit_or(shiftleft(1, language % 8)) AS mask"))
    )


def _count_ngrams(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    parts = []
    for language in np.unique(batch["language"].to_numpy()):
        letters, offsets, _ = _normalise_texts(
            batch["text"].filter(pc.equal(batch["language"], language))
        )
        hash_batches = [
            np.empty(0, np.uint64),
            *(hashes for _, hashes in _iter_ngram_hashes(letters, offsets)),
        ]
        hashes, counts = np.unique(np.concatenate(hash_batches), return_counts=True)
        parts.append((np.full(len(hashes), language), hashes.view(np.int64), counts))
    return dict(zip(("language", "gram", "n"), map(np.concatenate, zip(*parts))))


def _normalise_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words surrounded by single spaces.

    Returns the code points, the row offsets and a mask of texts that contain a letter.
    """
    characters, offsets = code_points(texts)
    characters = np.insert(characters, np.repeat(offsets, 2)[1:-1], SPACE)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    translation_table = np.full(characters.max() + 1, SPACE, np.uint32)
    is_letter = np.zeros(len(translation_table), bool)
    for code in np.flatnonzero(np.bincount(characters)):
        category = unicodedata.category(chr(code))[0]
        is_letter[code] = category == "L"
        if category in "LM":
            translation_table[code] = ord(chr(code).lower()[0])
    letters = translation_table[characters]
    keep_mask = (letters != SPACE) | run_start_mask(letters)
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    has_letter = np.logical_or.reduceat(is_letter[characters], starts)
    return letters[keep_mask], np.append(0, lengths.cumsum()), has_letter


def _iter_ngram_hashes(
    letters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes in bounded batches, skipping the space unigram."""
    all_rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for start in range(0, len(letters), CHARACTERS_PER_BATCH):
        window = slice(start, start + CHARACTERS_PER_BATCH + max(NGRAM_ORDERS) - 1)
        chars = letters[window].astype(np.uint64)
        rows = all_rows[window]
        hashes = np.zeros(min(CHARACTERS_PER_BATCH, len(chars)), np.uint64)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            last_chars = chars[order - 1 :][: len(hashes)]
            hashes = (
                hashes[: len(last_chars)] * np.uint64(0x9E3779B97F4A7C15) + last_chars
            )
            if order in NGRAM_ORDERS:
                start_rows = rows[: len(last_chars)]
                is_valid = (
                    start_rows == rows[order - 1 :][: len(last_chars)]
                    if order > 1
                    else last_chars != SPACE
                )
                if is_valid.any():
                    yield start_rows[is_valid], splitmix64(hashes[is_valid])
