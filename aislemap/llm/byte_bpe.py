"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions over a literal rank map.

Merges are applied by folding higher-order functions over a word's bytes. Words that repeat in the
corpus are encoded once into a bounded lookup table that is distributed to every executor. The few
remaining words are encoded inline. Texts are never shuffled; Python only handles pre-tokenization
and table lookups.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from aislemap.llm.arrays import (
    ArrowColumn,
    Ragged,
    byte_strings,
    contiguous,
    from_lists,
    lengths_to_offsets,
    gather_ragged,
    to_lists,
)
from aislemap.llm.columns import bind_once, select_id_and_text
from aislemap.llm.runtime import (
    WorkerLocal,
    map_texts,
    materialise_and_free_shuffles,
    ship_library,
    split_text_batches,
)
from aislemap.llm.tokenizing import BYTES_PER_BATCH, split_into_words

# GPT-2 style pre-tokenization: contractions, then runs of letters, digits or other symbols with an
# optional leading space, then whitespace.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Together with the word count limit, this bounds the size of the frequent-word lookup table.
MAX_TABLE_WORD_LENGTH = 48
WORD_COUNT_BATCH_SIZE = 1_000_000
RANKS_PER_BUCKET = 4
SPARK_HASH_SEED = 42

# During merging, a word is an array of cells. Each cell packs a token id in its low bits and the
# rank of its merge with the next token in its high bits, so the minimum cell is the next merge.
ID_BITS = 24
NO_RANK = (1 << ID_BITS) - 1
# For words with more tokens than this, all occurrences of a pair are merged in one step.
LONG_WORD_THRESHOLD = 48

RankLookup = Callable[[Column, Column], Column]


class Vocabulary:
    """A trained BPE vocabulary. A byte string's rank is both its token id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(piece): int(rank) for piece, rank in lines})

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word, given as a string or binary column, into token ids."""
        merges = {
            self.ranks[piece[:split]] << ID_BITS | self.ranks[piece[split:]]: rank
            for piece, rank in self.ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in self.ranks and piece[split:] in self.ranks
        }
        # Spark map lookups are linear scans, so bucket the pairs into many small maps.
        buckets = [{} for _ in range(len(merges) // RANKS_PER_BUCKET | 1)]
        for pair, rank in merges.items():
            buckets[pair % len(buckets)][pair] = rank
        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        single_bytes = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        ids = transform(single_bytes, lambda byte: get(byte_ids, F.ascii(byte)))

        def encode(rank_map: Column) -> Column:
            def get_rank(left: Column, right: Column) -> Column:
                pair = shiftleft(left, ID_BITS).bitwiseOR(right)
                return get(rank_map, (pair % len(buckets)).cast("int"))[
                    pair.cast("string")
                ]

            return _apply_merges(ids, get_rank)

        return bind_once(_large_literal(buckets, "array<map<string, bigint>>"), encode)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null, and unknown ids become U+FFFD."""
        pieces = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = base64.b64encode(piece).decode()
        # Casts between binary and string preserve the bytes, even for partial UTF-8 sequences.
        table = _large_literal(pieces, "array<binary>").cast("array<string>")
        return array_join(transform(ids, lambda i: get(table, i)), "", "�").cast(
            "binary"
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, table_size: int = 1 << 20
) -> DataFrame:
    """Encode each full text, matching tiktoken without special tokens: ``doc_id, ids``.

    Rows are encoded independently, regardless of id, and null or empty texts produce no tokens. Up
    to ``table_size`` of the most frequent words are pre-encoded, which only affects performance.
    """
    texts = select_id_and_text(docs)
    frequent_words = _frequent_words(texts, table_size).hint("rebalance")
    encoded = frequent_words.withColumn("ids", vocabulary.encode_word(col("word")))
    # Distribute the table to executors as a file to avoid loading it into driver memory.
    files = materialise_and_free_shuffles(
        encoded.repartition(1).sortWithinPartitions(xxhash64("word"))
    ).inputFiles()
    for file in files:
        docs.sparkSession.sparkContext.addFile(file)
    names = sorted(file.rpartition("/")[2] for file in files)
    word_table = WorkerLocal(docs.sparkSession, partial(_read_word_table, names))

    def look_up_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], **word_table.value.look_up(batch["text"])}

    def append_rare_word(run: Column, word: Column) -> Column:
        return when(word.isNull(), run).otherwise(
            concat(run, vocabulary.encode_word(word))
        )

    schema = "doc_id bigint, runs array<array<int>>, rare array<string>"
    partially_encoded = map_texts(texts, look_up_batch, schema, BYTES_PER_BATCH)
    return partially_encoded.select(
        "doc_id", flatten(zip_with("runs", "rare", append_rare_word)).alias("ids")
    )


def _large_literal(value: list, schema: str) -> Column:
    """Build a constant that Spark folds into one literal; ``lit`` would create a node per item."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _apply_merges(ids: Column, get_rank: RankLookup) -> Column:
    """Merge the leftmost lowest-ranked adjacent pair until no mergeable pair remains."""

    def apply_if_mergeable(
        cells: Column, update_fn: Callable[[Column], Column]
    ) -> Column:
        def apply(min_cell: Column) -> Column:
            return when(_cell_rank(min_cell) < NO_RANK, update_fn(min_cell)).otherwise(
                cells
            )

        return bind_once(array_min(cells), apply)

    def run_step(cells: Column, _: Column) -> Column:
        def merge(min_cell: Column) -> Column:
            all_merged = _as_cells(_merge_all_occurrences(cells, min_cell), get_rank)
            first_merged = _merge_first_occurrence(cells, min_cell, get_rank)
            return when(F.size(cells) > LONG_WORD_THRESHOLD, all_merged).otherwise(
                first_merged
            )

        return apply_if_mergeable(cells, merge)

    # A fold cannot exit early, so run steps in doubling batches; only the last has no-op steps.
    def run_batch(cells: Column, exponent: Column) -> Column:
        steps = array_repeat(lit(0), F.pow(2, exponent).cast("int"))
        return apply_if_mergeable(cells, lambda _: aggregate(steps, cells, run_step))

    def run_merges(cells: Column) -> Column:
        exponents = sequence(lit(3), log2(F.size(cells) + 7).cast("int"))
        return transform(
            aggregate(exponents, cells, run_batch),
            lambda cell: _cell_id(cell).cast("int"),
        )

    return bind_once(_as_cells(ids, get_rank), run_merges)


def _merge_first_occurrence(
    cells: Column, min_cell: Column, get_rank: RankLookup
) -> Column:
    """Merge a pair's first occurrence, re-ranking only the merged token and its predecessor."""

    def merge_at(index: Column) -> Column:
        def update_cell(cell: Column, i: Column) -> Column:
            return (
                when(F.abs(i - index) > 1, cell)
                .when(
                    i < index,
                    _pack_cell(_cell_id(cell), _cell_rank(min_cell), get_rank),
                )
                .when(
                    i == index,
                    _pack_cell(
                        _cell_rank(min_cell), _cell_id(get(cells, i + 2)), get_rank
                    ),
                )
                .otherwise(-1)
            )

        return array_remove(transform(cells, update_cell), -1)

    return bind_once(array_position(cells, min_cell).cast("int") - 1, merge_at)


def _merge_all_occurrences(cells: Column, min_cell: Column) -> Column:
    """Merge all occurrences of a pair and return the resulting token ids.

    Training assigns a token a higher rank than its parts, so none of these merges can create a
    pair that takes priority over the remaining occurrences.
    """

    def apply_mask(mask: Column) -> Column:
        def get_merged_id(cell: Column, i: Column) -> Column:
            starts_pair, ends_pair = (
                substring(mask, i + shift, 1) == b"1" for shift in (2, 1)
            )
            return (
                when(starts_pair, _cell_rank(min_cell))
                .when(ends_pair, -1)
                .otherwise(_cell_id(cell))
            )

        return array_remove(transform(cells, get_merged_id), -1)

    # Occurrences overlap in a run such as "aaaaa", so merge every other one from the left.
    matches = array_join(
        transform(cells, lambda cell: when(cell == min_cell, "1")), "", "0"
    )
    mask = concat(lit("0"), replace(matches, lit("11"), lit("10")))
    return bind_once(mask.cast("binary"), apply_mask)


def _as_cells(ids: Column, get_rank: RankLookup) -> Column:
    def pack_cells(ids: Column) -> Column:
        return transform(
            ids, lambda piece, i: _pack_cell(piece, get(ids, i + 1), get_rank)
        )

    return bind_once(ids, pack_cells)


def _pack_cell(piece: Column, next_piece: Column, get_rank: RankLookup) -> Column:
    rank = coalesce(get_rank(piece, next_piece), lit(NO_RANK))
    return shiftleft(rank, ID_BITS).bitwiseOR(piece)


def _cell_id(cell: Column) -> Column:
    return cell.bitwiseAND(NO_RANK)


def _cell_rank(cell: Column) -> Column:
    return shiftright(cell, ID_BITS)


def _pretokenize(texts: ArrowColumn) -> tuple[pa.Array, Ragged]:
    """Return the distinct ``WORD_PATTERN`` matches, and each text as indices into them."""
    coarse_words, codes = split_into_words(texts)
    decoded = (word.decode(errors="replace") for word in byte_strings(coarse_words))
    matches = [
        (w,) if w.removeprefix(" ").isalpha() else WORD_PATTERN.findall(w)
        for w in decoded
    ]
    words = pa.array(
        list(chain.from_iterable(matches)), pa.string()
    ).dictionary_encode()
    table = words.indices.to_numpy(), lengths_to_offsets(list(map(len, matches)))
    return words.dictionary, gather_ragged(table, codes)


def _frequent_words(texts: DataFrame, table_size: int) -> DataFrame:
    """Return repeated words above the lowest frequency cutoff that keeps at most ``table_size``."""
    ship_library(texts.sparkSession)
    counts = materialise_and_free_shuffles(
        texts.select("text")
        .mapInArrow(_count_words, "word string, n bigint")
        .filter(octet_length("word") <= MAX_TABLE_WORD_LENGTH)
        .groupBy("word")
        .agg(floor(16 * log2(F.sum("n"))).alias("level"))
        .filter("level > 0")
    )
    histogram = sorted(counts.groupBy("level").count().collect(), reverse=True)
    sizes = accumulate(n_words for _, n_words in histogram)
    excluded_levels = [
        level for (level, _), size in zip(histogram, sizes) if size > table_size
    ]
    return counts.filter(col("level") > max(excluded_levels, default=0)).select("word")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"word": sums["word"], "n": sums["n_sum"]}).to_batches()

    buffer = []
    for batch in split_text_batches(batches, BYTES_PER_BATCH):
        words, (codes, _) = _pretokenize(batch["text"])
        buffer.append(
            pa.table({"word": words, "n": np.bincount(codes, minlength=len(words))})
        )
        if sum(map(len, buffer)) > WORD_COUNT_BATCH_SIZE:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


class _WordTable:
    """A lookup table of encoded words sorted by hash, using a third of the memory of a dict."""

    def __init__(self, encoded: pa.Table):
        hashes = [self._hash(batch["word"]) for batch in encoded.to_batches(1 << 16)]
        self._hashes = np.concatenate([np.empty(0, np.int64), *hashes])
        # A search can land past the last hash, so append an empty-word sentinel that never matches.
        padded = pa.concat_tables(
            [encoded, pa.table([[""], [[]]], schema=encoded.schema)]
        )
        self._words, self._ids = map(contiguous, padded.columns)

    def look_up(self, texts: ArrowColumn) -> dict[str, pa.Array]:
        """Split each text into ``runs`` of known ids, separated by ``rare`` words not found."""
        words, codes = _pretokenize(texts)
        indices = self._hashes.searchsorted(self._hash(words))
        is_known = pc.equal(self._words.take(indices), words)
        # Represent a missing word by the bitwise complement of its index, which is negative.
        placeholders = to_lists(
            ~np.arange(len(words), dtype=np.int32), np.arange(len(words) + 1)
        )
        table = pc.if_else(
            is_known, self._ids.take(indices).cast(placeholders.type), placeholders
        )
        ids, offsets = gather_ragged(from_lists(table), codes)
        misses = np.flatnonzero(ids < 0)
        miss_offsets = misses.searchsorted(offsets)
        bounds = np.sort(
            np.concatenate([misses - np.arange(len(misses)), offsets - miss_offsets])
        )
        runs = to_lists(np.delete(ids, misses), bounds)
        return {
            "runs": to_lists(runs, miss_offsets + np.arange(len(offsets))),
            "rare": to_lists(words.take(~ids[misses]), miss_offsets),
        }

    @staticmethod
    def _hash(words: ArrowColumn) -> np.ndarray:
        """Hash words to the same values as Spark's ``xxhash64``."""
        hashes = map(xxh64_intdigest, byte_strings(words), repeat(SPARK_HASH_SEED))
        return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def _read_word_table(names: list[str]) -> _WordTable:
    tables = [
        pq.ParquetFile(SparkFiles.get(name)).read(use_threads=False) for name in names
    ]
    return _WordTable(pa.concat_tables(tables))
