from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemap.llm import jobs
from aislemap.llm.bin_plan import plan_bins, reduce_by_dominance
from aislemap.llm.packing import assemble_sequences, encode_and_split, pack_pieces
from aislemap.llm.tokenizing import DocumentEncoder, vocabulary_file
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text
from tests.llm.test_tokenizing import reference_token_ids


def optimal_bin_count(items: list[int], capacity: int) -> int:
    states = {()}
    for item in items:
        states = {
            tuple(sorted([*loads[:i], sum(loads[i : i + 1]) + item, *loads[i + 1 :]]))
            for loads in states
            for i in range(len(loads) + 1)
            if sum(loads[i : i + 1]) + item <= capacity
        }
    return min(map(len, states))


def best_fit_loads(items: list[int], capacity: int) -> list[int]:
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    return loads


def assert_gapless(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def split_into_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, bytes]]:
    ends = sorted(range(len(ids), 0, -capacity))
    spans = enumerate(zip([0, *ends], ends))
    return [
        (n, start, np.array(ids[start:end], "<u4").tobytes())
        for n, (start, end) in spans
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 20), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), 24)
    remaining_items = list(Counter(remaining).elements())
    packed_items = [n for lengths, n_bins in fixed_bins for n in lengths * n_bins]
    assert sorted(remaining_items + packed_items) == sorted(items)
    assert sum(n_bins for _, n_bins in fixed_bins) + optimal_bin_count(
        remaining_items, 24
    ) == optimal_bin_count(items, 24)


def test_dominance_reduction_fixes_bins_of_one_to_three_items():
    fixed_bins, remaining = reduce_by_dominance(
        {99: 2, 70: 1, 30: 1, 45: 1, 28: 1, 26: 1}, 100
    )
    assert (fixed_bins, remaining) == (
        [((99,), 2), ((70, 30), 1), ((45, 28, 26), 1)],
        {},
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_of_remaining_items_matches_best_fit_decreasing(counts):
    fixed_bins, remaining = reduce_by_dominance(counts, 30)
    expected = [sum(lengths) for lengths, n_bins in fixed_bins for _ in range(n_bins)]
    expected += best_fit_loads(list(Counter(remaining).elements()), 30)
    loads = Counter()
    for placement in plan_bins(counts, 30):
        for bin_id in range(
            placement.first_bin, placement.first_bin + placement.n_bins
        ):
            assert loads[bin_id] == placement.offset
            loads[bin_id] += placement.length * placement.per_bin
    assert sorted(loads.values()) == sorted(expected)


def test_plan_size_is_bounded_for_large_corpus():
    counts = {n: 10**12 // (n + 200) + n * n % 977 for n in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    n_bins = max(placement.first_bin + placement.n_bins for placement in plan)
    assert len(plan) < 20_000
    assert n_bins * 2048 < 1.001 * sum(n * count for n, count in counts.items())


def test_packed_sequences_preserve_all_token_ids(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    rows = [
        *edge_case_documents(),
        (1, random_text(1, 20_000)),
        *((n, " a" * n) for n in range(60, 130)),
    ]
    expected = Counter(
        (doc_id, *piece)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(path, [text for _, text in rows], 0)
        )
        for piece in split_into_pieces(ids, 64)
    )
    encoder = DocumentEncoder(spark, path, end_id=0)
    packed_df = pack_pieces(encode_and_split(documents(spark, rows), encoder, 64), 64)
    actual = packed_df.collect()
    assert row_multiset(actual, "doc_id", "piece", "start", "ids") == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(actual, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_sample_corpus_packing_is_near_optimal(spark, samples, sample_texts):
    ids_per_doc = reference_token_ids(
        vocabulary_file("byte_bpe_50k.json"), sample_texts.values(), 0
    )
    actual = jobs.packed_sequences(spark, samples).collect()
    assert row_multiset(actual, "doc_id", "piece", "start", "ids_crc32") == Counter(
        (doc_id, piece_index, start, crc32(content))
        for doc_id, ids in zip(sample_texts, ids_per_doc)
        for piece_index, start, content in split_into_pieces(ids, 2048)
    )
    assert assert_gapless(actual, 2048) <= 1.005 * sum(map(len, ids_per_doc)) / 2048 + 1


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    rows = [(5, "x"), (5, "x"), (None, "x"), (0, "x"), (11, "x")]
    pieces = documents(spark, rows, "length int, offset string")
    assert row_multiset(
        pack_pieces(pieces, 10), "length", "sequence_id", "offset", "rank"
    ) == Counter(
        [
            (5, 0, 0, "kept"),
            (5, 0, 5, "kept"),
            *((n, None, None, "kept") for n in (None, 0, 11)),
        ]
    )
    assert jobs.sequence_layout(documents(spark, [])).collect() == []
