from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from aislemap.llm.substring_dedup import (
    GEAR_TABLE,
    BOUNDARY_KIND_AFTER_BYTE,
    chunk_bounds,
    remove_duplicate_passages,
)
from tests.llm.corpus import (
    row_multiset,
    documents,
    collect_sorted_documents,
    edge_case_documents,
    random_text,
)


def reference_chunk_bounds(data: bytes, max_chunk: int) -> list[int]:
    rolling_hash, candidates = 0, []
    for pos in range(1, len(data)):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[data[pos - 1]])) % (1 << 16)
        boundary_kind = (
            3 if data[pos] & 0xC0 == 0x80 else BOUNDARY_KIND_AFTER_BYTE[data[pos - 1]]
        )
        candidates.append((boundary_kind, rolling_hash, pos))
    boundaries = {
        min(candidates[i : i + max_chunk])[2]
        for i in range(len(candidates) - max_chunk + 1)
    }
    return [0, *sorted(boundaries), len(data)]


def brute_force_substring_dedup(sorted_docs, min_bytes, max_chunk):
    seen, results = set(), {}
    for doc_id, text in sorted_docs:
        data, removed_positions = (text or "").encode(), set()
        bounds = reference_chunk_bounds(data, max_chunk)
        spans = [
            (start, end)
            for start in bounds
            for end in bounds
            if end - start >= min_bytes
        ]
        shortest_by_start = {start: (start, end) for start, end in reversed(spans)}
        shortest_by_line_end = {
            b: (a, b) for a, b in spans if b == len(data) or data[b - 1] == ord("\n")
        }
        for start, end in sorted(
            {*shortest_by_start.values(), *shortest_by_line_end.values()}
        ):
            if data[start:end] in seen:
                removed_positions.update(range(start, end))
            seen.add(data[start:end])
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            text and kept_bytes.decode(),
            len(removed_positions),
        )
    return results


@given(st.text("ab é\n🙂", max_size=150), st.integers(4, 40))
def test_chunk_bounds_match_rolling_hash_reference(text, max_chunk):
    data = text.encode()
    bounds = chunk_bounds(data, max_chunk).tolist()
    assert bounds == reference_chunk_bounds(data, max_chunk)
    assert np.diff(bounds).max() <= max_chunk
    assert (
        "".join(data[start:end].decode() for start, end in zip(bounds, bounds[1:]))
        == text
    )


def test_insertion_only_affects_nearby_chunk_boundaries():
    data = random_text(0, 2000).encode()
    before = chunk_bounds(data, 48)
    after = chunk_bounds(b"x" + data, 48) - 1
    assert before[before > 64].tolist() == after[after > 64].tolist()


def test_substring_dedup_matches_brute_force(spark, small_blocks):
    rng = random.Random(0)
    passages = [random_text(seed, rng.randint(3, 30)) for seed in range(120)] + [
        "ha " * 60
    ]
    rows = [
        (rng.randrange(70), rng.choice(" \n").join(rng.choices(passages, k=4)))
        for _ in range(80)
    ]
    rows += [*edge_case_documents(), rows[0], (None, rows[1][1])]
    docs = documents(spark, rows)
    expected = brute_force_substring_dedup(collect_sorted_documents(docs), 40, 16)
    actual = remove_duplicate_passages(docs, 40, 16).collect()
    assert row_multiset(actual, "doc_id", "text", "n_bytes_removed") == Counter(
        map(expected.get, rows)
    )
    assert set(row_multiset(actual, "edit", "doc", "block")) == {("kept",) * 3}


def test_removes_shifted_duplicate_passage_and_preserves_other_text(spark):
    passage = random_text(-1, 51)
    long_text = random_text(-2, 150_000)
    contexts = {
        n: (random_text(2 * n, n), random_text(2 * n + 1, 20)) for n in range(10, 300)
    }
    rows = [
        (n, f"{prefix} {passage} {suffix}") for n, (prefix, suffix) in contexts.items()
    ]
    rows += [
        (0, f"title\n{passage}\nend"),
        (1, f"other\n{passage}\nrest"),
        (2, long_text),
        (3, long_text),
    ]
    actual = {
        row.doc_id: row
        for row in remove_duplicate_passages(documents(spark, rows)).collect()
    }
    assert [actual[n].text for n in range(4)] == [
        rows[-4][1],
        "other\nrest",
        long_text,
        "",
    ]
    assert actual[1].removed_spans == [(6, 7 + len(passage.encode()))]
    for n, (prefix, suffix) in contexts.items():
        assert actual[n].text.startswith(prefix[:-15]) and actual[n].text.endswith(
            suffix[15:]
        )
        assert actual[n].n_bytes_removed > 0.7 * len(passage.encode())


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []
