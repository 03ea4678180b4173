from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislemap.llm.line_dedup import remove_duplicate_lines, is_within_edit_distance
from tests.llm.corpus import (
    row_multiset,
    documents,
    collect_sorted_documents,
    edge_case_documents,
    random_text,
)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_line_dedup(sorted_docs, max_edits, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted_docs:
        kept_lines, lines = [], (text or "").split("\n")
        for line in lines:
            stripped = line.strip(" \t\r\f\v")
            candidates = (
                other for other in seen if min(len(stripped), len(other)) >= min_length
            )
            is_duplicate = stripped in seen or any(
                levenshtein(stripped, c) <= max_edits for c in candidates
            )
            if not (stripped and is_duplicate):
                kept_lines.append(line)
            seen.add(stripped)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines) - len(kept_lines),
        )
    return results


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_full_levenshtein(a, b, max_edits):
    assert is_within_edit_distance(a, b, max_edits) == (levenshtein(a, b) <= max_edits)


@pytest.mark.parametrize("max_edits, letters", [(0, "ab"), (1, "a🙂"), (2, "aaébc")])
def test_line_dedup_matches_brute_force(spark, small_blocks, max_edits, letters):
    rng = random.Random(max_edits)

    def random_line() -> str:
        return "".join(rng.choices(letters, k=rng.randint(0, 12))) + rng.choice(
            ["", "", " \r"]
        )

    rows = [
        (rng.randrange(60), "\n".join(random_line() for _ in range(5)))
        for _ in range(70)
    ]
    rows += [*edge_case_documents(), rows[0], (None, rows[1][1])]
    docs = documents(spark, rows)
    expected = brute_force_line_dedup(
        collect_sorted_documents(docs), max_edits, min_length=5
    )
    actual = remove_duplicate_lines(docs, max_edits, min_length=5).collect()
    assert sorted(
        row_multiset(actual, "doc_id", "text", "n_lines_removed").elements(), key=str
    ) == sorted((expected[row] for row in rows), key=str)
    assert set(row_multiset(actual, "edit", "line_no", "block")) == {("kept",) * 3}


def test_handles_skewed_variant_key_and_very_long_lines(spark):
    boilerplate_rows = [
        (n, f"This page was viewed by reader {chr(0x4E00 + n)} today")
        for n in range(3000)
    ]
    long_line = random_text(1, 30_000)
    separator = "=" * 100_000
    rows = [
        *boilerplate_rows,
        (-2, f"{long_line}\n{separator}"),
        (-1, f"{long_line[:9]}{long_line[10:]}\nfresh\n{separator}="),
    ]
    actual = remove_duplicate_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual if row.text} == {
        -2: f"{long_line}\n{separator}",
        -1: "fresh",
        0: boilerplate_rows[0][1],
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
