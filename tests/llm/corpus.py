"""Synthetic test documents, including edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tu sha vo ni pel dor ae qui zu é ün 漢".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "\n\n",
    "one",
    "12345 !!! 678",
    "It's  done,\tisn't it?\r\n\r\n  Yes … 100%  ",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é 漢字 かな 한글 🙂👩‍👩‍👧  　 x y \x1c z\x85",
    "nul \x00 byte and <|endoftext|> marker",
]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "block doc edit language row rank serial size digest line_no further score a.b".split()


def random_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    """Generate seeded random text in which repeated word sequences are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with up to three partitions and an extra column per conflicting name."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr("*", *[f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS])


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[-1],
        (first_id, "the same id with another text"),
        (None, "no id at all"),
    ]


def row_multiset(rows, *columns: str) -> Counter:
    """Return ``columns`` of a DataFrame or row list as a multiset, for unordered comparison."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(tuple(row[name] for name in columns) for row in rows)


def collect_sorted_documents(docs) -> list[tuple]:
    """Collect distinct ``doc_id, text`` pairs in the order used by the deduplication operators."""
    hashed_df = docs.selectExpr("doc_id", "text", "xxhash64(text) AS hash").distinct()
    return [
        (row.doc_id, row.text) for row in hashed_df.orderBy("doc_id", "hash").collect()
    ]
