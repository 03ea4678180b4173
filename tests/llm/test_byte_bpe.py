from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col

from aislemap.llm import byte_bpe, jobs
from aislemap.llm.byte_bpe import WORD_PATTERN, Vocabulary, encode_documents
from aislemap.llm.tokenizing import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
)


def load_vocabulary_and_reference(name: str = "byte_bpe_50k.tiktoken"):
    vocabulary = Vocabulary.from_file(vocabulary_file(name))
    settings = {
        "pat_str": WORD_PATTERN.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return vocabulary, tiktoken.Encoding(name, **settings).encode_ordinary


@pytest.mark.parametrize(
    "name, table_size",
    [("byte_bpe_50k.tiktoken", 200), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, name, table_size):
    vocabulary, encode = load_vocabulary_and_reference(name)
    rng = random.Random(0)
    symbols = [*"".join(filter(None, EDGE_CASE_TEXTS)), "'ll", "'s", *" " * 20]
    texts = ["".join(rng.choices(symbols, k=60)) for _ in range(300)]
    texts += [
        symbol * n
        for symbol in ("a", "ab", "-", " ", "\n", "0", "漢")
        for n in range(1, 40)
    ]
    texts += [
        "a" * 100_001,
        "aaab" * 5000,
        random_text(0, 300).replace(" ", ""),
        random_text(1, 30_000),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    encoded = encode_documents(documents(spark, rows), vocabulary, table_size)
    actual = encoded.withColumn("decoded", vocabulary.decode(col("ids"))).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_sample_corpus_round_trips(spark, samples, sample_texts):
    _, encode = load_vocabulary_and_reference()
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = encode(text or "")
        parts = " ".join(map(str, ids)), text or ""
        digests = (sha256(part.encode()).hexdigest() for part in parts)
        expected[(doc_id, len(ids), *digests)] += 1
    actual = jobs.encoding_round_trip(spark, samples)
    assert row_multiset(actual, *actual.columns) == expected


def test_repeated_words_use_lookup_and_only_rare_words_are_encoded_inline(
    spark, monkeypatch
):
    captured_dfs, map_texts = [], byte_bpe.map_texts
    monkeypatch.setattr(
        byte_bpe,
        "map_texts",
        lambda *args: captured_dfs.append(map_texts(*args)) or captured_dfs[0],
    )
    text = random_text(0, 500)
    encode_documents(
        documents(spark, [(1, text), (2, f"{text} once")]),
        load_vocabulary_and_reference()[0],
    )
    assert dict(captured_dfs[0].select("doc_id", "rare").collect()) == {
        1: [],
        2: [" once"],
    }


def test_handles_unknown_token_ids_and_empty_input(spark):
    vocabulary, encode = load_vocabulary_and_reference()
    ids_df = spark.createDataFrame(
        [([-1, *encode("a"), None, 10**6],), (None,)], "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(vocabulary.decode(col("ids"))).collect()]
    assert decoded == ["�a��".encode(), None]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []
