from __future__ import annotations

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import zstandard

from aislemap.llm import jobs
from aislemap.llm.token_store import TokenStore
from aislemap.llm.tokenizing import DocumentEncoder, vocabulary_file
from tests.llm.corpus import row_multiset, documents, edge_case_documents, random_text
from tests.llm.test_tokenizing import reference_token_ids

VOCABULARY_FILE = "word_bpe_49k.json"


def build_test_store(
    spark, store_dir, docs, end_id: int = 1, **write_options
) -> TokenStore:
    store = TokenStore(spark, store_dir)
    store.write(
        docs,
        DocumentEncoder(spark, vocabulary_file(VOCABULARY_FILE), end_id),
        **write_options,
    )
    return store


def test_sample_corpus_round_trips_in_doc_id_order(
    spark, samples, sample_texts, tmp_path
):
    doc_ids = sorted(sample_texts)
    ids_per_doc = reference_token_ids(
        vocabulary_file(VOCABULARY_FILE), map(sample_texts.get, doc_ids), 1
    )
    actual = jobs.stored_tokens(spark, samples, tmp_path / "a store")
    assert row_multiset(actual, "doc_id", "start", "n_tokens", "ids_crc32") == Counter(
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for doc_id, ids, start in zip(
            doc_ids, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    )

    # The files are plain Zstandard streams, so they can be read sequentially without the index.
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "a store/dictionary.zdict").read_bytes()
    )
    compressed = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("a store/tokens/*.zst"))
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    assert stream.readall() == np.concatenate(ids_per_doc).astype("<u2").tobytes()

    short_docs = (
        TokenStore(spark, tmp_path / "a store")
        .index()
        .filter("n_tokens < 500")
        .collect()
    )
    frames_without_dict = [
        zstandard.compress(np.array(ids, "<u2"))
        for ids in ids_per_doc
        if len(ids) < 500
    ]
    assert sum(row.size for row in short_docs) < 0.9 * sum(
        map(len, frames_without_dict)
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_and_support_filtered_reads(spark, tmp_path, end_id):
    rows = [
        *edge_case_documents(),
        *((5, random_text(0, 1000) * 300) for _ in range(3)),
    ]
    store = build_test_store(
        spark, tmp_path, documents(spark, rows), end_id, file_bytes=1
    )
    (tmp_path / "tokens/00000000-000000-lost.zst").write_bytes(b"left by a failed task")
    actual = sorted(store.read().collect(), key=lambda row: row.start)
    ids_per_doc = reference_token_ids(
        vocabulary_file(VOCABULARY_FILE), [text for _, text in rows], end_id
    )
    assert row_multiset(actual, "doc_id", "ids") == Counter(
        (doc_id, np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, ids_per_doc)
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )
    filtered_rows = store.read("doc_id IN (9001, 9003, 9007)").collect()
    assert sorted(filtered_rows) == [
        row for row in actual if row.doc_id in (9001, 9003, 9007)
    ]


def test_store_rejects_overwrite_and_dictionary_mismatch(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    store = build_test_store(spark, tmp_path, docs)
    with pytest.raises(FileExistsError):
        build_test_store(spark, tmp_path, docs)
    (tmp_path / ".dictionary.zdict.crc").unlink()
    (tmp_path / "dictionary.zdict").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="another dictionary"):
        store.read()


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert (
        build_test_store(spark, tmp_path, documents(spark, [])).read().collect() == []
    )
