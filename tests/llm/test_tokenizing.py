from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aislemap.llm import tokenizing
from aislemap.llm.tokenizing import DocumentEncoder, vocabulary_file
from tests.llm.corpus import EDGE_CASE_TEXTS


def reference_token_ids(path, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def assert_same_ids(spark, path):
    rng = random.Random(0)
    alphabet = [*"".join(filter(None, EDGE_CASE_TEXTS)), "'ll", *" .,\n" * 9, *"àß"]
    encoder = DocumentEncoder(spark, path, end_id=7)
    random_texts = ["".join(rng.choices(alphabet, k=n % 50)) for n in range(3000)]
    for texts in (random_texts, EDGE_CASE_TEXTS, [None], [" "]):
        ids, offsets = encoder(pa.array(["before", *texts])[1:])
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(path, texts, 7)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 100)
    assert_same_ids(spark, vocabulary_file(name))


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(
        vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    assert_same_ids(spark, tmp_path / "prefixing.json")
