from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from aislemap.llm import jobs
from aislemap.llm.language import identify_languages, train_language_filters
from tests.llm.corpus import row_multiset, documents, random_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Ten synthetic languages sharing an alphabet. Ten is more than fit in one byte of a filter slot.
SYLLABLES = {
    f"l{n}": [
        "".join(random.Random(100 * n + i).choices("abcdefghij", k=3))
        for i in range(14)
    ]
    for n in range(10)
}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (0, random_text(n, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(6)
    ]
    edge_case_rows = [
        (1, None, "l0"),
        (2, "123", "digits"),
        (3, random_text(0, 50), None),
        rows[0],
    ]
    return documents(spark, rows + edge_case_rows, LABELLED_SCHEMA)


def test_held_out_accuracy_meets_threshold(spark, samples):
    labels = jobs.read_table(spark, samples, "documents").select("doc_id", "lang")
    held_out = (
        jobs.document_languages(spark, samples)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    rows = held_out.collect()
    assert 0.15 < len(rows) / labels.count() < 0.35
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97


def test_classifies_every_row_using_full_text(spark, lessons):
    expected = {
        random_text(50, 8, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    expected[
        random_text(1, 9000, SYLLABLES["l0"])
        + " "
        + random_text(1, 20_000, SYLLABLES["l9"])
    ] = "l9"
    expected |= dict.fromkeys([None, "", " \n", "12 + 3 = 15 🙂", "́"], "und")
    expected["漢字"] = "l0"
    docs = documents(spark, [(None, text) for text in expected] * 2)
    rows = identify_languages(docs, train_language_filters(lessons)).collect()
    assert row_multiset(rows, "text", "lang_pred") == dict.fromkeys(expected.items(), 2)
    assert {row.language for row in rows} == {"kept"}
    for row in rows:
        is_unknown = row.lang_pred == "und" or row.text == "漢字"
        assert row.score == 0 if is_unknown else 0.7 < row.score <= 1


def test_corrects_for_false_positives_in_saturated_filters(lessons):
    saturated_filters = train_language_filters(lessons, slot_bits=10)
    unseen_text = random_text(0, 4000, list("klmnopqrstuvwxyzабвгдежзиклмнопрст"))
    shares, _ = saturated_filters.shares(pa.array([unseen_text]))
    assert saturated_filters.false_positive_rates.min() > 0.5
    assert shares.mean() < 0.1


def test_training_tolerates_mislabelled_document(spark, lessons):
    mislabelled = documents(
        spark, [(5, random_text(70, 30, SYLLABLES["l5"]), "l0")], LABELLED_SCHEMA
    )
    filters = train_language_filters(lessons.union(mislabelled))
    shares, _ = filters.shares(pa.array([random_text(70, 30, SYLLABLES["l5"])]))
    assert shares[0].argmax() == 5


def test_minimal_training_sample_covers_every_language(lessons):
    filters = train_language_filters(lessons, sample_characters=1)
    assert filters.languages == tuple(SYLLABLES) and filters.false_positive_rates.all()


def test_empty_training_set_predicts_undetermined(spark, lessons):
    filters = train_language_filters(lessons.limit(0))
    assert identify_languages(lessons.limit(0), filters).count() == 0
    assert set(
        row_multiset(identify_languages(lessons, filters), "lang_pred", "score")
    ) == {("und", 0.0)}
