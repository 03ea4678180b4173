from __future__ import annotations

import pytest

import corpus_pipeline
from aislemap.llm.runtime import materialise_and_free_shuffles
from tests.llm.corpus import CONFLICTING_COLUMNS, row_multiset, documents, random_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark):
    footer = "Sharen kalo mituvo pelni dorae"
    passage = random_text(-1, 80)
    article = random_text(-2, 400)
    texts = {n: random_text(n, 200) for n in range(20, 40)}
    texts |= {
        1: f"{random_text(3, 100)}\n{footer}",
        2: f"{footer}!\n{random_text(4, 100)}",
        3: texts[20],
        4: article,
        5: f"kalo mitu {article}",
        6: f"{random_text(6, 200)} {passage}",
        7: f"{passage} {random_text(7, 200)}",
        8: None,
        9: "1234 ... 5678",
        None: random_text(10, 60_000),
    }
    rows = [(n, text, "xx", "web", len(text or "")) for n, text in texts.items()]
    unlabelled = {10: "совсем другой язык", 11: random_text(11, 50)}
    rows += [rows[1], *((n, text, None, None, None) for n, text in unlabelled.items())]
    docs = input_df = documents(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise_and_free_shuffles(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip([{**texts, 10: ""}, *stage_outputs], stage_outputs)
    ]
    assert dropped_ids == [{8, 9, 10}, {20}, {5}, set()]

    final_docs = stage_outputs[-1]
    assert docs.count() == len(final_docs) and final_docs[11].lang == "xx"
    assert (
        final_docs[2].text == random_text(4, 100)
        and len(final_docs[7].text) < len(random_text(7, 200)) + 100
    )
    assert all(
        final_docs[n].text == texts[n] for n in (1, 3, 4, 6, None, *range(21, 40))
    )
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    assert set(row_multiset(docs, *CONFLICTING_COLUMNS)) == {
        ("kept",) * len(CONFLICTING_COLUMNS)
    }
    assert row_multiset(
        corpus_pipeline.pack_sequences(spark, docs, "unused"), "doc_id"
    ).keys() == {(n,) for n in final_docs}


@pytest.mark.parametrize("texts, kept", [([], []), (["?", "no label"], [1])])
def test_handles_empty_and_unlabelled_input(spark, tmp_path, texts, kept):
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, tmp_path).collect()
    ] == kept
