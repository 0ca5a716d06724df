"""Test the effect of each corpus pipeline stage. The email address in the test data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from larder.llm.inputs import CORPUS_SCHEMAS
from larder.runtime import write_and_read
from tests.builders import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    collect_all,
    make_documents_df,
    junk,
    library_ids,
    prose,
    same_rows,
    with_edge_case_rows,
    words,
    write_table,
)

CLEAN_TEXTS = [prose(seed) for seed in range(60)]
DIRTY_TEXTS = [
    prose(1),
    prose(2) + " More.",
    prose(99) + " Write to someone@mail.test",
    "a b c d " * 30,
]
TEXTS = [*CLEAN_TEXTS, *map(junk, range(60, 90)), *DIRTY_TEXTS]
ROWS = [
    (
        doc_id,
        text,
        None,
        "web" if text in CLEAN_TEXTS[:20] else None,
        text and len(text) or 0,
    )
    for doc_id, text in with_edge_case_rows(TEXTS)
]
LABELS = [(doc_id, int(doc_id < 60), 0) for doc_id in range(20, 80)]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    def write_corpus(rows: list[tuple]) -> str:
        input_dir = tmp_path_factory.mktemp("corpus")
        write_table(
            input_dir,
            "labels",
            make_df(spark, CORPUS_SCHEMAS["labels"], LABELS).toArrow(),
        )
        return write_table(
            input_dir,
            "documents",
            make_documents_df(spark, rows, CORPUS_SCHEMAS["documents"]).toArrow(),
        )

    def write_and_capture(df):
        materialized_df = write_and_read(df)
        stage_outputs.append(materialized_df.collect())
        return materialized_df

    stage_outputs = []
    populated_dir = write_corpus(ROWS)
    empty_dir = write_corpus([])
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(corpus_pipeline, "write_and_read", write_and_capture)
        runs = collect_all(
            spark,
            run=lambda: corpus_pipeline.run(spark, populated_dir),
            empty=lambda: corpus_pipeline.run(spark, empty_dir),
        )
    return runs | dict(
        zip(
            (name for name, _ in corpus_pipeline.STAGES),
            filter(None, stage_outputs),
            strict=True,
        )
    )


def test_removes_only_low_quality_and_duplicate_documents(found):
    originals = [
        *CLEAN_TEXTS,
        DIRTY_TEXTS[2],
        LONG_TEXT,
        dict(row[:2] for row in ROWS)[None],
    ]
    assert {row.text for row in found["quality_rules"]} == {*originals, DIRTY_TEXTS[1]}
    assert sorted(row.text for row in found["near_duplicates"]) == sorted(originals)


def test_personal_data_is_masked(found):
    masked_texts = (
        (row.doc_id, row.text.replace("someone@mail.test", "[EMAIL]"))
        for row in found["near_duplicates"]
    )
    expected = ((doc_id, text, len(text)) for doc_id, text in masked_texts)
    assert same_rows(
        ((row.doc_id, row.text, row.n_chars) for row in found["personal_data"]),
        expected,
    )


def test_small_high_weight_source_is_upsampled_to_three_epochs(found):
    assert sorted(
        row.text for row in found["source_mix"] if row.source == "web"
    ) == sorted(CLEAN_TEXTS[:20] * 3)
    assert set(found["source_mix"]) < set(found["personal_data"])
    words_before, words_after = (
        sum(len(words(row.text)) for row in found[stage])
        for stage in ("personal_data", "source_mix")
    )
    assert words_after == pytest.approx(words_before, abs=len(words(LONG_TEXT)))


def test_stages_preserve_all_columns(found):
    for stage in ("quality_rules", "near_duplicates", "personal_data", "source_mix"):
        assert list(found[stage][0].asDict())[:5] == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert {value for row in found[stage] for value in row[5:]} == {"theirs"}


def test_packed_tokens_match_source_mix(found):
    packed_tokens = np.concatenate(
        [np.frombuffer(row.ids, "<u4") for row in found["run"]]
    )
    assert sorted(packed_tokens) == sorted(
        token for row in found["source_mix"] for token in [*library_ids(row.text), 1]
    )
    assert found["empty"] == []
