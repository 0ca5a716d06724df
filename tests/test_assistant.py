"""Tests for embedding, indexing and approximate retrieval. All questions are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.assistant import index, retrieval
from larder.functions.vectors import DIMENSIONS, normalise_rows
from larder.operators import near_repeats
from larder.runtime import run_concurrently
from larder.sources.inputs import INPUT_SCHEMAS
from tests.builders import INVALID_EMBEDDINGS, make_df, collect_sorted, make_embedding
from tests.disk import shuffle_bytes

START = datetime(2026, 3, 1)


def make_questions_df(spark, *questions: tuple):
    """Build a questions DataFrame from (text, embedding) pairs, with sequential IDs and two questions per minute."""
    rows = [
        (n, START + timedelta(minutes=n // 2), text, None, embedding)
        for n, (text, embedding) in enumerate(questions)
    ]
    return make_df(spark, INPUT_SCHEMAS["assistant_questions"], rows)


def make_examples_df(spark, *entries: tuple):
    rows = [
        (n, "sql_pair", None, None, text, embedding)
        for n, (text, embedding) in enumerate(entries)
    ]
    return make_df(spark, INPUT_SCHEMAS["assistant_entries"], rows)


def test_past_question_retrieval_has_high_recall_and_no_false_positives(
    spark, either_size
):
    rng = np.random.default_rng(6)
    topics = rng.normal(size=(5, DIMENSIONS))
    subtopics = topics[rng.integers(5, size=150)] + 0.6 * rng.normal(
        size=(150, DIMENSIONS)
    )
    subtopic_ids = np.where(rng.random(600) < 1 / 3, 0, rng.integers(150, size=600))
    vectors = subtopics[subtopic_ids] + rng.uniform(0.2, 0.5, (600, 1)) * rng.normal(
        size=(600, DIMENSIONS)
    )
    vectors[500:560] = vectors[7]
    vectors = vectors.astype(np.float32)
    questions_df = make_questions_df(
        spark,
        *((None, embedding) for embedding in vectors.tolist() + INVALID_EMBEDDINGS),
    )
    matches = collect_sorted(
        retrieval.retrieve_past_questions(
            questions_df.union(questions_df.filter("question_id < 50"))
        )
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    past_similarities = np.tril((unit_vectors @ unit_vectors.T).round(6), -1)
    max_similarities = past_similarities.max(axis=1)
    assert (
        len({row[0] for row in matches})
        == len(matches)
        >= 0.9 * (max_similarities >= 0.9).sum()
    )
    assert all(
        similarity >= 0.9
        and similarity == pytest.approx(past_similarities[question_id, past_id])
        for question_id, past_id, similarity in matches
    )
    assert (
        np.mean(
            [
                similarity >= max_similarities[question_id] - 0.02
                for question_id, _, similarity in matches
            ]
        )
        >= 0.9
    )


def test_retrieves_isolated_paraphrases_in_large_log_with_or_without_topic_clusters(
    spark, tmp_path, record_property
):
    def measure_recall(num_topics: int, num_originals: int = 10_000) -> float:
        rng = np.random.default_rng(num_topics)
        originals, noise = (
            normalise_rows(rng.normal(size=(num_originals, DIMENSIONS)))
            for _ in range(2)
        )
        if num_topics:
            originals = normalise_rows(
                originals
                + normalise_rows(rng.normal(size=(num_topics, DIMENSIONS)))[
                    np.arange(num_originals) % num_topics
                ]
            )
        noise = normalise_rows(
            noise - originals * (originals * noise).sum(axis=1, keepdims=True)
        )
        cosines = rng.uniform(0.9001, 0.92, (num_originals, 1))
        vectors = np.vstack(
            [originals, cosines * originals + np.sqrt(1 - cosines**2) * noise]
        ).astype(np.float32)
        embeddings = pa.FixedSizeListArray.from_arrays(vectors.ravel(), DIMENSIONS)
        questions_table = pa.table(
            {
                "question_id": range(len(vectors)),
                "asked_at": [START] * len(vectors),
                "embedding": embeddings,
            }
        )
        pq.write_table(
            questions_table,
            path := str(tmp_path / f"{num_topics}.parquet"),
            row_group_size=2500,
            use_dictionary=False,
        )
        matches = collect_sorted(
            retrieval.retrieve_past_questions(spark.read.parquet(path))
        )
        assert all(
            question_id - past_id == num_originals
            for question_id, past_id, _ in matches
        )
        return len(matches) / num_originals

    recalls = run_concurrently(
        spark, [lambda: measure_recall(0), lambda: measure_recall(3)]
    )
    record_property("recalls", recalls)
    assert min(recalls) >= 0.95


def test_no_matches_are_lost_when_vectors_cannot_be_partitioned(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "CELL_VECTORS", 20)
    monkeypatch.setattr(near_repeats, "_MAX_DEPTH", 0)
    embeddings = [make_embedding(n + 1) for n in range(30)] + [
        make_embedding(1, n * 1e-6) for n in range(1, 71)
    ]
    matches = collect_sorted(
        retrieval.retrieve_past_questions(
            make_questions_df(spark, *((None, embedding) for embedding in embeddings))
        )
    )
    assert len(matches) == 99
    assert all(
        past_id < question_id and similarity == 1
        for question_id, past_id, similarity in matches
    )


def test_multiple_partitionings_keep_shuffle_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "CELL_VECTORS", 200)
    vectors = np.random.default_rng(1).normal(size=(600, DIMENSIONS)).astype(np.float32)
    vectors[580:] = vectors[:20] + 0.2 * vectors[580:]
    questions_df = make_questions_df(
        spark, *((None, embedding) for embedding in vectors.tolist())
    )
    with shuffle_bytes(spark) as shuffle_usage:
        matches = collect_sorted(retrieval.retrieve_past_questions(questions_df))
    assert [row[:2] for row in matches] == [(580 + n, n) for n in range(20)]
    assert 0 < shuffle_usage.total < 5 * vectors.nbytes


def test_index_contains_only_valid_items_from_latest_run(spark, warehouse):
    for text in ("first run", "second run"):
        questions_df = make_questions_df(
            spark,
            (text, make_embedding(3, 4)),
            *((text, embedding) for embedding in INVALID_EMBEDDINGS),
        )
        statuses = collect_sorted(
            index.rebuild_index(
                warehouse,
                index.build_index_items(make_examples_df(spark), questions_df),
            )
        )
    assert [row[3] for row in statuses] == [
        "indexed",
        "missing",
        *["wrong_size"] * 2,
        "zero",
        *["not_finite"] * 3,
    ]
    index_rows = collect_sorted(warehouse[index.SEARCH_INDEX].read())
    assert index_rows == [
        ("question", 0, "past_question", "second run", make_embedding(3, 4))
    ]


def test_hashed_word_embeddings_are_similar_for_paraphrases(spark, warehouse):
    texts = [
        "Show sugar per brand",
        "SUGAR, per brand!",
        "Show a poem",
        "Show " * 50_000 + "a poem",
        None,
        " ?",
    ]
    items_df = index.build_index_items(
        make_examples_df(spark),
        make_questions_df(spark, *((text, None) for text in texts)),
    )
    embedded_df = index.embed_with_hashed_words(warehouse, items_df).select(
        "item_id", "embedding"
    )
    *embeddings, null_text_embedding, no_words_embedding = [
        row[1] for row in collect_sorted(embedded_df)
    ]
    similarity = np.array(embeddings) @ np.array(embeddings).T
    assert (
        null_text_embedding is None
        and no_words_embedding is None
        and len(embeddings[0]) == DIMENSIONS
    )
    assert [*similarity.diagonal(), similarity[2, 3]] == pytest.approx(
        [1] * 5, abs=1e-6
    )
    assert similarity[0, 1] > 0.8 > 0.3 > similarity[0, 2]
    reembedded_df = index.embed_with_hashed_words(
        warehouse, make_df(spark, "item_text string", [(texts[0],)])
    )
    assert reembedded_df.first().embedding == embeddings[0]


def test_embed_with_model_respects_batch_size(spark):
    def load_encoder():
        return lambda texts: np.array(
            [[len(text), len(texts)] * (DIMENSIONS // 2) for text in texts]
        )

    items_df = make_df(
        spark, "item_text string", [(None,), (" ",), *(("x" * n,) for n in range(1, 6))]
    ).coalesce(1)
    rows = collect_sorted(index.embed_with_model(items_df, load_encoder, batch_size=2))
    assert [embedding and embedding[0] for _, embedding in rows] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
    ]
    assert max(embedding[1] for _, embedding in rows[2:]) == 2
