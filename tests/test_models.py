"""Models outperform simple baselines on held-out data and return a prediction for every row."""

from __future__ import annotations

import tracemalloc
from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from larder.assistant.duckdb_sql import DISTINCT_QUESTIONS, EMBEDDING_STATUS
from larder.functions.vectors import DIMENSIONS, with_unit_vector
from larder.models import clusters, nutrition, queries, questions, texts
from larder.models.training import evaluate_holdout_accuracy
from larder.plans.core import current_products
from larder.plans.duckdb_sql import CURRENT_PRODUCTS
from larder.runtime import materialize
from larder.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    INVALID_EMBEDDINGS,
    make_df,
    make_record,
    make_staging_df,
    collect_sorted,
    make_embedding,
)
from tests.compare import connect, tables_folder


@pytest.mark.parametrize(
    ("job", "size", "gain"),
    [
        (queries.predict_nutriscore_grade, "sf0.01", 0.15),
        (queries.predict_nova_group, "sf0.01", 0.15),
        (queries.predict_main_category, "sf0.01", 0.3),
        (queries.predict_question_intent, "sf0.1", 0.2),
    ],
)
def test_classifier_beats_majority_class_baseline(spark, job, size, gain):
    predictions_df = materialize(job(spark, tables_folder(size)))
    metrics = evaluate_holdout_accuracy(
        predictions_df, *predictions_df.columns[2:]
    ).first()
    assert metrics.test_rows >= 100
    assert metrics.accuracy >= metrics.baseline_accuracy + gain


def test_sugar_imputation_beats_mean_baseline(spark):
    pdf = queries.impute_sugars(spark, tables_folder("sf0.01")).toPandas()
    test = pdf[pdf.split == "test"]
    train_mean = pdf[pdf.split == "train"].sugars_100g.mean()
    assert pdf.predicted_sugars_100g.between(0, 100).all()
    assert (test.sugars_100g - test.predicted_sugars_100g).abs().mean() <= 0.7 * (
        test.sugars_100g - train_mean
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "label", "taught", "held_out", "expected"),
    [
        (
            nutrition.predict_nutriscore_grade,
            "nutriscore_grade",
            ["a", "b"],
            "e",
            {"A", "B"},
        ),
        (nutrition.impute_sugars, "sugars_100g", ["7", "7"], "90", {7.0}),
        (texts.predict_nova_group, "nova_group", ["1", "2"], "4", {1, 2}),
        (texts.predict_nova_group, "nova_group", ["3"], "4", {3}),
        (
            texts.predict_main_category,
            "main_category_en",
            ["Bars", "Teas"],
            "Jams",
            {"Bars", "Teas"},
        ),
    ],
)
def test_predicts_only_training_labels_even_for_edge_cases(
    spark, model, label, taught, held_out, expected
):
    rows = [
        make_record(
            f"{n}1", ingredients_text=f"oats {n}", fat_100g=str(n), **{label: value}
        )
        for n, value in enumerate(taught)
    ]
    rows += [
        make_record(
            f"{n}5",
            ingredients_text="jam",
            fat_100g="NaN",
            salt_100g="1",
            **{label: held_out},
        )
        for n in range(5)
    ]
    rows += [
        make_record(
            "x",
            product_name="?",
            ingredients_text="%" * 200_000,
            fat_100g="-Infinity",
            fiber_100g="1e300",
        )
    ]
    products_df = materialize(current_products(make_staging_df(spark, *rows)))

    predictions = collect_sorted(model(products_df))
    assert sorted(row[1] for row in predictions) == ["test"] * 5 + ["train"] * len(
        taught
    ) + ["unlabelled"]
    assert {row[3] for row in predictions} <= expected
    assert [
        row[3]
        for row in collect_sorted(
            model(products_df.where("product_code NOT LIKE '%1'"))
        )
    ] == [None] * 6


def assert_tight_clusters(
    assignments: list[tuple], points: np.ndarray, k: int, max_variance_ratio: float
) -> None:
    cluster_ids, sizes, squared_distances = (
        np.array([row[column] for row in assignments]) for column in (1, 2, 3)
    )
    assert len(cluster_ids) == len(points) and set(cluster_ids) <= set(range(k))
    for mask in (cluster_ids == cluster_id for cluster_id in set(cluster_ids)):
        assert (sizes[mask] == mask.sum()).all()
        assert squared_distances[mask] == pytest.approx(
            np.square(points[mask] - points[mask].mean(0)).sum(1)
        )
    assert (
        squared_distances.sum()
        <= max_variance_ratio * np.square(points - points.mean(0)).sum()
    )


def test_nutrient_clusters(spark):
    input_dir = tables_folder("sf0.01")
    points = connect(input_dir).sql(
        f"""
        SELECT [{", ".join(clusters.PROFILE_NUTRIENTS)}] AS point FROM ({CURRENT_PRODUCTS})
        WHERE len(list_filter(point, lambda x: x BETWEEN 0 AND 100)) = 5 ORDER BY product_code"""
    )
    assert_tight_clusters(
        collect_sorted(queries.nutrient_clusters(spark, input_dir)),
        np.array(points.fetchall())[:, 0],
        8,
        0.3,
    )


def test_question_topics(spark):
    input_dir = tables_folder("sf0.01")
    embeddings_sql = f"SELECT embedding FROM ({DISTINCT_QUESTIONS}) WHERE {EMBEDDING_STATUS} = 'indexed' ORDER BY question_id"
    points = np.array(connect(input_dir).sql(embeddings_sql).fetchall())[:, 0]
    topics = collect_sorted(queries.question_topics(spark, input_dir))
    assert_tight_clusters(
        topics, points / np.linalg.norm(points, axis=1, keepdims=True), 20, 0.7
    )
    for topic in {row[1] for row in topics}:
        members = [row for row in topics if row[1] == topic]
        assert [row[3] for row in members if row[4]] == [min(row[3] for row in members)]


@pytest.mark.parametrize("usable", [0, 1, 3])
def test_question_models_handle_small_log_with_duplicates(spark, usable):
    embeddings = [make_embedding(2, n % 2) for n in range(usable)] + INVALID_EMBEDDINGS
    rows = [
        (n, datetime(2026, 3, 1), None, f"intent {n % 2}", embedding)
        for n, embedding in enumerate(embeddings)
    ]
    log_df = make_df(spark, INPUT_SCHEMAS["assistant_questions"], rows + rows)
    assert [
        row[0] for row in collect_sorted(questions.question_topics(log_df))
    ] == list(range(usable))
    assert [
        row[3].startswith("intent")
        for row in collect_sorted(questions.predict_question_intent(log_df))
    ] == [True] * usable


def test_trains_on_all_labels_unless_limit_is_set(spark):
    rows = [
        (n, datetime(2026, 3, 1), None, f"intent {n:02}", make_embedding(*[0] * n, 1))
        for n in range(70)
    ]
    log_df = make_df(spark, INPUT_SCHEMAS["assistant_questions"], rows)
    assert all(
        row[2] == row[3]
        for row in collect_sorted(questions.predict_question_intent(log_df))
    )
    assert {
        row[3] for row in collect_sorted(questions.predict_question_intent(log_df, 2))
    } == {"intent 00", "intent 01"}


def test_embedding_normalization_uses_less_memory_than_input_batch(spark):
    embeddings = pa.FixedSizeListArray.from_arrays(
        np.ones(10_000 * DIMENSIONS, np.float32), DIMENSIONS
    )
    batch = pa.record_batch(
        {
            "question_id": range(10_000),
            "embedding": embeddings.cast(pa.list_(pa.float32())),
        }
    )
    with_unit_vector(mock_df := Mock())
    ids = []
    tracemalloc.start()
    try:
        for normalized_batch in mock_df.mapInArrow.call_args.args[0](iter([batch])):
            ids += normalized_batch["question_id"].to_pylist()
            assert (normalized_batch["unit"].flatten().to_numpy() == 1 / 32).all()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids == list(range(10_000))
    assert peak_bytes < batch.nbytes / 3
