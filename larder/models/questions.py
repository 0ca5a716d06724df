"""Intent classification and topic clustering on the question log's embeddings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.vectors import with_unit_vector
from larder.models.clusters import cluster_points
from larder.models.training import fit_and_predict, with_split
from larder.runtime import materialize


def predict_question_intent(
    questions: DataFrame, max_classes: int | None = None
) -> DataFrame:
    """Return a `predicted_intent` for every question with a valid embedding.

    Whole days are held out, so that same-day paraphrases don't leak across the train/test split.
    Strong regularization keeps the model from overfitting to label noise.
    Labels are free text; pass `max_classes` to train on only that many of the most frequent ones.
    """
    output_cols = ["question_id", "split", "intent_label"]
    dataset = with_split(
        questions, F.col("intent_label").isNotNull(), F.dayofmonth("asked_at") % 5 == 0
    )
    normalized = materialize(
        with_unit_vector(
            dataset.select(*output_cols, "embedding").dropDuplicates(["question_id"])
        )
    )
    examples = normalized.select(
        *output_cols, array_to_vector("unit").alias("features")
    )
    classifier = LogisticRegression(maxIter=12, regParam=1.0)
    return fit_and_predict(
        examples, "intent_label", classifier, "predicted_intent", max_classes
    ).drop("features")


def question_topics(questions: DataFrame, k: int = 20) -> DataFrame:
    """Assign a topic to every question with a valid embedding. `is_typical` flags the one nearest each centroid."""
    normalized = with_unit_vector(
        questions.select("question_id", "embedding").dropDuplicates(["question_id"])
    )
    clustered = cluster_points(normalized, "question_id", "unit", k)
    topics = materialize(
        clustered.withColumnsRenamed(
            {"cluster_id": "topic_id", "cluster_size": "topic_size"}
        )
    )
    nearest_id = F.min(F.struct("squared_distance", "question_id"))["question_id"]
    typical_ids = [
        row.question_id
        for row in topics.groupBy("topic_id")
        .agg(nearest_id.alias("question_id"))
        .take(k)
    ]
    return topics.withColumn("is_typical", F.col("question_id").isin(typical_ids))
