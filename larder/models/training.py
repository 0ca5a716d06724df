"""Shared helpers for supervised models: train/test splitting, fitting and holdout evaluation."""

from __future__ import annotations

import logging

from pyspark.ml import Predictor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

IS_TRAIN = "split = 'train'"


def with_split(df: DataFrame, is_labelled: Column, is_held_out: Column) -> DataFrame:
    """Add a `split` column with the value 'unlabelled', 'test' or 'train'."""
    split = (
        F.when(~is_labelled, "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    return df.withColumn("split", split)


def split_products(products: DataFrame, is_labelled: Column) -> DataFrame:
    """Hold out product codes ending in 0 or 5, so that the split is deterministic across runs."""
    return with_split(
        products, is_labelled, F.substring("product_code", -1, 1).isin("0", "5")
    )


def fit_and_predict(
    df: DataFrame,
    label_col: str,
    classifier: Predictor,
    prediction_col: str,
    max_classes: int | None = None,
) -> DataFrame:
    """Fit `label_col` from the `features` vector on the train split, and add `prediction_col` to all rows.

    The prediction is a label seen in training, or null if the train split is empty. The model holds
    weights for every class, so `max_classes` can be set to limit it to the most frequent labels.
    """
    train = df.filter(IS_TRAIN)
    label_counts = train.groupBy(label_col).count().orderBy(F.desc("count"), label_col)
    top_labels = (
        label_counts.take(max_classes + 1) if max_classes else label_counts.collect()
    )
    if max_classes and len(top_labels) > max_classes:
        logger.warning(
            "Training leaves out the rows labelled %r or anything rarer.",
            top_labels.pop()[label_col],
        )
    classes = F.lit([row[label_col] for row in top_labels]).cast(
        f"array<{dict(df.dtypes)[label_col]}>"
    )
    if len(top_labels) < 2:
        return df.withColumn(prediction_col, F.get(classes, 0))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(top_labels)}}
    label_index = (F.array_position(classes, F.col(label_col)) - 1.0).alias(
        "label", metadata=label_metadata
    )
    model = classifier.fit(
        train.select("features", label_index).filter(F.col("label") >= 0)
    )
    predictions = model.setRawPredictionCol("").setProbabilityCol("").transform(df)
    return predictions.select(
        *df.columns, classes[F.col("prediction").cast("int")].alias(prediction_col)
    )


def evaluate_holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the row count, accuracy and majority-class baseline accuracy for the test split."""
    majority_class = (
        predictions.filter(IS_TRAIN)
        .groupBy(label_col)
        .count()
        .agg(F.max_by(label_col, "count"))
        .scalar()
    )
    test = predictions.filter(F.col("split") == "test").withColumn(
        "guess", majority_class
    )
    return test.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.col(label_col).eqNullSafe(F.col("guess")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
