"""Entry points that train and apply each model on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.models import clusters, nutrition, questions, texts
from larder.plans.queries import current_rows
from larder.sources.inputs import read_input


def predict_nutriscore_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Predict Nutri-Score grades from nutrition facts, so that ungraded products can be compared too."""
    return nutrition.predict_nutriscore_grade(current_rows(spark, folder))


def impute_sugars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every current product's sugar from its other nutrients and its category."""
    return nutrition.impute_sugars(current_rows(spark, folder))


def predict_nova_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the NOVA processing group from the ingredient list, for every product that has one."""
    return texts.predict_nova_group(current_rows(spark, folder))


def predict_main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every current product's main category from its name and ingredients."""
    return texts.predict_main_category(current_rows(spark, folder))


def nutrient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the current products into eight nutrient profiles."""
    return clusters.nutrient_clusters(current_rows(spark, folder))


def predict_question_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Train an intent classifier on the labelled questions and apply it to every logged question."""
    return questions.predict_question_intent(
        read_input(spark, folder, "assistant_questions")
    )


def question_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the logged questions into twenty topics, each with a representative question."""
    return questions.question_topics(read_input(spark, folder, "assistant_questions"))
