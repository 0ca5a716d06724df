"""Streaming job that matches incoming questions to stored SQL examples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.assistant.retrieval import with_best_example
from larder.functions.vectors import embedding_status, vector_norm
from larder.plans.warehouse import Warehouse
from larder.sources.tables import TableSpec
from larder.streaming.sinks import append_deduplicated, deduplicate_stream

QUESTION_MATCHES = TableSpec(
    "question_matches",
    "marts",
    {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "outcome": "string",
        "entry_id": "bigint",
        "similarity": "double",
    },
    "Each question's best SQL example. Those without one show where examples are wanting.",
)


def question_outcomes(questions_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each question's `outcome`: 'matched' (with its example), 'no_match' or 'unusable' (invalid embedding)."""
    embedding_stats_df = questions_df.select(
        "question_id",
        "asked_at",
        "embedding",
        F.array_size("embedding").alias("size"),
        vector_norm("embedding").alias("norm"),
    )
    outcome = (
        F.when(F.col("example").isNotNull(), "matched")
        .when(embedding_status(F.col("size"), F.col("norm")) == "indexed", "no_match")
        .otherwise("unusable")
    )
    return with_best_example(embedding_stats_df, entries).select(
        "question_id",
        "asked_at",
        outcome.alias("outcome"),
        "example.entry_id",
        "example.similarity",
    )


def match_questions(
    warehouse: Warehouse, questions_df: DataFrame, entries: DataFrame
) -> DataStreamWriter:
    """Append each streamed question's outcome to `QUESTION_MATCHES` exactly once. `entries` is a static DataFrame."""
    deduplicated_df = deduplicate_stream(
        questions_df.select("question_id", "asked_at", "embedding"), ["question_id"]
    )
    match_batch = partial(question_outcomes, entries=entries)
    return append_deduplicated(
        deduplicated_df,
        warehouse,
        QUESTION_MATCHES,
        ["question_id"],
        finish=match_batch,
    )
