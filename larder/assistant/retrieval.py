"""Retrieve context for each question: tables, columns, examples, instructions and past questions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.near_repeats import find_nearest_earlier
from larder.operators.similarity import SearchConfig, retrieve_similar, with_matches

# Top-k limits and similarity thresholds for each kind of context.
TABLE_SEARCH = SearchConfig("question_id", "entry_id", k=10)
COLUMN_SEARCH = SearchConfig("question_id", "entry_id", k=100, within="table_name")
GUIDANCE_SEARCH = SearchConfig(
    "question_id", "entry_id", k=10, threshold=0.7, per="entry_kind"
)
PAST_QUESTION_THRESHOLD = 0.9


def _select_corpus(
    entries: DataFrame, entry_kinds: list[str], *columns: str
) -> DataFrame:
    return entries.filter(F.col("entry_kind").isin(entry_kinds)).select(
        "entry_id", *columns, "embedding"
    )


def retrieve_tables(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the table descriptions most similar to each question."""
    return retrieve_similar(
        questions, _select_corpus(entries, ["table"], "table_name"), TABLE_SEARCH
    )


def retrieve_columns(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the column descriptions most similar to each question, restricted to its retrieved tables."""
    tables = _select_corpus(entries, ["table"], "table_name")
    with_tables = with_matches(
        questions.select("question_id", "embedding"),
        tables,
        TABLE_SEARCH,
        keep_embedding=True,
    )
    scoped_questions = with_tables.withColumn("table_name", F.col("matches.table_name"))
    return retrieve_similar(
        scoped_questions,
        _select_corpus(entries, ["column"], "table_name", "column_name"),
        COLUMN_SEARCH,
    )


def retrieve_guidance(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the SQL examples and instructions similar to each question, ranked separately by kind."""
    return retrieve_similar(
        questions,
        _select_corpus(entries, ["sql_pair", "instruction"], "entry_kind"),
        GUIDANCE_SEARCH,
    )


def with_best_example(
    questions: DataFrame, entries: DataFrame, *columns: str
) -> DataFrame:
    """Add an `example` struct with each question's most similar SQL example, or null if none meets the threshold."""
    matched = with_matches(
        questions,
        _select_corpus(entries, ["sql_pair"], *columns),
        replace(GUIDANCE_SEARCH, k=1, per=None),
    )
    return matched.withColumn("example", F.get("matches", 0)).drop("matches")


def retrieve_past_questions(
    questions: DataFrame, threshold: float = PAST_QUESTION_THRESHOLD
) -> DataFrame:
    """Return each question's most similar earlier question, if the search finds one that meets `threshold`."""
    question_log = questions.selectExpr(
        "question_id AS id", "asked_at AS time", "embedding"
    )
    return find_nearest_earlier(question_log, threshold).toDF(
        "question_id", "past_question_id", "similarity"
    )
