"""The assistant's batch jobs, each run on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.assistant import answers, examples, gold, index, retrieval
from larder.plans.catalog import FACT
from larder.plans.queries import build_scratch_warehouse, fact_rows
from larder.plans.rebuild import rebuild_warehouse
from larder.plans.warehouse import Warehouse, scratch_warehouse
from larder.runtime import union_by_name
from larder.sources.inputs import read_input


def _read_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "assistant_questions")


def _read_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "assistant_entries")


def assistant_index_rebuild(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild the search index and return each item's indexing status."""
    items = index.build_index_items(
        _read_entries(spark, input_dir), _read_questions(spark, input_dir)
    )
    return index.rebuild_index(scratch_warehouse(spark), items)


def embed_assistant_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a new 1,024-dimensional embedding for every entry and distinct question."""
    items = index.build_index_items(
        _read_entries(spark, input_dir), _read_questions(spark, input_dir)
    )
    return index.embed_with_hashed_words(scratch_warehouse(spark), items).drop(
        "item_text"
    )


def retrieve_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each question's 10 most similar tables to narrow the schema for SQL generation."""
    return retrieval.retrieve_tables(
        _read_questions(spark, input_dir), _read_entries(spark, input_dir)
    )


def retrieve_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retrieve the 100 most similar columns from each question's top 10 tables for SQL generation."""
    return retrieval.retrieve_columns(
        _read_questions(spark, input_dir), _read_entries(spark, input_dir)
    )


def retrieve_guidance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retrieve up to 10 SQL examples and 10 instructions per question, with cosine similarity >= 0.7."""
    return retrieval.retrieve_guidance(
        _read_questions(spark, input_dir), _read_entries(spark, input_dir)
    )


def retrieve_past_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find near-duplicates of earlier questions so that their answers can be reused."""
    return retrieval.retrieve_past_questions(_read_questions(spark, input_dir))


def _build_fact_and_marts(spark: SparkSession, input_dir: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    warehouse[FACT].replace(fact_rows(spark, input_dir))
    rebuild_warehouse(warehouse, ["marts"])
    return warehouse


def answer_questions_with_sql(spark: SparkSession, input_dir: str) -> DataFrame:
    """Answer the logged questions, returning one row per question and one per cell of each distinct answer."""
    entries = union_by_name(
        read_input(spark, input_dir, table).withColumn(
            "entry_id", F.xxhash64(F.lit(table), "entry_id")
        )
        for table in ("assistant_entries", "warehouse_entries")
    )
    result = answers.answer_questions(
        _build_fact_and_marts(spark, input_dir),
        _read_questions(spark, input_dir),
        entries,
    )
    return union_by_name([result.questions, result.cells])


def answer_gold_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the assistant end to end: answer the gold questions and score the answers against the reports."""
    return gold.answer_gold_questions(
        _build_fact_and_marts(spark, input_dir),
        read_input(spark, input_dir, "warehouse_entries"),
    )


def sql_pairs_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the stored SQL examples against a rebuilt warehouse, reporting failures and the tables read."""
    return examples.check_sql_examples(
        build_scratch_warehouse(spark, input_dir),
        read_input(spark, input_dir, "warehouse_entries"),
    )
