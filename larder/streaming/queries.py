"""Entry points that run each streaming job on a directory of input tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.catalog import FACT, STAGING
from larder.plans.queries import build_scratch_warehouse
from larder.plans.warehouse import scratch_warehouse
from larder.sources.inputs import read_input, stream_input
from larder.streaming import brand_mart, products, questions
from larder.streaming.sinks import run_available_now


def stream_staging_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the deduplicated update stream into a new staging table and return the table."""
    warehouse = scratch_warehouse(spark)
    run_available_now(
        products.ingest_staging(
            warehouse, stream_input(spark, input_dir, "product_updates")
        )
    )
    return warehouse[STAGING].read_or_empty()


def stream_fact_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the stream into the fact table and return it without `category_id`, which depends on arrival order."""
    warehouse = build_scratch_warehouse(spark, input_dir, "core")
    run_available_now(
        products.upsert_fact(
            warehouse, stream_input(spark, input_dir, "product_updates")
        )
    )
    return warehouse[FACT].read().drop("category_id")


def stream_brand_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally build a brand mart from the streamed updates only and return it."""
    warehouse = scratch_warehouse(spark)
    run_available_now(
        brand_mart.maintain_brand_mart(
            warehouse, stream_input(spark, input_dir, "product_updates")
        )
    )
    return warehouse[brand_mart.LIVE_BRAND_MART].read_or_empty()


def stream_daily_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the streamed edits per day and country, and return the stored counts."""
    warehouse = scratch_warehouse(spark)
    run_available_now(
        products.count_daily_edits(
            warehouse, stream_input(spark, input_dir, "product_updates")
        )
    )
    return warehouse[products.DAILY_EDITS].read_or_empty()


def stream_delivery_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each streamed file against the quality rules, and return the stored results."""
    warehouse = scratch_warehouse(spark)
    run_available_now(
        products.check_deliveries(
            warehouse, stream_input(spark, input_dir, "product_updates")
        )
    )
    return warehouse[products.DELIVERY_QUALITY].read_or_empty()


def stream_question_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each streamed question to its best SQL example, and return the stored outcomes."""
    warehouse = scratch_warehouse(spark)
    entries_df = read_input(spark, input_dir, "assistant_entries")
    run_available_now(
        questions.match_questions(
            warehouse, stream_input(spark, input_dir, "assistant_questions"), entries_df
        )
    )
    return warehouse[questions.QUESTION_MATCHES].read_or_empty()
