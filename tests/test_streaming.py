"""Check that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.plans.access import query_tables
from larder.plans.catalog import FACT, STAGING
from larder.plans.queries import build_scratch_warehouse
from larder.plans.rebuild import rebuild_warehouse
from larder.sources.inputs import input_path, read_input, stream_input
from larder.streaming import brand_mart, duckdb_sql, products, questions
from larder.streaming.sinks import run_available_now
from tests.awkward import write_edge_case_tables
from tests.builders import write_input
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def stream_with_a_crash(spark, folder, tmp_path, monkeypatch):
    """Return a runner that streams three micro-batches, stopping after the first and crashing after writing the second."""

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("lost before the batch was committed")

        return write_then_fail

    def run(job, input_table: str, sink_table):
        def process_available() -> None:
            run_available_now(
                job(stream_input(spark, str(tmp_path), input_table, files_per_batch=1))
            )

        rows = pq.read_table(input_path(folder, input_table)).to_pylist()
        write_input(tmp_path, input_table, rows[0::3], "first")
        process_available()
        write_input(tmp_path, input_table, rows[1::3], "second")
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            for method in ("replace", "replace_partitions", "append"):
                patcher.setattr(
                    sink_table, method, inject_failure(getattr(sink_table, method))
                )
            process_available()
        write_input(tmp_path, input_table, rows[2::3], "third")
        process_available()
        return process_available

    monkeypatch.setattr(brand_mart, "COMPACT_EVERY", 2)
    return run


@pytest.mark.parametrize(
    ("job", "crashing_table", "table", "sql"),
    [
        (products.ingest_staging, STAGING, STAGING, duckdb_sql.STAGED_UPDATES),
        (
            products.count_daily_edits,
            products.DAILY_EDITS,
            products.DAILY_EDITS,
            duckdb_sql.DAILY_EDITS,
        ),
        (
            products.check_deliveries,
            products.DELIVERY_QUALITY,
            products.DELIVERY_QUALITY,
            duckdb_sql.DELIVERY_QUALITY,
        ),
        *(
            (
                brand_mart.maintain_brand_mart,
                table,
                brand_mart.LIVE_BRAND_MART,
                duckdb_sql.BRAND_QUALITY_OF_UPDATES,
            )
            for table in (brand_mart.ACCEPTED_VERSIONS, brand_mart.RUNNING_TOTALS)
        ),
    ],
    ids=[
        "staging",
        "daily_edits",
        "delivery_quality",
        "brand_versions",
        "brand_totals",
    ],
)
def test_update_streams(
    warehouse, folder, stream_with_a_crash, job, crashing_table, table, sql
):
    process_available = stream_with_a_crash(
        partial(job, warehouse), "product_updates", warehouse[crashing_table]
    )
    warehouse.spark.sql(f"DROP TABLE {warehouse[table].name}")
    result_df = query_tables(warehouse.in_mode("full"), f"TABLE {table.name}")
    assert_matches_sql(result_df.select(*table.columns), sql, folder)
    if table is STAGING:
        warehouse[table].replace(warehouse[table].read_or_empty().limit(0))
        process_available()
        assert_matches_sql(warehouse[table].read(), sql, folder)


def test_fact_stream(spark, folder, stream_with_a_crash):
    warehouse = build_scratch_warehouse(spark, folder, "core")
    process_available = stream_with_a_crash(
        partial(products.upsert_fact, warehouse), "product_updates", warehouse[FACT]
    )
    assert_matches_sql(
        warehouse[FACT].read().drop("category_id"), duckdb_sql.UPDATED_PRODUCTS, folder
    )
    rebuild_warehouse(warehouse, ["core"])
    process_available()
    assert_matches_sql(
        warehouse[FACT].read().drop("category_id"), duckdb_sql.UPDATED_PRODUCTS, folder
    )


def test_question_stream(spark, warehouse, folder, stream_with_a_crash):
    entries_df = read_input(spark, folder, "assistant_entries")
    matches_table = warehouse[questions.QUESTION_MATCHES]
    stream_with_a_crash(
        lambda df: questions.match_questions(warehouse, df, entries_df),
        "assistant_questions",
        matches_table,
    )
    assert_matches_sql(matches_table.read(), duckdb_sql.QUESTION_MATCHES, folder)
