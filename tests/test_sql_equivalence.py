"""Check that every deterministic job returns the same result as its equivalent DuckDB query.

Each job runs on the shared tables, and on edge-case tables with the size limits lowered to
exercise the code paths for large and skewed data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.analysis import duckdb_sql as analysis_sql
from larder.analysis import queries as analysis
from larder.assistant import duckdb_sql as assistant_sql
from larder.assistant import queries as assistant
from larder.plans import duckdb_sql as plans_sql
from larder.plans import queries as plans
from larder.quality import duckdb_sql as quality_sql
from larder.quality import queries as quality
from larder.reports import duckdb_sql as reports_sql
from larder.reports import queries as reports
from larder.streaming import duckdb_sql as streaming_sql
from larder.streaming import queries as streaming
from larder.sync import duckdb_sql as sync_sql
from larder.sync import queries as sync
from tests.awkward import write_edge_case_tables
from tests.builders import lower_size_limits
from tests.compare import assert_matches_sql, tables_folder

EQUIVALENT_SQL = {
    plans.dump_header_check: plans_sql.DUMP_HEADER_STATUSES,
    plans.dump_to_projected_csv: plans_sql.PROJECTED_DUMP_ROWS,
    plans.dump_head_sample: plans_sql.FIRST_DUMP_ROWS,
    plans.refresh_warehouse_full: plans_sql.MARTS_FROM_DUMPS,
    plans.refresh_warehouse_sample: plans_sql.SAMPLE_TABLE_SIZES,
    plans.register_raw_table: plans_sql.LANDED_RAW_ROWS,
    plans.rebuild_warehouse: plans_sql.REBUILT_TABLE_SIZES,
    plans.clean_labels: plans_sql.CLEAN_LABELS,
    plans.typed_numbers: plans_sql.TYPED_NUMBERS,
    plans.modified_timestamps: plans_sql.MODIFIED_TIMESTAMPS,
    plans.products_stg: plans_sql.STAGING_ROWS,
    plans.dim_main_category: plans_sql.CATEGORY_DIMENSION,
    plans.dim_nutriscore_coverage: plans_sql.GRADE_COVERAGE,
    plans.fact_products_current: plans_sql.PRODUCT_FACT,
    plans.mart_category_quality: plans_sql.CATEGORY_QUALITY,
    plans.mart_brand_quality: plans_sql.BRAND_QUALITY,
    plans.mart_country_profile: plans_sql.COUNTRY_PROFILE,
    plans.append_to_staging: plans_sql.MONTHS_AFTER_APPEND,
    plans.staging_month_backfill: plans_sql.MONTHS_AFTER_BACKFILL,
    plans.dim_category_stable_ids: plans_sql.EXTENDED_CATEGORIES,
    plans.fact_change_feed: plans_sql.FACT_CHANGES,
    plans.fact_upsert: plans_sql.MERGED_FACT,
    plans.marts_incremental_refresh: plans_sql.REFRESHED_MARTS,
    reports.top_categories: reports_sql.TOP_CATEGORIES,
    reports.healthiest_categories: reports_sql.HEALTHIEST_CATEGORIES,
    reports.sugariest_categories: reports_sql.SUGARIEST_CATEGORIES,
    reports.category_snapshot: reports_sql.CATEGORY_SNAPSHOT,
    reports.category_preview: reports_sql.CATEGORY_PREVIEW,
    reports.largest_brands: reports_sql.LARGEST_BRANDS,
    reports.brand_snapshot: reports_sql.BRAND_SNAPSHOT,
    reports.country_ranking: reports_sql.COUNTRY_RANKING,
    reports.grade_distribution: reports_sql.GRADE_DISTRIBUTION,
    reports.nova_grade_matrix: reports_sql.NOVA_GRADE_MATRIX,
    reports.freshness: reports_sql.FRESHNESS,
    reports.gold_top_categories: reports_sql.GOLD_TOP_CATEGORIES,
    reports.gold_healthiest_categories: reports_sql.GOLD_HEALTHIEST_CATEGORIES,
    reports.gold_sugariest_brands: reports_sql.GOLD_SUGARIEST_BRANDS,
    reports.gold_best_countries: reports_sql.GOLD_BEST_COUNTRIES,
    reports.adhoc_sql_month_range: reports_sql.GRADES_PER_MONTH_OF_2025,
    quality.acceptance_checks: quality_sql.ACCEPTANCE_CHECKS,
    quality.table_extent: quality_sql.FACT_SUMMARY,
    quality.verify_data_contract: quality_sql.RULE_RESULTS,
    quality.rejected_records: quality_sql.REJECTED_RECORDS,
    quality.load_reconciliation: quality_sql.LOAD_RECONCILIATION,
    quality.repeated_codes: quality_sql.REPEATED_CODES,
    quality.raw_column_profile: quality_sql.RAW_COLUMN_PROFILE,
    quality.nutrient_consistency: quality_sql.NUTRIENT_CONTRADICTIONS,
    quality.nutrient_outliers: quality_sql.NUTRIENT_OUTLIERS,
    quality.barcode_audit: quality_sql.BARCODE_AUDIT,
    sync.file_manifest: sync_sql.FILE_MANIFEST,
    sync.manifest_audit: sync_sql.MANIFEST_AUDIT,
    sync.raw_sync_plan: sync_sql.SYNC_PLAN,
    sync.raw_sync_report: sync_sql.SYNC_REPORT,
    analysis.product_history: analysis_sql.PRODUCT_HISTORY,
    analysis.grade_transitions: analysis_sql.GRADE_TRANSITIONS,
    analysis.category_year_end_snapshots: analysis_sql.YEAR_END_SNAPSHOTS,
    analysis.quality_cube: analysis_sql.QUALITY_CUBE,
    analysis.country_availability: analysis_sql.COUNTRY_AVAILABILITY,
    analysis.brand_vs_category: analysis_sql.BRAND_VS_CATEGORY,
    analysis.top_scanned_per_category: analysis_sql.TOP_SCANNED_PRODUCTS,
    analysis.ingredient_profile: analysis_sql.INGREDIENT_PROFILE,
    analysis.category_ancestors: analysis_sql.CATEGORY_ANCESTORS,
    analysis.category_rollup_quality: analysis_sql.CATEGORY_ROLLUP_QUALITY,
    analysis.brand_families: analysis_sql.BRAND_FAMILIES,
    analysis.duplicate_product_groups: analysis_sql.DUPLICATE_PRODUCT_GROUPS,
    assistant.assistant_index_rebuild: assistant_sql.INDEX_STATUSES,
    assistant.retrieve_tables: assistant_sql.SIMILAR_TABLES,
    assistant.retrieve_columns: assistant_sql.SIMILAR_COLUMNS,
    assistant.retrieve_guidance: assistant_sql.SIMILAR_GUIDANCE,
    assistant.answer_gold_questions: assistant_sql.GOLD_ANSWERS,
    streaming.stream_staging_ingest: streaming_sql.STAGED_UPDATES,
    streaming.stream_fact_upsert: streaming_sql.UPDATED_PRODUCTS,
    streaming.stream_brand_mart: streaming_sql.BRAND_QUALITY_OF_UPDATES,
    streaming.stream_daily_edits: streaming_sql.DAILY_EDITS,
    streaming.stream_delivery_quality: streaming_sql.DELIVERY_QUALITY,
    streaming.stream_question_matches: streaming_sql.QUESTION_MATCHES,
}


@pytest.fixture(scope="module", params=["shared", "awkward"])
def comparisons(request, spark, tmp_path_factory):
    """Yield a comparison future per selected job, run concurrently since one small job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if request.param == "shared":
            folder = tables_folder("sf0.01")
        else:
            folder = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
            lower_size_limits(monkeypatch)

        def compare(job) -> None:
            assert_matches_sql(job(spark, folder), EQUIVALENT_SQL[job], folder)

        yield {job: pool.submit(compare, job) for job in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()
