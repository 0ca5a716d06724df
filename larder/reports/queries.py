"""Report queries, each computed from a folder of input tables.

The gold questions provide the reference results used to evaluate the assistant's answers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.plans import core, marts
from larder.plans.access import query_tables
from larder.plans.catalog import DIM_NUTRISCORE, FACT
from larder.plans.queries import current_rows, fact_rows
from larder.plans.warehouse import scratch_warehouse
from larder.reports import business

GRADES_PER_MONTH = """
SELECT last_modified_month, nutriscore_grade, severity_rank, products_cnt, categories_cnt, avg_sugars_100g
FROM (
    SELECT last_modified_month, nutriscore_grade, count(*) AS products_cnt,
           count(DISTINCT category_id) AS categories_cnt, avg(sugars_100g) AS avg_sugars_100g
    FROM fact_products_current
    WHERE last_modified_month BETWEEN :first_month AND :last_month
    GROUP BY ALL
)
LEFT JOIN dim_nutriscore USING (nutriscore_grade)
"""


def _build_category_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_category_quality(current_rows(spark, folder))


def _build_brand_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_brand_quality(current_rows(spark, folder))


def _build_country_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_country_profile(current_rows(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 categories by product count."""
    return business.top_categories(_build_category_mart(spark, folder))


def healthiest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 categories by share of good grades, among those with at least 100 products."""
    return business.healthiest_categories(_build_category_mart(spark, folder))


def sugariest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 categories by average sugar content, among those with at least 100 products."""
    return business.sugariest_categories(_build_category_mart(spark, folder))


def category_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grade share and sugar content of the ten largest categories."""
    return business.category_snapshot(_build_category_mart(spark, folder))


def category_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return all mart columns for the ten largest categories."""
    return business.category_preview(_build_category_mart(spark, folder))


def largest_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return grade, sugar and additive metrics for the top 20 brands by product count."""
    return business.largest_brands(_build_brand_mart(spark, folder))


def brand_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return grade share and additive metrics for the ten largest brands."""
    return business.brand_snapshot(_build_brand_mart(spark, folder))


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 best-graded countries among those with at least 200 products."""
    return business.country_ranking(_build_country_mart(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of current products by Nutri-Score grade."""
    return business.grade_distribution(current_rows(spark, folder))


def nova_grade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return product count, sugar and salt metrics by NOVA group and Nutri-Score grade."""
    return business.nova_grade_matrix(current_rows(spark, folder))


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return product count, completeness and scan metrics for the 15 latest modification dates."""
    return business.freshness(current_rows(spark, folder))


def gold_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Gold question: return the top 20 categories by product count."""
    return business.top_categories(_build_category_mart(spark, folder), k=20).drop(
        "pct_nutriscore_ab"
    )


def gold_healthiest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Gold question: return the 20 best-graded categories that meet the minimum product count."""
    return business.healthiest_categories(_build_category_mart(spark, folder), k=20)


def gold_sugariest_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Gold question: return the 20 highest-sugar brands that meet the minimum product count."""
    return business.sugariest_brands(_build_brand_mart(spark, folder))


def gold_best_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Gold question: return the 20 best-graded countries that meet the minimum product count."""
    return business.country_ranking(_build_country_mart(spark, folder)).drop(
        "pct_without_nutrition_data"
    )


def adhoc_sql_month_range(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Query the stored fact table for monthly grade metrics in SQL, pruning partitions outside the range."""
    warehouse = scratch_warehouse(spark)
    warehouse[DIM_NUTRISCORE].replace(core.dim_nutriscore(spark))
    warehouse[FACT].replace(fact_rows(spark, folder))
    return query_tables(
        warehouse,
        GRADES_PER_MONTH,
        {"first_month": first_month, "last_month": last_month},
    )
