"""Entry points that run each analysis on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analysis import drilldowns, estimates, history, links
from larder.plans.queries import current_rows, staged_rows
from larder.plans.warehouse import scratch_warehouse
from larder.sources.inputs import read_input


def product_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return a slowly changing dimension for point-in-time product queries."""
    return scratch_warehouse(spark).replace_table(
        history.HISTORY, history.build_product_history(staged_rows(spark, input_dir))
    )


def grade_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count transitions between each pair of grades to show whether edits make products healthier."""
    return history.count_grade_transitions(staged_rows(spark, input_dir))


def category_year_end_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's product count and quality measures at each year end from 2020 to 2025."""
    return history.build_category_year_end_snapshots(staged_rows(spark, input_dir))


def quality_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a cube over category, country and processing level, so dashboards don't scan the fact table."""
    return drilldowns.build_quality_cube(current_rows(spark, input_dir))


def country_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each product in every country it lists; the country mart uses only the first."""
    return drilldowns.build_country_availability(
        current_rows(spark, input_dir, keep=["countries_en"])
    )


def brand_vs_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each brand that meets the minimum product count to its category-weighted baseline."""
    return drilldowns.compare_brands_to_categories(current_rows(spark, input_dir))


def top_scanned_per_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most scanned products per category."""
    return drilldowns.get_top_scanned_per_category(current_rows(spark, input_dir))


def ingredient_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return product count, category count, A/B share and mean processing level per ingredient."""
    return drilldowns.build_ingredient_profile(current_rows(spark, input_dir))


def approx_mart_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a load's distinct counts per country and overall, before the fact table is built."""
    return estimates.approx_mart_distincts(staged_rows(spark, input_dir))


def approx_rolling_edited_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct products edited in each month and in its trailing twelve months."""
    return estimates.approx_rolling_edited_products(staged_rows(spark, input_dir))


def approx_nutrient_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each category's typical and extreme nutrient values as percentiles, which are robust to outliers."""
    return estimates.approx_nutrient_quantiles(current_rows(spark, input_dir))


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect placeholders and hot keys: key values that occur in at least 1% of staging rows."""
    return estimates.approx_frequent_values(staged_rows(spark, input_dir))


def stratified_product_sample(
    spark: SparkSession, input_dir: str, seed: int = 0
) -> DataFrame:
    """Return a 10% development sample that covers every category, with weights to reconstruct totals."""
    products = current_rows(spark, input_dir).select(
        "product_code", "main_category_en", "brand_name", "nutriscore_grade"
    )
    return estimates.stratified_sample(products, seed=seed)


def healthier_alternatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each poorly graded product, find the nearest better-graded product in its category."""
    return links.find_healthier_alternatives(current_rows(spark, input_dir))


def category_ancestors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the category hierarchy from the products' partial category lists."""
    return links.build_category_ancestors(read_input(spark, input_dir, "raw_products"))


def category_rollup_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up product counts and quality measures to every level of the category hierarchy."""
    return drilldowns.build_category_rollup_quality(
        current_rows(spark, input_dir), category_ancestors(spark, input_dir)
    )


def brand_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group brands that co-occur on products into families."""
    return links.find_brand_families(current_rows(spark, input_dir))


def duplicate_product_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate products entered under different codes and flag the record to keep."""
    return links.find_duplicate_product_groups(current_rows(spark, input_dir))
