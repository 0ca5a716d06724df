"""Standard business reports. Each takes a mart or the current products, whether persisted or not.

Rankings exclude groups too small for meaningful averages, and break ties by name so that results
are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import mean_of, means_of, products_cnt
from larder.operators.filters import filter_min_support
from larder.operators.ranking import group_count, percent_of_total, sort_rows, top_k
from larder.plans.catalog import BRAND_MART, CATEGORY_MART, COUNTRY_MART, FACT

# Minimum support: the number of products a group needs to be ranked.
MIN_CATEGORY_PRODUCTS = 100
MIN_BRAND_PRODUCTS = 50
MIN_COUNTRY_PRODUCTS = 200

_ORDER_BY_SIZE = ("products_cnt",)
_ORDER_BY_GRADES = ("pct_nutriscore_ab", "products_cnt")
_ORDER_BY_SUGAR = ("avg_sugars_100g",)


def _select_top_k(
    mart_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    k: int,
    measures: Sequence[str],
) -> DataFrame:
    return top_k(
        mart_df.select(key, "products_cnt", *measures), order_by, k, tie_break=key
    )


def top_categories(category_mart: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` categories by product count."""
    return _select_top_k(
        category_mart,
        "main_category_en",
        _ORDER_BY_SIZE,
        k,
        ["distinct_brands_cnt", "pct_nutriscore_ab"],
    )


def healthiest_categories(
    category_mart: DataFrame, k: int = 15, support: int = MIN_CATEGORY_PRODUCTS
) -> DataFrame:
    """Return the top `k` categories by share of A or B grades, among those with at least `support` products."""
    eligible_df = filter_min_support(category_mart, support)
    return _select_top_k(
        eligible_df,
        "main_category_en",
        _ORDER_BY_GRADES,
        k,
        ["pct_nutriscore_ab", "avg_nutriscore_score"],
    )


def sugariest_categories(
    category_mart: DataFrame, k: int = 15, support: int = MIN_CATEGORY_PRODUCTS
) -> DataFrame:
    """Return the top `k` categories by average sugar, among those with at least `support` products."""
    eligible_df = filter_min_support(category_mart, support)
    return _select_top_k(
        eligible_df,
        "main_category_en",
        _ORDER_BY_SUGAR,
        k,
        ["avg_sugars_100g", "avg_energy_kcal_100g"],
    )


def category_snapshot(category_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the share of A or B grades and average sugar for the `k` largest categories."""
    return _select_top_k(
        category_mart,
        "main_category_en",
        _ORDER_BY_SIZE,
        k,
        ["pct_nutriscore_ab", "avg_sugars_100g"],
    )


def category_preview(category_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return all mart columns for the `k` largest categories."""
    return top_k(category_mart, _ORDER_BY_SIZE, k, tie_break="main_category_en")


def largest_brands(
    brand_mart: DataFrame, k: int = 20, support: int = MIN_BRAND_PRODUCTS
) -> DataFrame:
    """Return the top `k` brands by product count, with their nutrition profile."""
    eligible_df = filter_min_support(brand_mart, support)
    return _select_top_k(
        eligible_df,
        "brand_name",
        _ORDER_BY_SIZE,
        k,
        ["pct_nutriscore_ab", "avg_sugars_100g", "avg_additives_n"],
    )


def sugariest_brands(
    brand_mart: DataFrame, k: int = 20, support: int = MIN_BRAND_PRODUCTS
) -> DataFrame:
    """Return the top `k` brands by average sugar, among those with at least `support` products."""
    eligible_df = filter_min_support(brand_mart, support)
    return _select_top_k(
        eligible_df,
        "brand_name",
        _ORDER_BY_SUGAR,
        k,
        ["avg_sugars_100g", "avg_energy_kcal_100g"],
    )


def least_sugary_brands(
    brand_mart: DataFrame, k: int = 5, support: int = MIN_BRAND_PRODUCTS
) -> DataFrame:
    """Return the `k` brands with the lowest average sugar, among those with at least `support` products."""
    projected_df = brand_mart.select(
        "brand_name", "products_cnt", "avg_sugars_100g", "avg_energy_kcal_100g"
    )
    return sort_rows(
        filter_min_support(projected_df, support), "avg_sugars_100g", "brand_name"
    ).limit(k)


def brand_snapshot(
    brand_mart: DataFrame, k: int = 10, support: int = MIN_BRAND_PRODUCTS
) -> DataFrame:
    """Return the share of A or B grades and average additive count for the `k` largest brands."""
    eligible_df = filter_min_support(brand_mart, support)
    return _select_top_k(
        eligible_df,
        "brand_name",
        _ORDER_BY_SIZE,
        k,
        ["pct_nutriscore_ab", "avg_additives_n"],
    )


def country_ranking(
    country_mart: DataFrame, k: int = 20, support: int = MIN_COUNTRY_PRODUCTS
) -> DataFrame:
    """Return the top `k` countries by share of A or B grades, among those with at least `support` products."""
    measures = ["pct_nutriscore_ab", "avg_nova_group", "pct_without_nutrition_data"]
    return _select_top_k(
        filter_min_support(country_mart, support),
        "primary_country_en",
        _ORDER_BY_GRADES,
        k,
        measures,
    )


def grade_distribution(products: DataFrame) -> DataFrame:
    """Return the count and percentage (0 to 100) of products per grade, in descending order of count."""
    counts_df = group_count(products, "nutriscore_grade")
    distribution_df = counts_df.withColumn(
        "pct_of_products", percent_of_total(counts_df, "products_cnt")
    )
    return distribution_df.orderBy(F.desc("products_cnt"), "nutriscore_grade")


def nova_grade_matrix(products: DataFrame) -> DataFrame:
    """Return the product count and average sugar and salt per NOVA group and grade. Null groups sort last."""
    keys = ("nova_group", "nutriscore_grade")
    return sort_rows(
        products.groupBy(*keys).agg(
            products_cnt(), *means_of("sugars_100g", "salt_100g")
        ),
        *keys,
    )


def freshness(products: DataFrame, days: int = 15) -> DataFrame:
    """Return the product count and average completeness and unique scans for the latest `days` modification dates."""
    daily_df = products.groupBy("last_modified_date").agg(
        products_cnt(),
        *means_of("completeness"),
        mean_of("unique_scans_n").alias("avg_unique_scans"),
    )
    return daily_df.orderBy(F.desc("last_modified_date")).limit(days)


# Reports written on every rebuild, each paired with its source table.
STANDARD_REPORTS = (
    (top_categories, CATEGORY_MART),
    (healthiest_categories, CATEGORY_MART),
    (sugariest_categories, CATEGORY_MART),
    (largest_brands, BRAND_MART),
    (country_ranking, COUNTRY_MART),
    (grade_distribution, FACT),
    (nova_grade_matrix, FACT),
    (freshness, FACT),
)
