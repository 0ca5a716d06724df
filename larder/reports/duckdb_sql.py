"""DuckDB reference queries over the input tables, used to test the reports."""

from __future__ import annotations

from larder.plans.duckdb_sql import (
    BRAND_QUALITY,
    CATEGORY_QUALITY,
    COUNTRY_PROFILE,
    CURRENT_PRODUCTS,
    GRADE_DIMENSION,
    PRODUCT_FACT,
)

_ORDER_BY_SIZE = "products_cnt DESC"
_ORDER_BY_GRADES = "pct_nutriscore_ab DESC, products_cnt DESC"
_ORDER_BY_SUGAR = "avg_sugars_100g DESC NULLS LAST"


def _build_top_k_sql(
    mart_sql: str, support: int, order_by: str, k: int, measures: str
) -> str:
    return f"""
    SELECT #1, products_cnt, {measures} FROM ({mart_sql}) WHERE products_cnt >= {support}
    ORDER BY {order_by}, 1 LIMIT {k}"""


TOP_CATEGORIES = _build_top_k_sql(
    CATEGORY_QUALITY, 0, _ORDER_BY_SIZE, 15, "distinct_brands_cnt, pct_nutriscore_ab"
)
HEALTHIEST_CATEGORIES = _build_top_k_sql(
    CATEGORY_QUALITY,
    100,
    _ORDER_BY_GRADES,
    15,
    "pct_nutriscore_ab, avg_nutriscore_score",
)
SUGARIEST_CATEGORIES = _build_top_k_sql(
    CATEGORY_QUALITY, 100, _ORDER_BY_SUGAR, 15, "avg_sugars_100g, avg_energy_kcal_100g"
)
CATEGORY_SNAPSHOT = _build_top_k_sql(
    CATEGORY_QUALITY, 0, _ORDER_BY_SIZE, 10, "pct_nutriscore_ab, avg_sugars_100g"
)
CATEGORY_PREVIEW = _build_top_k_sql(
    CATEGORY_QUALITY,
    0,
    _ORDER_BY_SIZE,
    10,
    "* EXCLUDE (main_category_en, products_cnt)",
)
LARGEST_BRANDS = _build_top_k_sql(
    BRAND_QUALITY,
    50,
    _ORDER_BY_SIZE,
    20,
    "pct_nutriscore_ab, avg_sugars_100g, avg_additives_n",
)
BRAND_SNAPSHOT = _build_top_k_sql(
    BRAND_QUALITY, 50, _ORDER_BY_SIZE, 10, "pct_nutriscore_ab, avg_additives_n"
)
COUNTRY_RANKING = _build_top_k_sql(
    COUNTRY_PROFILE,
    200,
    _ORDER_BY_GRADES,
    20,
    "pct_nutriscore_ab, avg_nova_group, pct_without_nutrition_data",
)
GOLD_TOP_CATEGORIES = _build_top_k_sql(
    CATEGORY_QUALITY, 0, _ORDER_BY_SIZE, 20, "distinct_brands_cnt"
)
GOLD_HEALTHIEST_CATEGORIES = _build_top_k_sql(
    CATEGORY_QUALITY,
    100,
    _ORDER_BY_GRADES,
    20,
    "pct_nutriscore_ab, avg_nutriscore_score",
)
GOLD_SUGARIEST_BRANDS = _build_top_k_sql(
    BRAND_QUALITY, 50, _ORDER_BY_SUGAR, 20, "avg_sugars_100g, avg_energy_kcal_100g"
)
GOLD_BEST_COUNTRIES = _build_top_k_sql(
    COUNTRY_PROFILE, 200, _ORDER_BY_GRADES, 20, "pct_nutriscore_ab, avg_nova_group"
)

GRADE_DISTRIBUTION = f"""
WITH products AS ({CURRENT_PRODUCTS})
SELECT nutriscore_grade, count(*) AS products_cnt,
    100 * products_cnt / (SELECT count(*) FROM products) AS pct_of_products
FROM products GROUP BY 1"""

NOVA_GRADE_MATRIX = f"""
SELECT nova_group, nutriscore_grade, count(*) AS products_cnt, avg(COLUMNS('^(sugars|salt)_100g')) AS "avg_\\0"
FROM ({CURRENT_PRODUCTS}) GROUP BY ALL"""

FRESHNESS = f"""
SELECT last_modified_date, count(*) AS products_cnt,
    sum(completeness) / nullif(count(completeness), 0) AS avg_completeness,
    avg(unique_scans_n) AS avg_unique_scans
FROM ({CURRENT_PRODUCTS}) GROUP BY ALL ORDER BY 1 DESC LIMIT 15"""

GRADES_PER_MONTH_OF_2025 = f"""
SELECT last_modified_month, nutriscore_grade, severity_rank, count(*) AS products_cnt,
    count(DISTINCT category_id) AS categories_cnt, avg(sugars_100g) AS avg_sugars_100g
FROM ({PRODUCT_FACT}) LEFT JOIN ({GRADE_DIMENSION}) USING (nutriscore_grade)
WHERE year(last_modified_month) = 2025 GROUP BY ALL"""
