"""DuckDB reference queries over the input tables, used to test the data quality jobs."""

from __future__ import annotations

from larder.plans.duckdb_sql import (
    BRAND_QUALITY,
    CATEGORY_QUALITY,
    COUNTRY_PROFILE,
    CURRENT_PRODUCTS,
    IS_PLAUSIBLE,
    NEWEST_FIRST,
    STAGING_ROWS,
    TYPED_RECORDS,
    null_if_blank_sql,
    trim_sql,
)
from larder.schemas import NUMERIC_COLUMNS, RAW_COLUMNS

_COUNTED_CHECKS = {
    "raw_products_count": "count(*) FROM raw_products",
    "raw_key_nulls": f"sum(({null_if_blank_sql('product_code')} || {null_if_blank_sql('product_name')} IS NULL)::INT) FROM raw_products",
    "stg_products_count": "count(*) FROM stg",
    "stg_last_modified_date_nulls": "sum((last_modified_date IS NULL)::INT) FROM stg",
    "stg_last_modified_month_nulls": "sum((last_modified_month IS NULL)::INT) FROM stg",
    "fact_products_count": "count(*) FROM fact",
    "fact_product_code_nulls": f"sum(({null_if_blank_sql('product_code')} IS NULL)::INT) FROM fact",
    "mart_category_quality_count": "count(*) FROM categories",
    "mart_category_non_positive_products_rows": "sum((products_cnt < 1)::INT) FROM categories",
    "mart_brand_quality_count": "count(*) FROM brands",
    "mart_brand_negative_sugar_rows": "sum(coalesce(avg_sugars_100g < 0, false)::INT) FROM brands",
    "mart_country_profile_count": "count(*) FROM countries",
    "mart_country_negative_products_rows": "sum((products_cnt < 1)::INT) FROM countries",
}
_COUNT_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', NULL, (SELECT {count_sql})::BIGINT, NULL, NULL"
    for name, count_sql in _COUNTED_CHECKS.items()
)

ACCEPTANCE_CHECKS = f"""
WITH stg AS ({STAGING_ROWS}), fact AS ({CURRENT_PRODUCTS}), categories AS ({CATEGORY_QUALITY}),
    brands AS ({BRAND_QUALITY}), countries AS ({COUNTRY_PROFILE})
SELECT unnest(['catalog_raw_exists', 'catalog_warehouse_exists', 'schema_raw_ext_exists', 'schema_stg_exists',
        'schema_marts_exists']) AS check_name,
    true AS passed, NULL::BIGINT AS value, NULL::DATE AS min_last_modified_date, NULL::DATE AS max_last_modified_date
UNION ALL {_COUNT_CHECKS_SQL}
UNION ALL SELECT 'fact_date_range', NULL, NULL, min(last_modified_date), max(last_modified_date) FROM fact"""

FACT_SUMMARY = f"""
SELECT count(*) AS row_cnt, min(last_modified_date) AS min_last_modified_date,
    max(last_modified_date) AS max_last_modified_date
FROM ({CURRENT_PRODUCTS})"""

RULE_RESULTS = f"""
WITH stg AS ({STAGING_ROWS}), fact AS ({CURRENT_PRODUCTS}),
measured AS (
    SELECT table_name,
        count(record_id) FILTER ({null_if_blank_sql("product_code")} || {null_if_blank_sql("product_name")} IS NULL) AS mandatory_keys,
        count(record_id) - count(DISTINCT product_code) AS one_row_per_code,
        count(record_id) FILTER (newest > coalesce(last_modified_ts, '-infinity')) AS latest_version,
        count(record_id) FILTER (NOT {IS_PLAUSIBLE}) AS plausible_values
    FROM (SELECT unnest(['products_stg', 'fact_products_current']) AS table_name)
    LEFT JOIN (SELECT 'products_stg' AS table_name, * FROM stg UNION ALL SELECT 'fact_products_current', * FROM fact)
        USING (table_name)
    LEFT JOIN (SELECT product_code, max(last_modified_ts) AS newest FROM stg GROUP BY 1) USING (product_code)
    GROUP BY 1
), counted AS (
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE table_name) INTO NAME rule_name VALUE violations)
    UNION ALL SELECT unnest(['mart_category_quality', 'mart_brand_quality', 'mart_country_profile']), 'not_empty',
        (SELECT count(*) = 0 FROM fact)::BIGINT
)
SELECT *, violations = 0 AS passed, table_name <> 'products_stg' OR rule_name = 'mandatory_keys' AS enforced
FROM counted"""

_RECORD_OUTCOMES = f"""
SELECT *,
    first_value(record_id) OVER (PARTITION BY product_code, product_name IS NULL ORDER BY {NEWEST_FIRST}) AS latest_id,
    CASE WHEN product_code IS NULL THEN 'no_code' WHEN product_name IS NULL THEN 'no_name'
        WHEN latest_id <> record_id THEN 'superseded' WHEN NOT {IS_PLAUSIBLE} THEN 'implausible'
            ELSE 'fact' END AS reason
FROM ({TYPED_RECORDS})"""

REJECTED_RECORDS = f"""
SELECT record_id, source_path, product_code, reason,
    CASE reason WHEN 'superseded' THEN latest_id END AS latest_record_id,
    CASE reason WHEN 'implausible' THEN concat_ws(',',
        CASE WHEN energy_kcal_100g NOT BETWEEN 0 AND 9000 THEN 'energy_kcal_100g' END,
        CASE WHEN sugars_100g NOT BETWEEN 0 AND 100 THEN 'sugars_100g' END,
        CASE WHEN salt_100g NOT BETWEEN 0 AND 100 THEN 'salt_100g' END,
        CASE WHEN nova_group NOT BETWEEN 1 AND 4 THEN 'nova_group' END) END AS failed_columns
FROM ({_RECORD_OUTCOMES}) WHERE reason <> 'fact'"""

LOAD_RECONCILIATION = f"""
SELECT source_path, count(*) AS raw_rows, count(*) FILTER (reason = 'no_code') AS no_code_rows,
    count(*) FILTER (reason = 'no_name') AS no_name_rows, count(product_code || product_name) AS staged_rows,
    count(product_code || product_name) FILTER (last_modified_ts IS NULL) AS undated_rows,
    count(*) FILTER (reason = 'superseded') AS superseded_rows,
    count(*) FILTER (reason = 'implausible') AS implausible_rows, count(*) FILTER (reason = 'fact') AS fact_rows
FROM ({_RECORD_OUTCOMES}) GROUP BY 1"""

REPEATED_CODES = f"""
SELECT product_code, count(*) AS records_cnt, count(DISTINCT source_path) AS files_cnt,
    count(DISTINCT product_name) AS names_cnt, count(DISTINCT brand_name) AS brands_cnt,
    min(last_modified_ts) AS first_ts, max(last_modified_ts) AS last_ts,
    count(*) FILTER (recency = 1) AS tied_latest_cnt
FROM (
    SELECT *, rank() OVER (PARTITION BY product_code ORDER BY last_modified_ts DESC NULLS LAST) AS recency
    FROM ({STAGING_ROWS})
) GROUP BY 1 HAVING count(*) > 1"""

_PARSED_AS = {name: name for name in ["no_nutrition_data", *NUMERIC_COLUMNS]} | {
    "last_modified_datetime": "last_modified_ts"
}
_PARSED_NULL_EXPRS = ", ".join(
    f"t.{_PARSED_AS[name]} IS NULL" if name in _PARSED_AS else "NULL"
    for name in RAW_COLUMNS
)

RAW_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT record_id, unnest({list(RAW_COLUMNS)}) AS column_name,
        unnest([{", ".join(f"r.{name}" for name in RAW_COLUMNS)}]) AS cell, unnest([{_PARSED_NULL_EXPRS}]) AS lost
    FROM raw_products r JOIN ({TYPED_RECORDS}) t USING (record_id)
)
SELECT column_name, count(record_id) - count(cell) AS null_cnt, count(*) FILTER (bare = '') AS blank_cnt,
    count(*) FILTER (bare <> '') AS filled_cnt, count(*) FILTER (bare NOT IN ('', cell)) AS padded_cnt,
    count(DISTINCT nullif(bare, '')) AS distinct_cnt, max(length(cell))::INT AS max_length,
    CASE WHEN column_name IN {tuple(_PARSED_AS)} THEN count(*) FILTER (bare <> '' AND lost) END AS unreadable_cnt
FROM (SELECT unnest({list(RAW_COLUMNS)}) AS column_name)
LEFT JOIN (SELECT *, {trim_sql("cell")} AS bare FROM cells) USING (column_name) GROUP BY 1"""

NUTRIENT_CONTRADICTIONS = f"""
WITH products AS ({CURRENT_PRODUCTS}), tests AS (
    SELECT product_code, 'sugars_over_carbohydrates' AS rule_name, sugars_100g AS observed,
        carbohydrates_100g AS allowed
    FROM products WHERE isfinite(observed) AND isfinite(allowed)
    UNION ALL SELECT product_code, 'saturated_over_fat', saturated_fat_100g, fat_100g
    FROM products WHERE isfinite(saturated_fat_100g) AND isfinite(fat_100g)
    UNION ALL SELECT product_code, 'sodium_over_salt', sodium_100g, salt_100g
    FROM products WHERE isfinite(sodium_100g) AND isfinite(salt_100g)
    UNION ALL SELECT product_code, 'mass_over_100', fat_100g + carbohydrates_100g + proteins_100g, 100
    FROM products WHERE isfinite(fat_100g) AND isfinite(carbohydrates_100g) AND isfinite(proteins_100g)
)
FROM tests WHERE observed > allowed"""

NUTRIENT_OUTLIERS = f"""
WITH amounts AS (
    UNPIVOT (FROM ({CURRENT_PRODUCTS}) WHERE main_category_en <> 'Unknown')
    ON energy_kcal_100g, sugars_100g, salt_100g INTO NAME nutrient VALUE amount
), quartiles AS (
    SELECT main_category_en, nutrient, list(amount ORDER BY amount) AS ordered,
        ordered[ceil(count(*) / 4)::INT] AS q1, ordered[ceil(3 * count(*) / 4)::INT] AS q3
    FROM amounts GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT product_code, nutrient, main_category_en, amount, q1, q3,
    CASE WHEN amount < q1 THEN 'low' ELSE 'high' END AS side
FROM amounts JOIN quartiles USING (main_category_en, nutrient)
WHERE q1 <> q3 AND (amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1))"""

BARCODE_AUDIT = f"""
WITH judged AS (
    SELECT product_code,
        CASE WHEN NOT regexp_full_match(product_code, '[0-9]+') THEN 'not_digits'
            WHEN length(product_code) NOT IN (8, 12, 13, 14) THEN 'bad_length'
            WHEN product_code::BIGINT = 0 THEN 'all_zero'
            WHEN list_sum(list_transform(split(reverse(product_code), ''),
                lambda digit, place: digit::INT * (3 - 2 * (place % 2)))) % 10 <> 0 THEN 'bad_check_digit'
            ELSE 'valid' END AS status
    FROM ({CURRENT_PRODUCTS})
)
SELECT *, CASE status WHEN 'valid' THEN lpad(product_code, 14, '0') END AS gtin14,
    CASE status WHEN 'valid' THEN count(*) OVER (PARTITION BY gtin14) END AS spellings_cnt
FROM judged"""
