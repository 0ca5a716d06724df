"""DuckDB reference SQL for the warehouse jobs, used by tests to compute expected results from the input tables."""

from __future__ import annotations

from larder.plans.core import GRADE_LABELS
from larder.schemas import (
    DUMP_COLUMN_MAPPING,
    FACT_COLUMNS,
    NUMERIC_COLUMNS,
    PRODUCT_COLUMNS,
    RAW_COLUMNS,
    STAGING_COLUMNS,
)

_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]"

IS_PLAUSIBLE = """(coalesce(energy_kcal_100g BETWEEN 0 AND 9000, true) AND coalesce(sugars_100g BETWEEN 0 AND 100, true)
    AND coalesce(salt_100g BETWEEN 0 AND 100, true) AND coalesce(nova_group BETWEEN 1 AND 4, true))"""
NEWEST_FIRST = "last_modified_ts DESC NULLS LAST, source_path DESC, record_id DESC"
SHARE_AB = "avg((nutriscore_grade IN ('A', 'B'))::DOUBLE) AS pct_nutriscore_ab"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def null_if_blank_sql(expr: str) -> str:
    """Return SQL that trims `expr` and converts blank strings to null."""
    return f"nullif({trim_sql(expr)}, '')"


def _parse_number_sql(expr: str, data_type: str) -> str:
    pattern = (
        r"NaN|[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN try_cast({trim_sql(expr)} AS {data_type}) END"


def typed_records_sql(raw_table: str) -> str:
    """Return SQL that cleans and casts every row of `raw_table`, passing other columns through unchanged."""
    numeric_exprs = ", ".join(
        f"{_parse_number_sql(name, data_type)} AS {name}"
        for name, data_type in NUMERIC_COLUMNS.items()
    )
    timestamp_parts = "['y', 'mo', 'd', 'h', 'mi', 's', 'f']"
    return rf"""
    WITH shaped AS (
        SELECT *,
            regexp_extract(last_modified_datetime,
                '^(\d{{4}})-(\d\d)-(\d\d)(?:T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{{1,9}}))?)?(?:Z|[+-]\d\d:\d\d)?)?$',
                {timestamp_parts}) AS iso,
            regexp_extract(last_modified_datetime, '^(\d{{4}})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)()$',
                {timestamp_parts}) AS plain,
            floor({_parse_number_sql("last_modified_datetime", "double")} * 1000 + 0.5) AS millis,
            CASE WHEN iso['y'] <> '' THEN iso ELSE plain END AS p
        FROM {raw_table}
    ), timed AS (
        SELECT *,
            CASE
                WHEN p.y NOT IN ('', '0000') AND ('0' || p.h)::INT < 24 AND ('0' || p.mi)::INT < 60
                    AND ('0' || p.s)::INT < 60
                THEN try_cast(p.y || '-' || p.mo || '-' || p.d AS DATE) + to_milliseconds(
                    ('0' || p.h)::INT * 3600000 + ('0' || p.mi)::INT * 60000 + ('0' || p.s)::INT * 1000
                    + (rpad(p.f, 9, '0')::BIGINT + 500000) // 1000000)
                WHEN abs(millis) < 1e15 THEN epoch_ms(millis::BIGINT)
            END AS moment,
            CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS last_modified_ts
        FROM shaped
    )
    SELECT * EXCLUDE (iso, plain, millis, p, moment) REPLACE (
            {null_if_blank_sql("product_code")} AS product_code,
            coalesce({null_if_blank_sql("product_name")}, {null_if_blank_sql("abbreviated_product_name")}, {null_if_blank_sql("generic_name")})
                AS product_name,
            coalesce({null_if_blank_sql("main_category_en")}, 'Unknown') AS main_category_en,
            coalesce(upper({null_if_blank_sql("nutriscore_grade")}), 'UNKNOWN') AS nutriscore_grade,
            coalesce(upper({null_if_blank_sql("environmental_score_grade")}), 'UNKNOWN') AS environmental_score_grade,
            {null_if_blank_sql("ingredients_text")} AS ingredients_text,
            CASE WHEN lower({trim_sql("no_nutrition_data")}) IN ('1', 'true', 'yes') THEN true
                 WHEN lower({trim_sql("no_nutrition_data")}) IN ('0', 'false', 'no') THEN false END AS no_nutrition_data,
            {numeric_exprs}),
        coalesce({null_if_blank_sql("brands_en")}, {null_if_blank_sql("brands")}, 'Unknown') AS brand_name,
        coalesce({null_if_blank_sql("split_part(countries_en, ',', 1)")}, 'Unknown') AS primary_country_en,
        CASE WHEN last_modified_ts IS NULL THEN 'none' WHEN iso.y <> '' THEN 'iso'
             WHEN plain.y <> '' THEN 'plain' ELSE 'epoch' END AS time_form,
        coalesce(last_modified_ts::DATE, DATE '1970-01-01') AS last_modified_date,
        date_trunc('month', last_modified_date)::DATE AS last_modified_month
    FROM timed"""


def staging_sql(raw_table: str, *extra_cols: str) -> str:
    """Return SQL that builds staging rows from `raw_table`, with the raw `extra_cols` appended."""
    columns = ", ".join([*STAGING_COLUMNS, *extra_cols])
    return f"SELECT {columns} FROM ({typed_records_sql(raw_table)}) WHERE product_code IS NOT NULL AND product_name IS NOT NULL"


def current_products_sql(staging_query: str, order_by: str = NEWEST_FIRST) -> str:
    """Return SQL that keeps the first staging row per product code by `order_by`, then drops implausible rows."""
    latest_query = f"FROM ({staging_query}) QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY {order_by}) = 1"
    return f"FROM ({latest_query}) WHERE {IS_PLAUSIBLE}"


def _averages_sql(*columns: str) -> str:
    return ", ".join(f"avg({name}) AS avg_{name}" for name in columns)


def _category_mart_sql(products: str) -> str:
    return f"""
    SELECT main_category_en, count(*) AS products_cnt, count(DISTINCT brand_name) AS distinct_brands_cnt, {SHARE_AB},
        {_averages_sql("nutriscore_score", "energy_kcal_100g", "sugars_100g", "salt_100g", "additives_n")}
    FROM ({products}) GROUP BY ALL"""


def brand_mart_sql(products: str) -> str:
    """Return SQL that aggregates a query of current products into the brand mart."""
    return f"""
    SELECT brand_name, count(*) AS products_cnt, count(DISTINCT main_category_en) AS categories_cnt, {SHARE_AB},
        {_averages_sql("nutriscore_score", "energy_kcal_100g", "sugars_100g", "additives_n")},
        count(*) FILTER (additives_n > 0) / count(*) AS pct_with_additives
    FROM ({products}) GROUP BY ALL"""


def _country_mart_sql(products: str) -> str:
    return f"""
    SELECT primary_country_en, count(*) AS products_cnt, count(DISTINCT brand_name) AS distinct_brands_cnt, {SHARE_AB},
        {_averages_sql("nova_group", "energy_kcal_100g", "sugars_100g", "salt_100g")},
        count(*) FILTER (no_nutrition_data) / count(*) AS pct_without_nutrition_data
    FROM ({products}) GROUP BY ALL"""


def _mart_memberships_sql(products: str) -> str:
    return f"""
    SELECT *, unnest(['category', 'brand', 'country']) AS mart,
        unnest([main_category_en, brand_name, primary_country_en]) AS group_name
    FROM ({products})"""


def _union_marts_sql(products: str) -> str:
    return f"""
    SELECT mart, group_name, count(*) AS products_cnt,
        count(DISTINCT CASE mart WHEN 'brand' THEN main_category_en ELSE brand_name END) AS distinct_cnt,
        {SHARE_AB}, {_averages_sql("energy_kcal_100g", "sugars_100g")}
    FROM ({_mart_memberships_sql(products)}) GROUP BY ALL"""


def _table_sizes_sql(raw_table: str) -> str:
    return f"""
    WITH landed AS (FROM {raw_table}), stg AS ({staging_sql("landed")}), fact AS ({current_products_sql("FROM stg")})
    SELECT 'raw_products' AS table_name, count(*) AS row_cnt, NULL::BIGINT AS month_cnt, NULL::BIGINT AS covered_rows
    FROM landed
    UNION ALL SELECT 'products_stg', count(*), count(DISTINCT last_modified_month), NULL FROM stg
    UNION ALL SELECT 'dim_nutriscore', 6, NULL, NULL
    UNION ALL SELECT 'dim_main_category', count(DISTINCT main_category_en), NULL, count(*) FROM stg
    UNION ALL SELECT 'fact_products_current', count(*), count(DISTINCT last_modified_month), NULL FROM fact
    UNION ALL SELECT 'mart_category_quality', count(DISTINCT main_category_en), NULL, count(*) FROM fact
    UNION ALL SELECT 'mart_brand_quality', count(DISTINCT brand_name), NULL, count(*) FROM fact
    UNION ALL SELECT 'mart_country_profile', count(DISTINCT primary_country_en), NULL, count(*) FROM fact"""


TYPED_RECORDS = typed_records_sql("raw_products")

CLEAN_LABELS = f"""
SELECT record_id, product_code, product_name, brand_name, main_category_en, primary_country_en, nutriscore_grade,
    environmental_score_grade, ingredients_text, no_nutrition_data
FROM ({TYPED_RECORDS})"""

TYPED_NUMBERS = f"SELECT record_id, {', '.join(NUMERIC_COLUMNS)} FROM ({TYPED_RECORDS})"

MODIFIED_TIMESTAMPS = f"""
SELECT record_id, time_form, last_modified_ts, last_modified_date, last_modified_month FROM ({TYPED_RECORDS})"""

STAGING_ROWS = staging_sql("raw_products")
CURRENT_PRODUCTS = current_products_sql(STAGING_ROWS)

CATEGORY_DIMENSION = f"""
SELECT rank() OVER (ORDER BY main_category_en) AS category_id, *
FROM (SELECT main_category_en, count(*) AS source_rows FROM ({STAGING_ROWS}) GROUP BY ALL)"""

GRADE_DIMENSION = f"""
FROM (VALUES {", ".join(map(str, GRADE_LABELS))}) grades(nutriscore_grade, nutriscore_label, severity_rank)"""

GRADE_COVERAGE = f"""
SELECT nutriscore_grade, nutriscore_label, severity_rank, count(product_code) AS products_cnt
FROM ({GRADE_DIMENSION}) FULL JOIN ({CURRENT_PRODUCTS}) USING (nutriscore_grade) GROUP BY ALL"""

PRODUCT_FACT = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM ({CURRENT_PRODUCTS}) JOIN ({CATEGORY_DIMENSION}) USING (main_category_en)"""

CATEGORY_QUALITY = _category_mart_sql(CURRENT_PRODUCTS)
BRAND_QUALITY = brand_mart_sql(CURRENT_PRODUCTS)
COUNTRY_PROFILE = _country_mart_sql(CURRENT_PRODUCTS)
REBUILT_TABLE_SIZES = _table_sizes_sql("raw_products")

# Matches hex-encoded bytes: the longest prefix of a valid UTF-8 sequence, otherwise a single byte.
_UTF8_PIECE = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?"
    "|(?:F0[9AB]|F48|F[123][89AB]).(?:[89AB].){0,2}|.."
)

_DUMP_FIELDS = rf"""
SELECT dump_file, record_no, octet_length(record_bytes) AS size,
    record_no = min(record_no) OVER (PARTITION BY dump_file) AS is_header,
    count(*) OVER (PARTITION BY dump_file) - 1 AS records_cnt,
    list_transform(
        regexp_extract_all(
            chr(9) || coalesce(try(decode(record_bytes)), array_to_string(list_transform(
                regexp_extract_all(hex(record_bytes), '{_UTF8_PIECE}'),
                lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')),
            '\t("(?:[^"]|"")*"|[^\t]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM dump_records"""

_DUMP_HEADERS = f"""
SELECT dump_file, fields AS names, records_cnt, CASE size WHEN 0 THEN 0 ELSE len(fields) END::INT AS header_fields,
    list_filter({list(DUMP_COLUMN_MAPPING.values())}, lambda name: NOT list_contains(fields, name)) AS absent,
    CASE WHEN size + records_cnt = 0 THEN 'empty' WHEN absent <> [] THEN 'missing_columns' ELSE 'ok' END AS status
FROM ({_DUMP_FIELDS}) WHERE is_header"""

DUMP_HEADER_STATUSES = f"""
SELECT dump_file, status, CASE status WHEN 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns,
    header_fields, records_cnt
FROM ({_DUMP_HEADERS})"""

_PROJECTED_FIELDS = ", ".join(
    f"coalesce(fields[len(names) + 1 - list_position(list_reverse(names), '{header_name}')], '') AS {column}"
    for column, header_name in DUMP_COLUMN_MAPPING.items()
)

NUMBERED_DUMP_ROWS = f"""
SELECT row_number() OVER (ORDER BY dump_file, record_no) AS sample_no, {_PROJECTED_FIELDS},
    dump_file AS source_path, record_no AS record_id
FROM ({_DUMP_FIELDS}) JOIN ({_DUMP_HEADERS}) USING (dump_file) WHERE status = 'ok' AND NOT is_header"""

PROJECTED_DUMP_ROWS = f"SELECT {', '.join(RAW_COLUMNS)} FROM ({NUMBERED_DUMP_ROWS})"
FIRST_DUMP_ROWS = f"SELECT sample_no, {', '.join(RAW_COLUMNS)} FROM ({NUMBERED_DUMP_ROWS}) WHERE sample_no <= 1000"
MARTS_FROM_DUMPS = _union_marts_sql(
    current_products_sql(staging_sql(f"({NUMBERED_DUMP_ROWS})"))
)
SAMPLE_TABLE_SIZES = f"""
SELECT table_name, row_cnt FROM ({_table_sizes_sql(f"(FROM ({NUMBERED_DUMP_ROWS}) WHERE sample_no <= 250000)")})"""

LANDED_RAW_ROWS = f"""
SELECT {", ".join(f"coalesce({name}, '') AS {name}" for name in RAW_COLUMNS)}, source_path FROM raw_products"""

DISTINCT_UPDATES = "(SELECT DISTINCT * FROM product_updates)"
STAGED_UPDATES = staging_sql(DISTINCT_UPDATES)

_ALL_STAGED = f"SELECT *, false AS is_update FROM ({STAGING_ROWS}) UNION ALL SELECT *, true FROM ({STAGED_UPDATES})"

MONTHS_AFTER_APPEND = f"""
SELECT last_modified_month, count(*) FILTER (NOT is_update) AS rows_before,
    count(*) FILTER (is_update) AS rows_appended,
    count(*) AS rows_after, count(DISTINCT product_code) AS codes_after
FROM ({_ALL_STAGED}) GROUP BY ALL"""

MONTHS_AFTER_BACKFILL = f"""
SELECT last_modified_month, last_modified_month BETWEEN '2025-12-01' AND '2026-02-01' AS reloaded, count(*) AS rows_cnt,
    count(*) FILTER (is_update) AS update_rows, count(DISTINCT product_code) AS codes_cnt
FROM ({_ALL_STAGED}) WHERE reloaded OR NOT is_update GROUP BY ALL"""

EXTENDED_CATEGORIES = f"""
SELECT rank() OVER (ORDER BY is_new, main_category_en) AS category_id, *
FROM (SELECT main_category_en, count(*) AS source_rows, bool_and(is_update) AS is_new
FROM ({_ALL_STAGED}) GROUP BY ALL)"""

MERGED_PRODUCTS = f"""
SELECT {", ".join(PRODUCT_COLUMNS)}
{current_products_sql(_ALL_STAGED, "last_modified_ts DESC NULLS LAST, source_path DESC, is_update DESC, record_id DESC")}"""

MERGED_FACT = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM ({MERGED_PRODUCTS}) JOIN ({EXTENDED_CATEGORIES}) USING (main_category_en)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in sorted(PRODUCT_COLUMNS)
    if name not in ("last_modified_date", "last_modified_month")
)

FACT_CHANGES = f"""
SELECT coalesce(a.product_code, b.product_code) AS product_code,
    CASE WHEN a.product_code IS NULL THEN 'insert' WHEN b.product_code IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE change_type WHEN 'update' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
    a.nutriscore_grade AS old_grade, b.nutriscore_grade AS new_grade,
    a.last_modified_ts AS old_ts, b.last_modified_ts AS new_ts
FROM ({CURRENT_PRODUCTS}) a FULL JOIN ({MERGED_PRODUCTS}) b ON a.product_code = b.product_code
WHERE changed_columns IS DISTINCT FROM ''"""

REFRESHED_MARTS = f"""
SELECT m.*, t.mart IS NOT NULL AS touched
FROM ({_union_marts_sql(MERGED_PRODUCTS)}) m
LEFT JOIN (
    SELECT DISTINCT mart, group_name
    FROM ({_mart_memberships_sql(f"({CURRENT_PRODUCTS}) UNION ALL BY NAME ({MERGED_PRODUCTS})")})
    SEMI JOIN ({FACT_CHANGES}) USING (product_code)
) t ON m.mart = t.mart AND m.group_name = t.group_name"""
