"""DuckDB batch queries over the input tables that compute each stream's expected final output for tests."""

from __future__ import annotations

from larder.assistant.duckdb_sql import (
    DISTINCT_QUESTIONS,
    EMBEDDING_STATUS,
    SIMILAR_GUIDANCE,
)
from larder.plans.duckdb_sql import (
    DISTINCT_UPDATES,
    IS_PLAUSIBLE,
    MERGED_FACT,
    brand_mart_sql,
    current_products_sql,
    staging_sql,
    typed_records_sql,
)

STAGED_UPDATES = staging_sql(DISTINCT_UPDATES)
UPDATED_PRODUCTS = f"SELECT * EXCLUDE category_id FROM ({MERGED_FACT})"
BRAND_QUALITY_OF_UPDATES = brand_mart_sql(current_products_sql(STAGED_UPDATES))

DAILY_EDITS = f"""
SELECT last_modified_date, primary_country_en, count(*) AS edits_cnt, count(DISTINCT product_code) AS products_cnt,
    count(*) FILTER (landed_at > last_modified_ts + INTERVAL 24 HOUR) AS late_cnt, max(landed_at) AS last_landed_at
FROM ({staging_sql(DISTINCT_UPDATES, "landed_at")}) GROUP BY 1, 2"""

DELIVERY_QUALITY = f"""
WITH classed AS (
    SELECT source_path, record_id,
        CASE WHEN product_code IS NULL OR product_name IS NULL THEN 'incomplete'
            WHEN NOT {IS_PLAUSIBLE} THEN 'implausible'
            WHEN last_modified_ts IS NULL THEN 'undated' ELSE 'good' END AS class
    FROM ({typed_records_sql("product_updates")})
)
SELECT source_path, count(*) AS delivered_cnt, count(DISTINCT record_id) AS records_cnt,
    count(DISTINCT record_id) FILTER (class = 'incomplete') AS incomplete_cnt,
    count(DISTINCT record_id) FILTER (class = 'implausible') AS implausible_cnt,
    count(DISTINCT record_id) FILTER (class = 'undated') AS undated_cnt,
    count(DISTINCT record_id) FILTER (class = 'good') AS good_cnt, 4 * good_cnt < 3 * records_cnt AS alarm
FROM classed GROUP BY 1"""

QUESTION_MATCHES = f"""
SELECT question_id, asked_at,
    CASE WHEN entry_id IS NOT NULL THEN 'matched' WHEN {EMBEDDING_STATUS} = 'indexed' THEN 'no_match'
        ELSE 'unusable' END
        AS outcome,
    entry_id, similarity
FROM ({DISTINCT_QUESTIONS})
LEFT JOIN (FROM ({SIMILAR_GUIDANCE}) WHERE entry_kind = 'sql_pair' AND match_rank = 1) USING (question_id)"""
