"""DuckDB reference queries over the input tables, used to test the assistant jobs that have exact results."""

from __future__ import annotations

from larder.plans.duckdb_sql import BRAND_QUALITY
from larder.reports import duckdb_sql as reports

DISTINCT_QUESTIONS = "SELECT DISTINCT ON (question_id) * FROM assistant_questions"

EMBEDDING_STATUS = """
CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 1024 THEN 'wrong_size'
    WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 1024 THEN 'not_finite'
    WHEN list_min(embedding) = 0 AND list_max(embedding) = 0 THEN 'zero' ELSE 'indexed' END"""


def similarity_sql(entry_kinds: str) -> str:
    """Build SQL for the cosine similarity of each valid question to each valid entry of the given kinds."""
    return f"""
    WITH asked AS MATERIALIZED (
        SELECT question_id, embedding::DOUBLE[] AS vector FROM ({DISTINCT_QUESTIONS})
        WHERE {EMBEDDING_STATUS} = 'indexed'
    ), stored AS MATERIALIZED (
        SELECT entry_id, entry_kind, table_name, column_name, embedding::DOUBLE[] AS vector FROM assistant_entries
        WHERE entry_kind IN ({entry_kinds}) AND {EMBEDDING_STATUS} = 'indexed'
    )
    SELECT question_id, stored.* EXCLUDE vector,
        round(list_cosine_similarity(asked.vector, stored.vector), 6) AS similarity
    FROM asked, stored"""


def _match_rank_sql(partition_keys: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_keys} ORDER BY similarity DESC, entry_id))::INT AS match_rank"


INDEX_STATUSES = f"""
SELECT origin, item_id, collection, {EMBEDDING_STATUS} AS status, len(embedding)::INT AS dimensions,
    CASE status WHEN 'indexed' THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE ** 2))) END
        AS vector_norm
FROM (
    SELECT 'entry' AS origin, entry_id AS item_id, entry_kind AS collection, embedding FROM assistant_entries
    UNION ALL SELECT 'question', question_id, 'past_question', embedding FROM ({DISTINCT_QUESTIONS}))"""

SIMILAR_TABLES = f"""
SELECT question_id, entry_id, table_name, {_match_rank_sql("question_id")}, similarity
FROM ({similarity_sql("'table'")}) QUALIFY match_rank <= 10"""

SIMILAR_COLUMNS = f"""
SELECT question_id, entry_id, table_name, column_name, {_match_rank_sql("question_id")}, similarity
FROM ({similarity_sql("'column'")}) SEMI JOIN ({SIMILAR_TABLES}) USING (question_id, table_name) QUALIFY match_rank <= 100"""

SIMILAR_GUIDANCE = f"""
SELECT question_id, entry_id, entry_kind, {_match_rank_sql("question_id, entry_kind")}, similarity
FROM ({similarity_sql("'sql_pair', 'instruction'")}) WHERE similarity >= 0.7 QUALIFY match_rank <= 10"""

_LEAST_SUGARY_BRANDS = f"""
SELECT brand_name, products_cnt, avg_sugars_100g, avg_energy_kcal_100g FROM ({BRAND_QUALITY})
WHERE products_cnt >= 50 ORDER BY avg_sugars_100g NULLS LAST, brand_name LIMIT 5"""


def _report_cells_sql(
    question_no: int, report_sql: str, group_expr: str, order_by: str | None = None
) -> str:
    rank_expr = (
        f"row_number() OVER (ORDER BY {order_by} NULLS LAST, {group_expr})"
        if order_by
        else "NULL"
    )
    return f"""
    SELECT {question_no} AS question_no, group_name, measure, answer_rank::INT AS answer_rank, value
    FROM (SELECT {group_expr} AS group_name, {rank_expr} AS answer_rank, COLUMNS('_cnt$|^pct_|^avg_')::DOUBLE FROM ({report_sql}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (group_name, answer_rank))))"""


_GRADE_ORDER_BY = "pct_nutriscore_ab DESC, products_cnt DESC"

GOLD_ANSWERS = " UNION ALL ".join(
    [
        _report_cells_sql(
            1, reports.GOLD_TOP_CATEGORIES, "main_category_en", "products_cnt DESC"
        ),
        _report_cells_sql(
            2, reports.GOLD_HEALTHIEST_CATEGORIES, "main_category_en", _GRADE_ORDER_BY
        ),
        _report_cells_sql(
            3, reports.GOLD_SUGARIEST_BRANDS, "brand_name", "avg_sugars_100g DESC"
        ),
        _report_cells_sql(
            4, reports.GOLD_BEST_COUNTRIES, "primary_country_en", _GRADE_ORDER_BY
        ),
        _report_cells_sql(5, reports.GRADE_DISTRIBUTION, "nutriscore_grade"),
        _report_cells_sql(
            6, reports.NOVA_GRADE_MATRIX, "concat(nova_group, '/', nutriscore_grade)"
        ),
        _report_cells_sql(7, _LEAST_SUGARY_BRANDS, "brand_name", "avg_sugars_100g"),
    ]
)
