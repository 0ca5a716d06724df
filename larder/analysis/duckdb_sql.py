"""DuckDB reference queries over the input tables, used by the tests to verify the exact analyses."""

from __future__ import annotations

from larder.plans.duckdb_sql import (
    CATEGORY_QUALITY,
    CURRENT_PRODUCTS,
    IS_PLAUSIBLE,
    NEWEST_FIRST,
    SHARE_AB,
    STAGING_ROWS,
    current_products_sql,
    staging_sql,
    trim_sql,
)


def _split_list_sql(text: str) -> str:
    return f"list_filter(list_transform(split(coalesce({text}, ''), ','), lambda p: {trim_sql('p')}), lambda p: p <> '')"


def _unicode_lower_sql(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's `lower` doesn't handle final sigma or dotted capital I."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\p{{L}})Σ($|\P{{L}})', '\1ς\2', 'g'))"


PRODUCT_HISTORY = f"""
WITH edits AS (
    SELECT product_code, last_modified_ts AS valid_from,
        struct_pack(brand_name, main_category_en, nutriscore_grade, sugars_100g, salt_100g) AS state
    FROM ({STAGING_ROWS}) WHERE last_modified_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code, last_modified_ts ORDER BY {NEWEST_FIRST}) = 1
), starts AS (
    FROM edits QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_code ORDER BY valid_from)
)
SELECT product_code, version_no, valid_from, valid_to, state.*
FROM (
    SELECT *, row_number() OVER in_time AS version_no, lead(valid_from) OVER in_time AS valid_to
    FROM starts WINDOW in_time AS (PARTITION BY product_code ORDER BY valid_from))"""

GRADE_TRANSITIONS = f"""
WITH versions AS ({PRODUCT_HISTORY})
SELECT a.nutriscore_grade AS from_grade, b.nutriscore_grade AS to_grade,
    CASE WHEN NOT regexp_full_match(from_grade || to_grade, '[A-E][A-E]') THEN 'unrated'
        WHEN to_grade < from_grade THEN 'better' ELSE 'worse' END AS direction,
    count(*) AS transitions_cnt, count(DISTINCT a.product_code) AS products_cnt,
    count(*) FILTER (isfinite(a.sugars_100g) AND isfinite(b.sugars_100g) AND b.sugars_100g < a.sugars_100g)
        AS less_sugar_cnt
FROM versions a JOIN versions b ON a.product_code = b.product_code AND b.version_no = a.version_no + 1
WHERE from_grade <> to_grade GROUP BY 1, 2"""

YEAR_END_SNAPSHOTS = f"""
SELECT snapshot_year::INT AS snapshot_year, main_category_en, count(*) AS products_cnt, {SHARE_AB},
    avg(sugars_100g) AS avg_sugars_100g
FROM (
    FROM ({STAGING_ROWS}) JOIN range(2020, 2026) years(snapshot_year) ON year(last_modified_ts) <= snapshot_year
    QUALIFY row_number() OVER (PARTITION BY snapshot_year, product_code ORDER BY {NEWEST_FIRST}) = 1
) WHERE {IS_PLAUSIBLE} GROUP BY 1, 2"""

QUALITY_CUBE = f"""
SELECT grouping(main_category_en, primary_country_en, nova_group)::INT AS rollup_level,
    main_category_en, primary_country_en, nova_group, count(*) AS products_cnt,
    count(DISTINCT brand_name) AS distinct_brands_cnt, {SHARE_AB}, avg(sugars_100g) AS avg_sugars_100g
FROM ({CURRENT_PRODUCTS}) GROUP BY CUBE (main_category_en, primary_country_en, nova_group) HAVING count(*) > 0"""

COUNTRY_AVAILABILITY = f"""
WITH listed AS (
    SELECT *, coalesce(nullif(list_distinct({_split_list_sql("countries_en")}), []), ['Unknown']) AS countries
    {current_products_sql(staging_sql("raw_products", "countries_en"))}
)
SELECT country, count(*) AS products_cnt, count(*) FILTER (country = primary_country_en) AS first_listed_cnt,
    count(*) FILTER (len(countries) = 1) AS exclusive_cnt, count(DISTINCT brand_name) AS distinct_brands_cnt, {SHARE_AB}
FROM (SELECT *, unnest(countries) AS country FROM listed) GROUP BY 1"""

BRAND_VS_CATEGORY = f"""
SELECT brand_name, count(*) AS products_cnt, {SHARE_AB}, avg(c.pct_nutriscore_ab) AS expected_pct_nutriscore_ab,
    avg(sugars_100g) AS avg_sugars_100g, avg(c.avg_sugars_100g) FILTER (sugars_100g IS NOT NULL) AS expected_sugars_100g
FROM ({CURRENT_PRODUCTS}) JOIN ({CATEGORY_QUALITY}) c USING (main_category_en) GROUP BY 1 HAVING count(*) >= 50"""

TOP_SCANNED_PRODUCTS = f"""
SELECT main_category_en,
    (row_number() OVER (PARTITION BY main_category_en ORDER BY unique_scans_n DESC, product_code))::INT AS scan_rank,
    product_code, product_name, brand_name, nutriscore_grade, unique_scans_n,
    100 * unique_scans_n::DOUBLE / sum(unique_scans_n) OVER (PARTITION BY main_category_en) AS pct_of_category_scans
FROM ({CURRENT_PRODUCTS}) WHERE unique_scans_n > 0 QUALIFY scan_rank <= 10"""

INGREDIENT_PROFILE = rf"""
WITH pieces AS (
    SELECT product_code, main_category_en, nutriscore_grade, nova_group,
        unnest(regexp_split_to_array(ingredients_text, '[,;.()]')) AS piece
    {CURRENT_PRODUCTS}
)
SELECT ingredient, count(*) AS products_cnt, count(DISTINCT main_category_en) AS categories_cnt, {SHARE_AB},
    avg(nova_group) AS avg_nova_group
FROM (SELECT DISTINCT * EXCLUDE piece, {_unicode_lower_sql(trim_sql("piece"))} AS ingredient FROM pieces)
WHERE regexp_matches(ingredient, '\p{{L}}') GROUP BY 1"""

CATEGORY_ANCESTORS = f"""
WITH RECURSIVE paths AS (SELECT DISTINCT {_split_list_sql("categories_en")} AS path FROM raw_products),
links AS (SELECT DISTINCT unnest(path[2:]) AS child, unnest(path[:-2]) AS parent FROM paths WHERE len(path) > 1),
reached(category, ancestor, hops) USING KEY (category, ancestor) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.category, l.parent, r.hops + 1 FROM reached r JOIN links l ON l.child = r.ancestor
    ANTI JOIN recurring.reached known ON known.category = r.category AND known.ancestor = l.parent
)
FROM reached WHERE category <> ancestor"""

CATEGORY_ROLLUP_QUALITY = f"""
WITH above AS (SELECT category AS main_category_en, list(ancestor) AS ancestors FROM ({CATEGORY_ANCESTORS}) GROUP BY 1)
SELECT category, count(*) AS products_cnt, count(DISTINCT main_category_en) AS categories_cnt, {SHARE_AB},
    avg(sugars_100g) AS avg_sugars_100g
FROM (
    SELECT *, unnest(list_append(ancestors, main_category_en)) AS category
    FROM ({CURRENT_PRODUCTS}) LEFT JOIN above USING (main_category_en)
) GROUP BY 1"""


def _connected_components_sql(nodes: str, edges: str) -> str:
    return f"""
    smallest(node, label) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM {nodes}
        UNION ALL
        SELECT l.b, min(s.label) FROM smallest s JOIN {edges} l ON l.a = s.node
        JOIN recurring.smallest known ON known.node = l.b AND s.label < known.label GROUP BY 1)"""


BRAND_FAMILIES = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT product_code, {_unicode_lower_sql("piece")} AS node
    FROM (SELECT product_code, unnest({_split_list_sql("brand_name")}) AS piece FROM ({CURRENT_PRODUCTS})
    WHERE brand_name <> 'Unknown')
), links AS (SELECT DISTINCT x.node AS a, y.node AS b FROM mentions x JOIN mentions y USING (product_code)),
{_connected_components_sql("mentions", "links")},
families AS (
    SELECT label, count(DISTINCT node) AS family_brands_cnt, count(DISTINCT product_code) AS family_products_cnt
    FROM mentions JOIN smallest USING (node) GROUP BY 1)
SELECT node AS brand, label AS family, family_brands_cnt, count(*) AS products_cnt, family_products_cnt
FROM mentions JOIN smallest USING (node) JOIN families USING (label) GROUP BY ALL"""

DUPLICATE_PRODUCT_GROUPS = f"""
WITH RECURSIVE items AS (
    SELECT product_code AS node, last_modified_ts, ltrim(product_code, '0') AS bare, {_unicode_lower_sql("product_name")} AS name,
        {_unicode_lower_sql("nullif(brand_name, 'Unknown')")} AS brand, energy_kcal_100g AS energy
    {CURRENT_PRODUCTS}
), links AS (
    SELECT x.node AS a, y.node AS b FROM items x JOIN items y USING (bare)
    UNION SELECT x.node, y.node FROM items x JOIN items y USING (name, brand, energy)
), {_connected_components_sql("items", "links")}
SELECT node AS product_code, label AS group_code, count(*) OVER (PARTITION BY label) AS group_size,
    row_number() OVER (PARTITION BY label ORDER BY last_modified_ts DESC NULLS LAST, node) = 1 AS is_survivor
FROM items JOIN smallest USING (node) QUALIFY group_size > 1"""
