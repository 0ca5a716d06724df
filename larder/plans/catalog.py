"""Curated table definitions, including the catalog comments used by analysts and the assistant."""

from __future__ import annotations

from larder.schemas import FACT_COLUMNS, STAGING_COLUMNS
from larder.sources.tables import TableSpec

MONTH_COLUMN = "last_modified_month"

_MEASURE_COMMENTS = {
    "products_cnt": "Number of current products in the group.",
    "distinct_brands_cnt": "Number of different brand names in the group; 'Unknown' is one of them.",
    "categories_cnt": "Number of different categories in the group; 'Unknown' is one of them.",
    "pct_nutriscore_ab": "Fraction (0 to 1) of all the group's products that are graded A or B.",
    "pct_with_additives": "Fraction (0 to 1) of all the group's products that list an additive.",
    "pct_without_nutrition_data": "Fraction (0 to 1) of all the group's products flagged as lacking nutrition facts.",
    "avg_nutriscore_score": "Mean nutrition score where known; lower is healthier.",
    "avg_nova_group": "Mean processing level (1 to 4) where known.",
    "avg_energy_kcal_100g": "Mean kilocalories in 100 g where known.",
    "avg_sugars_100g": "Mean grams of sugar in 100 g where known.",
    "avg_salt_100g": "Mean grams of salt in 100 g where known.",
    "avg_additives_n": "Mean number of additives where known.",
}


def _build_mart_spec(
    name: str, comment: str, group_key: str, *measures: str
) -> TableSpec:
    columns = {group_key: "string"} | {
        measure: "bigint" if measure.endswith("_cnt") else "double"
        for measure in measures
    }
    column_comments = {measure: _MEASURE_COMMENTS[measure] for measure in measures}
    return TableSpec(name, "marts", columns, comment, column_comments=column_comments)


STAGING = TableSpec(
    "products_stg",
    "stg",
    STAGING_COLUMNS,
    "Every raw record that has a code and a name, cleaned and typed. All versions of a product stay.",
    partition_by=MONTH_COLUMN,
)

MERGED_UPDATES = TableSpec(
    "product_updates_stg",
    "stg",
    STAGING_COLUMNS,
    "The staged records of all merged deliveries, each once, kept to merge them again after a rebuild.",
)

CURRENT_VERSIONS = TableSpec(
    "standing_versions",
    "stg",
    {
        "product_code": "string",
        "version": "struct<last_modified_ts:timestamp_ntz,source_path:string,is_update:boolean,record_id:bigint>",
    },
    "The version that a delivered record must beat, also for products that an implausible version removed.",
)

LANDING_RUNS = TableSpec(
    "landing_runs",
    "stg",
    {
        "run_no": "int",
        "ended_at_utc": "timestamp_ntz",
        "load_mode": "string",
        "source": "string",
        "row_limit": "bigint",
        "status": "string",
        "rows_written": "bigint",
        "reason": "string",
    },
    "Every attempt to land dumps, and whether it built a landing, reused one or was refused.",
)

DIM_NUTRISCORE = TableSpec(
    "dim_nutriscore",
    "marts",
    {
        "nutriscore_grade": "string",
        "nutriscore_label": "string",
        "severity_rank": "int",
    },
    "What each nutrition grade means, and how grades sort from best to worst.",
)

DIM_CATEGORY = TableSpec(
    "dim_main_category",
    "marts",
    {"category_id": "bigint", "main_category_en": "string", "source_rows": "bigint"},
    "A key for every category seen in staging, and how many staged records name it.",
)

FACT = TableSpec(
    "fact_products_current",
    "marts",
    FACT_COLUMNS,
    "Each product as it was last edited, unless that version holds impossible values.",
    partition_by=MONTH_COLUMN,
    column_comments={
        "product_code": "The barcode, which identifies the product. Leading zeros are significant.",
        "last_modified_date": "Day of the latest edit; 1970-01-01 stands for an unknown day.",
        "last_modified_month": "First day of that edit's month. Filter on it to skip partitions.",
        "nutriscore_grade": "Nutrition grade from A (best) to E, UNKNOWN, or whatever else the source gave.",
        "nova_group": "How processed the food is, from 1 (hardly) to 4 (ultra-processed).",
        "energy_kcal_100g": "Kilocalories in 100 g, from 0 to 9000.",
        "sugars_100g": "Grams of sugar in 100 g.",
        "salt_100g": "Grams of salt in 100 g.",
    },
)

CATEGORY_MART = _build_mart_spec(
    "mart_category_quality",
    "How many current products each category has, and how healthy they are.",
    "main_category_en",
    "products_cnt",
    "distinct_brands_cnt",
    "pct_nutriscore_ab",
    "avg_nutriscore_score",
    "avg_energy_kcal_100g",
    "avg_sugars_100g",
    "avg_salt_100g",
    "avg_additives_n",
)

BRAND_MART = _build_mart_spec(
    "mart_brand_quality",
    "How large and varied each brand's range is, and how healthy.",
    "brand_name",
    "products_cnt",
    "categories_cnt",
    "pct_nutriscore_ab",
    "avg_nutriscore_score",
    "avg_energy_kcal_100g",
    "avg_sugars_100g",
    "avg_additives_n",
    "pct_with_additives",
)

COUNTRY_MART = _build_mart_spec(
    "mart_country_profile",
    "Grades, processing and nutrients of the products that list each country first.",
    "primary_country_en",
    "products_cnt",
    "distinct_brands_cnt",
    "pct_nutriscore_ab",
    "avg_nova_group",
    "avg_energy_kcal_100g",
    "avg_sugars_100g",
    "avg_salt_100g",
    "pct_without_nutrition_data",
)

MART_TABLES = (CATEGORY_MART, BRAND_MART, COUNTRY_MART)
ANALYST_TABLES = (DIM_NUTRISCORE, DIM_CATEGORY, FACT, *MART_TABLES)
CURATED_TABLES = (STAGING, *ANALYST_TABLES)
