"""Column names and types for the raw, staging and fact layers. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping

NUTRIENT_COLUMNS = (
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
)
HEADLINE_NUTRIENTS = ("energy_kcal_100g", "sugars_100g", "salt_100g")

# The 36 string columns of a raw record, in the column order of the landed CSV files.
RAW_COLUMNS = (
    "product_code",
    "product_url",
    "last_modified_datetime",
    "product_name",
    "abbreviated_product_name",
    "generic_name",
    "quantity_text",
    "brands",
    "brands_en",
    "categories_en",
    "countries_en",
    "ingredients_text",
    "serving_size",
    "serving_quantity",
    "no_nutrition_data",
    "additives_n",
    "nutriscore_score",
    "nutriscore_grade",
    "nova_group",
    "pnns_groups_1",
    "pnns_groups_2",
    "food_groups_en",
    "environmental_score_score",
    "environmental_score_grade",
    "main_category_en",
    "completeness",
    "unique_scans_n",
    *NUTRIENT_COLUMNS,
)

# Maps each raw column to its name in the dump header. Five names differ.
DUMP_COLUMN_MAPPING = {name: name for name in RAW_COLUMNS} | {
    "product_code": "code",
    "product_url": "url",
    "quantity_text": "quantity",
    "energy_kcal_100g": "energy-kcal_100g",
    "saturated_fat_100g": "saturated-fat_100g",
}

# Raw columns that are cast to numeric types in staging.
NUMERIC_COLUMNS = {
    "nutriscore_score": "int",
    "nova_group": "int",
    "additives_n": "int",
    "unique_scans_n": "bigint",
    **dict.fromkeys(NUTRIENT_COLUMNS, "double"),
    "serving_quantity": "double",
    "completeness": "double",
    "environmental_score_score": "double",
}

# Inclusive (min, max) bounds for plausible product values.
PLAUSIBLE_RANGES = {
    "energy_kcal_100g": (0, 9000),
    "sugars_100g": (0, 100),
    "salt_100g": (0, 100),
    "nova_group": (1, 4),
}

_IDENTIFYING_COLUMNS = {
    "product_code": "string",
    "product_name": "string",
    "brand_name": "string",
}

# Schema of a cleaned product version, shared by the staging and fact tables.
PRODUCT_COLUMNS = {
    **_IDENTIFYING_COLUMNS,
    "main_category_en": "string",
    "primary_country_en": "string",
    "nutriscore_grade": "string",
    "nutriscore_score": "int",
    "nova_group": "int",
    **dict.fromkeys(NUTRIENT_COLUMNS, "double"),
    "additives_n": "int",
    "ingredients_text": "string",
    "serving_quantity": "double",
    "completeness": "double",
    "unique_scans_n": "bigint",
    "environmental_score_grade": "string",
    "environmental_score_score": "double",
    "no_nutrition_data": "boolean",
    "last_modified_ts": "timestamp_ntz",
    "last_modified_date": "date",
    "last_modified_month": "date",
}

# Record lineage: the source file and an ID that increases with the record's position in that file.
LINEAGE_COLUMNS = {"source_path": "string", "record_id": "bigint"}

STAGING_COLUMNS = PRODUCT_COLUMNS | LINEAGE_COLUMNS
FACT_COLUMNS = _IDENTIFYING_COLUMNS | {"category_id": "bigint"} | PRODUCT_COLUMNS

UNKNOWN_LABEL = "Unknown"
UNKNOWN_GRADE = "UNKNOWN"
GRADES = ("A", "B", "C", "D", "E")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
