"""The nineteen post-load acceptance checks. They report metrics and do not fail the run.

All checks on a table are computed in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import violation_count
from larder.functions.text import is_blank
from larder.plans.catalog import (
    BRAND_MART,
    CATEGORY_MART,
    COUNTRY_MART,
    FACT,
    MONTH_COLUMN,
    STAGING,
)
from larder.plans.warehouse import Warehouse
from larder.runtime import create_empty_df, union_by_name
from larder.schemas import RAW_COLUMNS
from larder.sources.inputs import INPUT_SCHEMAS

_RESULT_COLUMNS = {
    "passed": "boolean",
    "value": "bigint",
    "min_last_modified_date": "date",
    "max_last_modified_date": "date",
}


def _build_check(name: str, **results: Column) -> Column:
    fields = (
        results.get(column, F.lit(None)).cast(dtype).alias(column)
        for column, dtype in _RESULT_COLUMNS.items()
    )
    return F.struct(F.lit(name).alias("check_name"), *fields)


def _row_count_check(name: str) -> Column:
    return _build_check(name, value=F.count("*"))


def _violation_check(name: str, condition: Column) -> Column:
    return _build_check(name, value=violation_count(condition))


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.select(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _date_range(column: str) -> dict[str, Column]:
    return {f"min_{column}": F.min(column), f"max_{column}": F.max(column)}


def summarize_table(df: DataFrame, date_column: str) -> DataFrame:
    """Return a table's row count and its earliest and latest dates."""
    bounds = (bound.alias(name) for name, bound in _date_range(date_column).items())
    return df.agg(F.count("*").alias("row_cnt"), *bounds)


def summarize_raw(warehouse: Warehouse) -> DataFrame:
    """Return `raw_rows` and `raw_chars` for the mode's current raw data, to detect a truncated or corrupt load."""
    try:
        raw_df = warehouse.read_raw()
    except LookupError:
        raw_df = create_empty_df(warehouse.spark, INPUT_SCHEMAS["raw_products"])
    char_count = F.sum(F.length(F.concat_ws("", *RAW_COLUMNS)))
    return raw_df.agg(
        F.count("*").alias("raw_rows"), F.zeroifnull(char_count).alias("raw_chars")
    )


def check_layers(warehouse: Warehouse) -> DataFrame:
    """Check that the catalog and all three schemas exist. Raw and curated tables share the session catalog."""
    catalog = warehouse.spark.catalog
    catalog_exists = catalog.currentCatalog() in {
        entry.name for entry in catalog.listCatalogs()
    }
    results = {
        "catalog_raw_exists": catalog_exists,
        "catalog_warehouse_exists": catalog_exists,
        "schema_raw_ext_exists": catalog.databaseExists(warehouse.schema("raw")),
        "schema_stg_exists": catalog.databaseExists(warehouse.schema("stg")),
        "schema_marts_exists": catalog.databaseExists(warehouse.schema("marts")),
    }
    checks = (
        _build_check(name, passed=F.lit(exists)) for name, exists in results.items()
    )
    return _run_checks(warehouse.spark.range(1, numPartitions=1), *checks)


def check_raw(raw_df: DataFrame) -> DataFrame:
    """Count all raw rows and those with a blank code or name. Staging keeps some of these using a fallback name."""
    return _run_checks(
        raw_df,
        _row_count_check("raw_products_count"),
        _violation_check(
            "raw_key_nulls", is_blank("product_code") | is_blank("product_name")
        ),
    )


def check_staging(staging_df: DataFrame) -> DataFrame:
    """Count all staging rows and those with a null modification date or partition month."""
    return _run_checks(
        staging_df,
        _row_count_check("stg_products_count"),
        _violation_check(
            "stg_last_modified_date_nulls", F.col("last_modified_date").isNull()
        ),
        _violation_check("stg_last_modified_month_nulls", F.col(MONTH_COLUMN).isNull()),
    )


def check_fact(fact_df: DataFrame) -> DataFrame:
    """Report the fact table's row count, blank product code count and date range."""
    return _run_checks(
        fact_df,
        _row_count_check("fact_products_count"),
        _violation_check("fact_product_code_nulls", is_blank("product_code")),
        _build_check("fact_date_range", **_date_range("last_modified_date")),
    )


def check_category_mart(mart_df: DataFrame) -> DataFrame:
    """Count all categories and those with a non-positive product count."""
    return _run_checks(
        mart_df,
        _row_count_check("mart_category_quality_count"),
        _violation_check(
            "mart_category_non_positive_products_rows", F.col("products_cnt") <= 0
        ),
    )


def check_brand_mart(mart_df: DataFrame) -> DataFrame:
    """Count all brands and those with a negative average sugar content."""
    return _run_checks(
        mart_df,
        _row_count_check("mart_brand_quality_count"),
        _violation_check(
            "mart_brand_negative_sugar_rows", F.col("avg_sugars_100g") < 0
        ),
    )


def check_country_mart(mart_df: DataFrame) -> DataFrame:
    """Count all countries and those with a non-positive product count."""
    return _run_checks(
        mart_df,
        _row_count_check("mart_country_profile_count"),
        _violation_check(
            "mart_country_negative_products_rows", F.col("products_cnt") <= 0
        ),
    )


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Register the raw table for the warehouse's mode and run all checks. Curated tables are not modified."""
    warehouse.create_layers()
    warehouse.register_raw()
    return union_by_name(
        [
            check_layers(warehouse),
            check_raw(warehouse.read_raw()),
            check_staging(warehouse[STAGING].read()),
            check_fact(warehouse[FACT].read()),
            check_category_mart(warehouse[CATEGORY_MART].read()),
            check_brand_mart(warehouse[BRAND_MART].read()),
            check_country_mart(warehouse[COUNTRY_MART].read()),
        ]
    )
