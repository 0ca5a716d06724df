"""The Nutri-Score and category dimensions, and the fact table of current products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.filters import Ranges, filter_plausible
from larder.operators.joins import fits_broadcast, lookup_join, split_by_bloom_filter
from larder.operators.ranking import group_count, latest_per_key, add_surrogate_key
from larder.plans.catalog import DIM_NUTRISCORE, FACT
from larder.schemas import FACT_COLUMNS, PLAUSIBLE_RANGES
from larder.sources.tables import sql_text

# Sort key for a product's records: greater values mean a newer version.
VERSION_ORDER = ("last_modified_ts", "source_path", "record_id")

# Each nutrition grade with its label and its severity rank.
GRADE_LABELS = (
    ("A", "Best nutritional quality", 1),
    ("B", "Good nutritional quality", 2),
    ("C", "Average nutritional quality", 3),
    ("D", "Low nutritional quality", 4),
    ("E", "Worst nutritional quality", 5),
    ("UNKNOWN", "Grade unavailable in source", 99),
)


def dim_nutriscore(spark: SparkSession) -> DataFrame:
    """Build the static dimension of six nutrition grades."""
    values_sql = ", ".join(
        f"({sql_text(grade)}, {sql_text(label)}, {rank})"
        for grade, label, rank in GRADE_LABELS
    )
    return spark.sql(f"VALUES {values_sql}").toDF(*DIM_NUTRISCORE.columns).coalesce(1)


def grade_coverage(grades: DataFrame, products: DataFrame) -> DataFrame:
    """Count products per grade, including grades with no products and grades missing from the dimension."""
    counts = group_count(products, "nutriscore_grade")
    return grades.join(counts, "nutriscore_grade", "full").withColumn(
        "products_cnt", F.zeroifnull("products_cnt")
    )


def dim_main_category(staging: DataFrame) -> DataFrame:
    """Build the category dimension, with surrogate keys in name order and a staging row count per category."""
    counts = group_count(staging, "main_category_en", name="source_rows")
    return add_surrogate_key(counts, ["main_category_en"], "category_id")


def latest_versions(staging: DataFrame) -> DataFrame:
    """Return the latest staging row per product code, without applying plausibility checks."""
    return latest_per_key(staging, ["product_code"], VERSION_ORDER)


def current_products(
    staging: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return the latest version per product code if it is plausible, with no fallback to older versions."""
    return filter_plausible(latest_versions(staging), ranges)


def attach_category_id(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up each product's `category_id` in the dimension and select the fact table's columns."""
    category_keys = categories.select("main_category_en", "category_id")
    joined_df = lookup_join(
        products, category_keys, ["main_category_en"], "left", spread_by="product_code"
    )
    return joined_df.selectExpr(*FACT_COLUMNS)


def fact_products_current(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the fact table of current products."""
    return attach_category_id(current_products(staging), categories)


def build_clustered_fact(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the same rows as `fact_products_current` from the stored staging table, clustered for writing.

    A record with a unique code is already the latest and clustered by month, so only duplicate codes need a shuffle.
    """
    if not fits_broadcast(categories):
        return FACT.cluster(fact_products_current(staging, categories))
    duplicate_codes = (
        group_count(staging, "product_code", name="records")
        .filter("records > 1")
        .drop("records")
    )
    possible_duplicates, unique_records = split_by_bloom_filter(
        staging, duplicate_codes
    )
    unique_fact_rows = attach_category_id(
        filter_plausible(unique_records, PLAUSIBLE_RANGES), categories
    )
    return unique_fact_rows.unionByName(
        FACT.cluster(fact_products_current(possible_duplicates, categories))
    )
