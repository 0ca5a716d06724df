"""Drill-down aggregations over the current products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import (
    distinct_count,
    is_nutriscore_ab,
    means_of,
    pct_nutriscore_ab,
    products_cnt,
)
from larder.functions.text import list_items, trim
from larder.operators.filters import filter_min_support
from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.reports.business import MIN_BRAND_PRODUCTS
from larder.runtime import materialize
from larder.schemas import UNKNOWN_LABEL

CUBE_DIMENSIONS = ("main_category_en", "primary_country_en", "nova_group")


def compute_subtotals(products: DataFrame, *keys: str) -> DataFrame:
    """Compute additive subtotals per key, which `rollup_measures` can aggregate to any coarser grain."""
    return products.groupBy(*keys).agg(
        F.count("*").alias("products"),
        F.count_if(is_nutriscore_ab()).alias("well_graded"),
        F.count("sugars_100g").alias("sugar_values"),
        F.sum("sugars_100g").alias("sugar_total"),
    )


def rollup_measures() -> tuple[Column, Column, Column]:
    """Return product count, A/B share and mean sugar as aggregates over `compute_subtotals` output."""
    return (
        F.sum("products").alias("products_cnt"),
        (F.sum("well_graded") / F.sum("products")).alias("pct_nutriscore_ab"),
        F.try_divide(F.sum("sugar_total"), F.sum("sugar_values")).alias(
            "avg_sugars_100g"
        ),
    )


def build_quality_cube(products: DataFrame) -> DataFrame:
    """Build a cube of the mart measures over category, country and processing level.

    `rollup_level` is a bitmask of the rolled-up dimensions. Products are pre-aggregated, so the
    cube's eightfold row expansion applies only to subtotals.
    """
    product_count, ab_share, avg_sugar = rollup_measures()
    cube = (
        compute_subtotals(products, *CUBE_DIMENSIONS, "brand_name")
        .cube(*CUBE_DIMENSIONS)
        .agg(
            product_count,
            distinct_count("brand_name").alias("distinct_brands_cnt"),
            ab_share,
            avg_sugar,
            F.grouping_id().cast("int").alias("rollup_level"),
        )
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def build_category_rollup_quality(
    products: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Compute the mart measures for each category, including all its descendants in `ancestors`."""
    direct = materialize(
        compute_subtotals(products, "main_category_en").withColumnRenamed(
            "main_category_en", "category"
        )
    )
    inherited = direct.join(ancestors, "category").select(
        F.col("ancestor").alias("category"), *direct.columns[1:]
    )
    product_count, ab_share, avg_sugar = rollup_measures()
    return (
        direct.union(inherited)
        .groupBy("category")
        .agg(product_count, F.count("*").alias("categories_cnt"), ab_share, avg_sugar)
    )


def build_country_availability(products: DataFrame) -> DataFrame:
    """Aggregate products by every country they list. `products` must include the raw `countries_en` column."""
    with_countries = products.withColumn(
        "countries", F.array_distinct(list_items("countries_en"))
    )
    exploded = with_countries.withColumn(
        "country", F.explode_outer("countries")
    ).fillna({"country": UNKNOWN_LABEL})
    return exploded.groupBy("country").agg(
        products_cnt(),
        F.count_if(F.col("primary_country_en") == F.col("country")).alias(
            "first_listed_cnt"
        ),
        F.count_if(F.size("countries") <= 1).alias("exclusive_cnt"),
        distinct_count("brand_name").alias("distinct_brands_cnt"),
        pct_nutriscore_ab(),
    )


def compare_brands_to_categories(
    products: DataFrame, support: int = MIN_BRAND_PRODUCTS
) -> DataFrame:
    """Compare A/B share and mean sugar to category-weighted baselines for brands with at least `support` products."""
    product_count, ab_share, avg_sugar = rollup_measures()
    subtotals = materialize(
        compute_subtotals(products, "brand_name", "main_category_en")
    )
    baselines = subtotals.groupBy("main_category_en").agg(
        ab_share.alias("usual_share"), avg_sugar.alias("usual_sugar")
    )

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col)
        )

    brands = (
        lookup_join(
            subtotals,
            materialize(baselines),
            ["main_category_en"],
            "inner",
            spread_by="brand_name",
        )
        .groupBy("brand_name")
        .agg(
            product_count,
            ab_share,
            weighted_mean("usual_share", "products").alias(
                "expected_pct_nutriscore_ab"
            ),
            avg_sugar,
            weighted_mean("usual_sugar", "sugar_values").alias("expected_sugars_100g"),
        )
    )
    return filter_min_support(brands, support)


def get_top_scanned_per_category(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most scanned products per category, with their percentage of the category's scans."""
    output_cols = [
        "product_code",
        "product_name",
        "brand_name",
        "nutriscore_grade",
        "unique_scans_n",
    ]
    scanned = materialize(
        products.filter(F.col("unique_scans_n") > 0).select(
            "main_category_en", *output_cols
        )
    )
    top_products = top_k_per_key(
        scanned,
        ["main_category_en"],
        [F.desc("unique_scans_n"), "product_code"],
        k,
        "scan_rank",
    )
    # Sum as double: scan counts aren't range-checked, so their total could overflow a bigint.
    totals = scanned.groupBy("main_category_en").agg(
        F.sum(F.col("unique_scans_n").cast("double")).alias("scans")
    )
    percentage = (100.0 * F.col("unique_scans_n") / F.col("scans")).alias(
        "pct_of_category_scans"
    )
    return top_products.join(totals, "main_category_en").select(
        "main_category_en", "scan_rank", *output_cols, percentage
    )


def build_ingredient_profile(products: DataFrame) -> DataFrame:
    """Build a mart keyed by ingredient: any ingredient list token containing a letter, counted once per product."""
    tokens = F.transform(
        F.split("ingredients_text", "[,;.()]"), lambda token: F.lower(trim(token))
    )
    return (
        products.withColumn("ingredient", F.explode(F.array_distinct(tokens)))
        .filter(F.col("ingredient").rlike(r"\p{L}"))
        .groupBy("ingredient")
        .agg(
            products_cnt(),
            distinct_count("main_category_en").alias("categories_cnt"),
            pct_nutriscore_ab(),
            *means_of("nova_group"),
        )
    )
