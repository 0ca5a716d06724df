"""The category, brand and country marts over current products.

Shares are full-precision fractions. Pass `share_scale` to round them to that many decimals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import (
    distinct_count,
    means_of,
    pct_nutriscore_ab,
    products_cnt,
    share_of,
)
from larder.plans.catalog import BRAND_MART, CATEGORY_MART, COUNTRY_MART
from larder.plans.warehouse import Warehouse
from larder.runtime import union_by_name
from larder.sources.tables import TableSpec


def mart_category_quality(
    products: DataFrame, share_scale: int | None = None
) -> DataFrame:
    """Aggregate product count, distinct brand count and nutrition metrics by category."""
    return products.groupBy("main_category_en").agg(
        products_cnt(),
        distinct_count("brand_name").alias("distinct_brands_cnt"),
        pct_nutriscore_ab(share_scale),
        *means_of(
            "nutriscore_score",
            "energy_kcal_100g",
            "sugars_100g",
            "salt_100g",
            "additives_n",
        ),
    )


def mart_brand_quality(
    products: DataFrame, share_scale: int | None = None
) -> DataFrame:
    """Aggregate product count, distinct category count, nutrition and additive metrics by brand.

    A comma-separated list of brands is treated as a single brand.
    """
    return products.groupBy("brand_name").agg(
        products_cnt(),
        distinct_count("main_category_en").alias("categories_cnt"),
        pct_nutriscore_ab(share_scale),
        *means_of("nutriscore_score", "energy_kcal_100g", "sugars_100g", "additives_n"),
        share_of(F.col("additives_n") > 0, share_scale).alias("pct_with_additives"),
    )


def mart_country_profile(
    products: DataFrame, share_scale: int | None = None
) -> DataFrame:
    """Aggregate product and brand counts, NOVA group and nutrition metrics by first-listed country."""
    return products.groupBy("primary_country_en").agg(
        products_cnt(),
        distinct_count("brand_name").alias("distinct_brands_cnt"),
        pct_nutriscore_ab(share_scale),
        *means_of("nova_group", "energy_kcal_100g", "sugars_100g", "salt_100g"),
        share_of(F.col("no_nutrition_data"), share_scale).alias(
            "pct_without_nutrition_data"
        ),
    )


@dataclass(frozen=True)
class MartSpec:
    """Definition of a mart, used by jobs that process all marts generically."""

    label: str
    table: TableSpec
    key: str
    distinct_measure: str
    distinct_of: str
    build: Callable[[DataFrame], DataFrame]


CATEGORIES = MartSpec(
    "category",
    CATEGORY_MART,
    "main_category_en",
    "distinct_brands_cnt",
    "brand_name",
    mart_category_quality,
)
BRANDS = MartSpec(
    "brand",
    BRAND_MART,
    "brand_name",
    "categories_cnt",
    "main_category_en",
    mart_brand_quality,
)
COUNTRIES = MartSpec(
    "country",
    COUNTRY_MART,
    "primary_country_en",
    "distinct_brands_cnt",
    "brand_name",
    mart_country_profile,
)
MARTS = (CATEGORIES, BRANDS, COUNTRIES)


def union_marts(warehouse: Warehouse) -> DataFrame:
    """Union the three stored marts, keeping only their common measures."""
    return union_by_name(
        warehouse[mart.table]
        .read()
        .select(
            F.lit(mart.label).alias("mart"),
            F.col(mart.key).alias("group_name"),
            "products_cnt",
            F.col(mart.distinct_measure).alias("distinct_cnt"),
            "pct_nutriscore_ab",
            "avg_energy_kcal_100g",
            "avg_sugars_100g",
        )
        for mart in MARTS
    )
