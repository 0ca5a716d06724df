"""Audits that detect anomalies in current products that passed the range filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.barcodes import barcode_status, to_gtin14
from larder.functions.numbers import is_finite
from larder.operators.joins import lookup_join
from larder.operators.order_statistics import values_at_ranks
from larder.runtime import materialize
from larder.schemas import HEADLINE_NUTRIENTS, UNKNOWN_LABEL

# Maps each rule name to (component nutrient, total nutrient that it must not exceed).
PART_OF_RULES = {
    "sugars_over_carbohydrates": ("sugars_100g", "carbohydrates_100g"),
    "saturated_over_fat": ("saturated_fat_100g", "fat_100g"),
    "sodium_over_salt": ("sodium_100g", "salt_100g"),
}

_CELLS_PER_UNIT = 16


def check_nutrient_consistency(products: DataFrame) -> DataFrame:
    """Return one row per product and violation: a component exceeds its total, or macronutrients exceed 100 g."""
    fat, carbohydrates, proteins = map(
        F.col, ("fat_100g", "carbohydrates_100g", "proteins_100g")
    )
    rules = [
        (name, F.col(component), F.col(total), is_finite(component) & is_finite(total))
        for name, (component, total) in PART_OF_RULES.items()
    ]
    has_finite_macros = is_finite(fat) & is_finite(carbohydrates) & is_finite(proteins)
    rules.append(
        (
            "mass_over_100",
            fat + carbohydrates + proteins,
            F.lit(100.0),
            has_finite_macros,
        )
    )
    checks = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.when(applies, observed).alias("observed"),
            allowed.alias("allowed"),
        )
        for name, observed, allowed, applies in rules
    )
    return products.select("product_code", F.inline(F.array(*checks))).filter(
        F.col("observed") > F.col("allowed")
    )


def find_nutrient_outliers(
    products: DataFrame, min_values: int = 30, iqr_factor: float = 3.0
) -> DataFrame:
    """Return values more than `iqr_factor` interquartile ranges outside their category's exact quartiles."""
    group_keys = ["main_category_en", "nutrient"]
    id_columns = ["product_code", "main_category_en"]
    categorized_df = products.filter(F.col("main_category_en") != UNKNOWN_LABEL).select(
        *id_columns, *HEADLINE_NUTRIENTS
    )
    amounts_df = (
        materialize(categorized_df)
        .unpivot(id_columns, None, "nutrient", "amount")
        .dropna(subset="amount")
    )
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    ranks = {"q1": F.ceil(F.col("n") / 4), "q3": F.ceil(3 * F.col("n") / 4)}
    bucket = F.floor(amount * _CELLS_PER_UNIT)
    quartiles_df = values_at_ranks(
        amounts_df, group_keys, "amount", bucket, ranks, spread_by="product_code"
    )
    valid_quartiles_df = materialize(
        quartiles_df.filter((F.col("n") >= min_values) & (q1 < q3))
    )
    side = F.when(amount < q1 - iqr_factor * (q3 - q1), "low").when(
        amount > q3 + iqr_factor * (q3 - q1), "high"
    )
    return (
        lookup_join(
            amounts_df,
            valid_quartiles_df,
            group_keys,
            "inner",
            spread_by="product_code",
        )
        .select(
            "product_code",
            "nutrient",
            "main_category_en",
            amount,
            q1,
            q3,
            side.alias("side"),
        )
        .filter(F.col("side").isNotNull())
    )


def audit_barcodes(products: DataFrame) -> DataFrame:
    """Return each product's barcode status and, if valid, its GTIN-14 and the number of products sharing it."""
    code = F.col("product_code")
    gtin14 = F.col("gtin14")
    # Partition invalid barcodes by their own code; a shared null key would skew them all into one task.
    variant_count = F.count("*").over(Window.partitionBy(F.coalesce(gtin14, code)))
    return (
        products.select(code, barcode_status(code).alias("status"))
        .withColumn("gtin14", F.when(F.col("status") == "valid", to_gtin14(code)))
        .withColumn("spellings_cnt", F.when(gtin14.isNotNull(), variant_count))
    )
