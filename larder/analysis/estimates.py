"""Approximate analyses using sketches and sampling, for when exact results aren't required.

Sketches are fixed-size and mergeable, so these jobs shuffle very little data regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.order_statistics import values_at_ranks
from larder.plans.catalog import MONTH_COLUMN
from larder.runtime import materialize
from larder.schemas import HEADLINE_NUTRIENTS

KEY_COLUMNS = ("product_code", "brand_name", "main_category_en", "primary_country_en")

# 2^13 registers give distinct counts a standard error of about 1%.
_HLL_BITS = 13
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 500
_MERGE_GROUPS = 256


def _merge_salt() -> Column:
    """Return a salt for two-stage sketch merging, so no task receives a sketch from every input file."""
    return F.spark_partition_id() % _MERGE_GROUPS


def _sketches(df: DataFrame, key: str, sketch_cols: Mapping[str, str]) -> DataFrame:
    """Compute `rows_cnt` and HLL sketches per key. `sketch_cols` maps output names to input columns."""
    partial_sketches = df.groupBy(key, _merge_salt()).agg(
        F.count("*").alias("rows_cnt"),
        *(
            F.hll_sketch_agg(column, _HLL_BITS).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    unions = (F.hll_union_agg(name).alias(name) for name in sketch_cols)
    return partial_sketches.groupBy(key).agg(
        F.sum("rows_cnt").alias("rows_cnt"), *unions
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)))


def approx_mart_distincts(staging: DataFrame) -> DataFrame:
    """Estimate distinct product, brand and category counts per country and overall."""
    sketch_cols = {
        "approx_products": "product_code",
        "approx_brands": "brand_name",
        "approx_categories": "main_category_en",
    }
    sketches = materialize(_sketches(staging, "primary_country_en", sketch_cols))
    countries = sketches.select(
        F.lit(False).alias("is_total"),
        "primary_country_en",
        "rows_cnt",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
    )
    total = sketches.agg(
        F.lit(True),
        F.lit(""),
        F.zeroifnull(F.sum("rows_cnt")),
        *map(_estimate_distinct_count, sketch_cols),
    )
    return countries.union(total)


def approx_rolling_edited_products(staging: DataFrame) -> DataFrame:
    """Count edits per month and estimate distinct products for the month and its trailing twelve months."""
    monthly = _sketches(
        staging.filter(F.col("last_modified_ts").isNotNull()),
        MONTH_COLUMN,
        {"codes": "product_code"},
    )
    is_same_month = F.col("age") == 0
    return (
        monthly.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months(MONTH_COLUMN, "age").alias(MONTH_COLUMN))
        .agg(
            F.max(F.when(is_same_month, F.col("rows_cnt"))).alias("edits_cnt"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("codes"))).alias(
                "approx_products"
            ),
            _estimate_distinct_count("codes").alias("approx_products_12m"),
        )
        .filter(F.col("edits_cnt").isNotNull())
    )


def approx_nutrient_quantiles(products: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of energy, sugar and salt per category."""
    summaries = (
        F.struct(
            F.lit(nutrient).alias("nutrient"),
            F.count(nutrient).alias("values_cnt"),
            F.percentile_approx(nutrient, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for nutrient in HEADLINE_NUTRIENTS
    )
    percentiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    )
    return (
        products.groupBy("main_category_en")
        .agg(F.array(*summaries).alias("summaries"))
        .select("main_category_en", F.inline("summaries"))
        .filter(F.col("values_cnt") > 0)
        .select("main_category_en", "nutrient", "values_cnt", *percentiles)
    )


def approx_frequent_values(
    staging: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all values in at least `min_share` of the rows, and none below half that share.

    A frequent-items sketch tracking 15 / `min_share` values has an error below a quarter of
    `min_share`, so a threshold of three quarters of `min_share` satisfies both bounds.
    """
    max_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = staging.groupBy(_merge_salt()).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_tracked})").alias(name)
            for name in columns
        ),
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would raise an error.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k})"
            ).alias(name)
            for name in columns
        ),
    )
    return (
        merged.unpivot("rows", list(columns), "column_name", "leaders")
        .select(
            "rows",
            "column_name",
            F.inline("leaders").alias("column_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("rows") * min_share * 0.75)
        .drop("rows")
    )


def stratified_sample(
    products: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of each category's n products and add a `sample_weight`.

    Products are ranked by a seeded hash of their code and the lowest hashes in each category are
    selected, so the sample is independent of row order and partitioning.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "product_code").alias("draw"), "product_code"
    )
    hashed = materialize(products).withColumn("ticket", sort_key)
    sample_size = F.ceil(F.col("n") / downsample_factor)
    keys = ["main_category_en"]
    bucket = F.shiftright(F.col("ticket.draw"), 52)
    cutoffs = values_at_ranks(
        hashed,
        keys,
        "ticket",
        bucket,
        {"last_ticket": sample_size},
        spread_by="product_code",
    )
    return (
        lookup_join(
            hashed, materialize(cutoffs), keys, "inner", spread_by="product_code"
        )
        .filter(F.col("ticket") <= F.col("last_ticket"))
        .select(*products.columns, (F.col("n") / sample_size).alias("sample_weight"))
    )
