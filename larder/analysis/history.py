"""Product and category change history, derived from the record versions in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.measures import (
    distinct_count,
    means_of,
    pct_nutriscore_ab,
    products_cnt,
)
from larder.functions.numbers import is_finite
from larder.operators.filters import filter_plausible
from larder.operators.intervals import build_scd2_intervals
from larder.operators.joins import build_hot_key_predicate
from larder.operators.ranking import latest_per_key
from larder.plans.core import VERSION_ORDER
from larder.schemas import GRADES, PLAUSIBLE_RANGES, PRODUCT_COLUMNS
from larder.sources.tables import TableSpec

TRACKED_COLUMNS = (
    "brand_name",
    "main_category_en",
    "nutriscore_grade",
    "sugars_100g",
    "salt_100g",
)

HISTORY = TableSpec(
    "product_history",
    "marts",
    {
        "product_code": "string",
        "version_no": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    | {name: PRODUCT_COLUMNS[name] for name in TRACKED_COLUMNS},
    "The periods in which each product's brand, category, grade, sugar and salt stayed the same.",
)


def _versions(staging: DataFrame) -> DataFrame:
    timestamp_col, *tiebreakers = VERSION_ORDER
    edits = latest_per_key(
        staging.filter(F.col(timestamp_col).isNotNull()),
        ["product_code", timestamp_col],
        tiebreakers,
    )
    return build_scd2_intervals(
        edits,
        "product_code",
        timestamp_col,
        TRACKED_COLUMNS,
        build_hot_key_predicate(staging, ["product_code"]),
    )


def build_product_history(staging: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 intervals of each product's tracked columns, skipping null timestamps."""
    return _versions(staging).select(
        "product_code", "version_no", "valid_from", "valid_to", "state.*"
    )


def count_grade_transitions(staging: DataFrame) -> DataFrame:
    """Count transitions between each pair of grades, and how many coincided with a decrease in sugar."""
    old, new = F.col("previous_state"), F.col("state")
    transitions = (
        _versions(staging)
        .filter(old.nutriscore_grade != new.nutriscore_grade)
        .groupBy(
            old.nutriscore_grade.alias("from_grade"),
            new.nutriscore_grade.alias("to_grade"),
        )
    )
    sugar_decreased = (
        is_finite(old.sugars_100g)
        & is_finite(new.sugars_100g)
        & (new.sugars_100g < old.sugars_100g)
    )
    both_rated = old.nutriscore_grade.isin(*GRADES) & new.nutriscore_grade.isin(*GRADES)
    direction = (
        F.when(~both_rated, "unrated")
        .when(new.nutriscore_grade < old.nutriscore_grade, "better")
        .otherwise("worse")
    )
    return transitions.agg(
        direction.alias("direction"),
        F.count("*").alias("transitions_cnt"),
        distinct_count("product_code").alias("products_cnt"),
        F.count_if(sugar_decreased).alias("less_sugar_cnt"),
    )


def build_category_year_end_snapshots(
    staging: DataFrame, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Compute category measures as the fact table would have reported them at each year end.

    Each product code is deduplicated to its latest version per year. That version is then carried
    forward until the next one, so a single scan of the history covers all years.
    """
    year = F.year("last_modified_ts")
    dated = staging.filter(year <= last_year).withColumn(
        "since", F.greatest(year, F.lit(first_year))
    )
    last_valid_year = (
        F.lead("since", default=last_year + 1).over(
            Window.partitionBy("product_code").orderBy("since")
        )
        - 1
    )
    year_end_versions = latest_per_key(
        dated, ["product_code", "since"], VERSION_ORDER
    ).withColumn("until", last_valid_year)
    return (
        filter_plausible(year_end_versions, PLAUSIBLE_RANGES)
        .withColumn("snapshot_year", F.explode(F.sequence("since", "until")))
        .groupBy("snapshot_year", "main_category_en")
        .agg(products_cnt(), pct_nutriscore_ab(), *means_of("sugars_100g"))
    )
