"""Change data capture: compute how a delivery changes the current products and the category dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.timestamps import is_one_of_dates, month_bucket
from larder.operators.filters import within_ranges
from larder.operators.joins import fits_broadcast, split_by_bloom_filter
from larder.operators.ranking import group_count, latest_per_key, add_surrogate_key
from larder.plans.catalog import MONTH_COLUMN
from larder.plans.core import VERSION_ORDER, latest_versions
from larder.plans.marts import MARTS
from larder.runtime import materialize, union_by_name
from larder.schemas import PLAUSIBLE_RANGES, PRODUCT_COLUMNS

# The date and month are derived from the timestamp, so comparing them would be redundant.
COMPARED_COLUMNS = sorted(
    set(PRODUCT_COLUMNS) - {"product_code", "last_modified_date", MONTH_COLUMN}
)


def extend_categories(categories: DataFrame, staged_updates: DataFrame) -> DataFrame:
    """Add `staged_updates` to the dimension's counts. New categories get the next surrogate keys and `is_new` set."""
    grouped = union_by_name(
        [
            categories,
            group_count(staged_updates, "main_category_en", name="source_rows"),
        ]
    ).groupBy("main_category_en")
    merged_df = grouped.agg(
        F.max("category_id").alias("category_id"),
        F.sum("source_rows").alias("source_rows"),
    )
    merged_df = materialize(merged_df).withColumn(
        "is_new", F.col("category_id").isNull()
    )
    max_id, new_count = merged_df.agg(
        F.zeroifnull(F.max("category_id")), F.count_if("is_new")
    ).first()
    existing_categories = merged_df.filter("NOT is_new").select(
        *categories.columns, "is_new"
    )
    if not new_count:
        return existing_categories
    new_categories = merged_df.filter("is_new").drop("category_id")
    return existing_categories.unionByName(
        add_surrogate_key(new_categories, ["main_category_en"], "category_id", max_id)
    )


def _version_key(is_update: bool) -> Column:
    """Build the sort key for a product's versions. When timestamp and file are equal, an update sorts as newer."""
    timestamp_col, file_col, position_col = VERSION_ORDER
    return F.struct(
        timestamp_col, file_col, F.lit(is_update).alias("is_update"), position_col
    ).alias("version")


def get_current_versions(staging: DataFrame) -> DataFrame:
    """Return the latest staged `version` per product code, even if that version removed the product."""
    return latest_versions(staging).select("product_code", _version_key(False))


def find_newer_versions(
    products: DataFrame, current_versions: DataFrame, staged_updates: DataFrame
) -> DataFrame:
    """Return the product codes whose `version` in `staged_updates` is newer than any in `current_versions`.

    Each row has `before` and `after` images, which are null where the product is absent. Only the
    month partitions of `products` that contain superseded versions are read.
    """
    join_keys = ["product_code"]
    latest_updates = materialize(latest_versions(staged_updates))
    # Pre-filter to the delivery's product codes to avoid shuffling unaffected products.
    if can_broadcast := fits_broadcast(update_keys := latest_updates.select(join_keys)):
        current_versions, products = (
            df.join(F.broadcast(update_keys), join_keys, "semi")
            for df in (current_versions, products)
        )
    else:
        current_versions, _ = split_by_bloom_filter(current_versions, update_keys)
    existing_versions = latest_per_key(
        current_versions, join_keys, ["version"]
    ).withColumnRenamed("version", "rival")
    product_struct = F.struct(*PRODUCT_COLUMNS)
    newer_versions = materialize(
        latest_updates.join(existing_versions, join_keys, "left")
        .filter(F.col("rival").isNull() | (_version_key(True) > F.col("rival")))
        .select(
            *join_keys,
            _version_key(True),
            "rival",
            F.when(within_ranges(PLAUSIBLE_RANGES), product_struct).alias("after"),
        )
    )
    matched_updates = newer_versions.filter("rival IS NOT NULL")
    # Safe to collect: at most one row per calendar month.
    months = (
        matched_updates.select(month_bucket("rival.last_modified_ts"))
        .distinct()
        .collect()
    )
    before_df = products.filter(
        is_one_of_dates(MONTH_COLUMN, (month for (month,) in months))
    )
    if not can_broadcast:
        before_df, _ = split_by_bloom_filter(
            before_df, matched_updates.select(join_keys)
        )
    return newer_versions.join(
        before_df.select(*join_keys, product_struct.alias("before")), join_keys, "left"
    ).drop("rival")


def product_changes(newer_versions: DataFrame) -> DataFrame:
    """Filter the output of `find_newer_versions` to rows whose before and after images differ."""
    return newer_versions.filter(~F.col("before").eqNullSafe(F.col("after")))


def select_change_image(changes: DataFrame, image_col: str) -> DataFrame:
    """Return the non-null 'before' or 'after' images as product rows."""
    return changes.filter(F.col(image_col).isNotNull()).select(f"{image_col}.*")


def build_change_feed(changes: DataFrame) -> DataFrame:
    """Format `product_changes` for downstream consumers as inserts, updates and deletes, with the changed columns."""
    change_type = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .otherwise("update")
    )
    changed_column_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, null, '{name}')"
        for name in COMPARED_COLUMNS
    )
    return changes.select(
        "product_code",
        change_type.alias("change_type"),
        F.when(
            change_type == "update", F.expr(f"concat_ws(',', {changed_column_exprs})")
        ).alias("changed_columns"),
        F.col("before.nutriscore_grade").alias("old_grade"),
        F.col("after.nutriscore_grade").alias("new_grade"),
        F.col("before.last_modified_ts").alias("old_ts"),
        F.col("after.last_modified_ts").alias("new_ts"),
    )


def get_affected_groups(changes: DataFrame) -> DataFrame:
    """Return the `mart` and `group_name` of every group containing a changed product before or after the change."""
    products = select_change_image(changes, "before").union(
        select_change_image(changes, "after")
    )
    memberships = products.select(
        *(F.col(mart.key).alias(mart.label) for mart in MARTS)
    )
    return memberships.unpivot([], None, "mart", "group_name").distinct()
