"""Warehouse jobs that each run on a folder of input tables.

Jobs that write tables use a new warehouse in shared scratch space. For a persistent warehouse,
call the underlying functions with your own `Warehouse`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timestamps import is_one_of_dates, timestamp_form
from larder.operators.ranking import group_count
from larder.plans import (
    changes,
    core,
    deliveries,
    marts,
    merges,
    projection,
    rebuild,
    refresh,
    staging,
)
from larder.plans.access import data_dictionary
from larder.plans.catalog import (
    BRAND_MART,
    CATEGORY_MART,
    COUNTRY_MART,
    DIM_CATEGORY,
    DIM_NUTRISCORE,
    FACT,
    MONTH_COLUMN,
    STAGING,
)
from larder.plans.warehouse import Warehouse, scratch_warehouse
from larder.runtime import new_scratch_path
from larder.schemas import NUMERIC_COLUMNS, RAW_COLUMNS
from larder.sources import dumps
from larder.sources.inputs import input_path, read_input

RECENT_MONTHS = (date(2025, 12, 1), date(2026, 1, 1), date(2026, 2, 1))


def staged_rows(
    spark: SparkSession, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the staging rows of `raw_products` unmaterialized, so only the required columns are read and parsed."""
    return staging.products_stg(read_input(spark, folder, "raw_products"), keep)


def current_rows(
    spark: SparkSession, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the current products of `raw_products` unmaterialized.

    Superseded records are dropped before they are fully parsed.
    """
    return staging.products_stg(
        read_input(spark, folder, "raw_products"), keep, midway=core.current_products
    )


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current products of `raw_products` with their category keys, without writing a table."""
    return core.attach_category_id(
        current_rows(spark, folder), core.dim_main_category(staged_rows(spark, folder))
    )


def build_scratch_warehouse(
    spark: SparkSession, folder: str, last_stage: str = "marts"
) -> Warehouse:
    """Build a scratch warehouse from `raw_products`, up to and including `last_stage`."""
    warehouse = scratch_warehouse(spark, raw_parquet=input_path(folder, "raw_products"))
    stages = list(rebuild.STAGES)
    rebuild.rebuild_warehouse(warehouse, stages[: stages.index(last_stage) + 1])
    return warehouse


def _write_dump_files(spark: SparkSession, folder: str) -> str:
    """Write `dump_records` unchanged as gzip dump files, and return the output folder."""
    source = new_scratch_path(spark, "dumps")
    dumps.write_dump(read_input(spark, folder, "dump_records"), source)
    return source


def dump_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each dump's header, and return its status and any missing columns."""
    return dumps.read_headers(read_input(spark, folder, "dump_records")).drop(
        "header_no", "positions"
    )


def dump_to_projected_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Project the gzip dumps to raw CSV files, and return the rows read back from them."""
    source = _write_dump_files(spark, folder)
    target = new_scratch_path(spark, "projection")
    return projection.project_dumps(spark, source, target, allow_empty=True).selectExpr(
        *RAW_COLUMNS
    )


def dump_head_sample(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Write a development sample of the first `n` dump records, and return it with row numbers."""
    source = _write_dump_files(spark, folder)
    target = new_scratch_path(spark, "sample")
    return projection.build_sample(
        spark, source, target, n, allow_empty=True
    ).selectExpr("sample_no", *RAW_COLUMNS)


def refresh_warehouse_full(spark: SparkSession, folder: str) -> DataFrame:
    """Load every dump record through all layers, and return the three stored marts."""
    warehouse = scratch_warehouse(spark, "full")
    refresh.refresh_warehouse(
        warehouse, _write_dump_files(spark, folder), allow_empty=True
    )
    return marts.union_marts(warehouse)


def refresh_warehouse_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dumps in sample mode, and return the row count of every stored table."""
    warehouse = scratch_warehouse(spark, "sample")
    refresh.refresh_warehouse(
        warehouse, _write_dump_files(spark, folder), allow_empty=True
    )
    return rebuild.describe_tables(warehouse).select("table_name", "row_cnt")


def register_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw records as CSV files, register an external table over them, and return its rows."""
    warehouse = scratch_warehouse(spark)
    warehouse.land_raw(read_input(spark, folder, "raw_products"))
    rebuild.rebuild_warehouse(warehouse, ["schemas", "raw"])
    return warehouse.read_raw().drop("record_id")


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full transformation pipeline, and return statistics for the stored tables."""
    return rebuild.describe_tables(build_scratch_warehouse(spark, folder, "reports"))


def catalog_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns, types and comments of the analyst-facing tables after a rebuild."""
    return data_dictionary(build_scratch_warehouse(spark, folder))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned text columns of every raw record, including records that staging later drops."""
    return staging.parse_records(read_input(spark, folder, "raw_products")).select(
        "record_id", *staging.label_rules()
    )


def typed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed numeric columns of every raw record. Unparseable values become null."""
    return staging.parse_records(read_input(spark, folder, "raw_products")).select(
        "record_id", *NUMERIC_COLUMNS
    )


def modified_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's modification timestamp with its source format, date and month."""
    raw = read_input(spark, folder, "raw_products").withColumn(
        "time_form", timestamp_form("last_modified_datetime")
    )
    parsed = staging.parse_records(raw, keep=["time_form"])
    return parsed.select(
        "record_id", "time_form", "last_modified_ts", "last_modified_date", MONTH_COLUMN
    )


def products_stg(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month-partitioned staging table, and return it."""
    table = scratch_warehouse(spark)[STAGING]
    staging.store_staging(table, read_input(spark, folder, "raw_products"))
    return table.read()


def dim_main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category dimension, and return it."""
    return scratch_warehouse(spark).replace_table(
        DIM_CATEGORY, core.dim_main_category(staged_rows(spark, folder))
    )


def dim_nutriscore_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Nutri-Score dimension, and count the current products with and without a matching grade."""
    grades = scratch_warehouse(spark).replace_table(
        DIM_NUTRISCORE, core.dim_nutriscore(spark)
    )
    return core.grade_coverage(grades, current_rows(spark, folder))


def fact_products_current(spark: SparkSession, folder: str) -> DataFrame:
    """Write the month-partitioned fact table of current products, and return it."""
    return scratch_warehouse(spark).replace_table(FACT, fact_rows(spark, folder))


def mart_category_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category mart, and return it."""
    mart = marts.mart_category_quality(current_rows(spark, folder))
    return scratch_warehouse(spark).replace_table(CATEGORY_MART, mart)


def mart_brand_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write the brand mart, and return it."""
    mart = marts.mart_brand_quality(current_rows(spark, folder))
    return scratch_warehouse(spark).replace_table(BRAND_MART, mart)


def mart_country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country mart, and return it."""
    mart = marts.mart_country_profile(current_rows(spark, folder))
    return scratch_warehouse(spark).replace_table(COUNTRY_MART, mart)


def append_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery to the staging table, and return each month's row counts before and after."""
    warehouse = build_scratch_warehouse(spark, folder, "staging")
    append_stats = deliveries.append_to_staging(
        warehouse, read_input(spark, folder, "product_updates")
    )
    by_month = warehouse[STAGING].read().groupBy(MONTH_COLUMN)
    counts_after = by_month.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("product_code").alias("codes_after"),
    )
    return append_stats.join(counts_after, MONTH_COLUMN)


def staging_month_backfill(
    spark: SparkSession, folder: str, months: Sequence[date] = RECENT_MONTHS
) -> DataFrame:
    """Backfill the given staging `months` with late-arriving records, and return counts for every month."""
    warehouse = build_scratch_warehouse(spark, folder, "staging")
    applied_updates = deliveries.reload_staging_months(
        warehouse, read_input(spark, folder, "product_updates"), months
    )
    by_month = warehouse[STAGING].read().groupBy(MONTH_COLUMN)
    return (
        by_month.agg(
            F.count("*").alias("rows_cnt"),
            F.count_distinct("product_code").alias("codes_cnt"),
        )
        .join(
            group_count(applied_updates, MONTH_COLUMN, name="update_rows"),
            MONTH_COLUMN,
            "left",
        )
        .fillna({"update_rows": 0})
        .select(
            MONTH_COLUMN,
            is_one_of_dates(MONTH_COLUMN, months).alias("reloaded"),
            "rows_cnt",
            "update_rows",
            "codes_cnt",
        )
    )


def dim_category_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Add the delivery's new categories to the stored dimension, preserving existing surrogate keys."""
    category_table = scratch_warehouse(spark)[DIM_CATEGORY]
    category_table.replace(core.dim_main_category(staged_rows(spark, folder)))
    staged_updates = staging.stage_delivery(
        read_input(spark, folder, "product_updates")
    )
    updated_categories = changes.extend_categories(
        category_table.read(), staged_updates
    )
    category_table.replace(updated_categories.drop("is_new"))
    return updated_categories


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed with one row per product that a merge would insert, update or delete.

    Use it to preview the merge or to propagate the changes to downstream copies.
    """
    current_versions = changes.get_current_versions(staged_rows(spark, folder))
    staged_updates = staging.stage_delivery(
        read_input(spark, folder, "product_updates")
    )
    newer_versions = changes.find_newer_versions(
        current_rows(spark, folder), current_versions, staged_updates
    )
    return changes.build_change_feed(changes.product_changes(newer_versions))


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery into the fact table, and return the updated table."""
    warehouse = build_scratch_warehouse(spark, folder, "core")
    merges.merge_delivery(warehouse, read_input(spark, folder, "product_updates"))
    return warehouse[FACT].read()


def marts_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery into the stored marts, and return them with the affected groups flagged as `touched`."""
    warehouse = build_scratch_warehouse(spark, folder)
    applied_changes = merges.merge_delivery(
        warehouse, read_input(spark, folder, "product_updates")
    )
    affected_groups = changes.get_affected_groups(applied_changes).withColumn(
        "touched", F.lit(True)
    )
    return (
        marts.union_marts(warehouse)
        .join(affected_groups, ["mart", "group_name"], "left")
        .fillna({"touched": False})
    )
