"""Reconciliation of raw records with the fact table: rejection reasons, row counts and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.filters import all_not_null, within_ranges
from larder.operators.joins import build_hot_key_predicate, salt
from larder.plans.core import VERSION_ORDER, latest_versions
from larder.plans.staging import MANDATORY_COLUMNS, products_stg, parse_records
from larder.schemas import PLAUSIBLE_RANGES, RAW_COLUMNS
from larder.sources.tables import TableSpec

QUARANTINE = TableSpec(
    "rejected_records",
    "stg",
    {
        "record_id": "bigint",
        "source_path": "string",
        "product_code": "string",
        "reason": "string",
        "latest_record_id": "bigint",
        "failed_columns": "string",
        "raw_values": f"struct<{','.join(f'{name}:string' for name in RAW_COLUMNS)}>",
    },
    "Every raw record that isn't behind a current product, as it was landed, with the reason.",
)


def rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return raw records excluded from the fact table as 'no_code', 'no_name', 'superseded' or 'implausible'.

    A superseded record references the latest record for its product code, normally found with a
    window function. Hot keys are salted to avoid skew, so their latest records come from a
    broadcast join instead. The broadcast side has one row per hot key, and their number is bounded.
    """
    parsed_df = parse_records(
        raw_df.withColumn("raw_values", F.struct(*RAW_COLUMNS)), keep=["raw_values"]
    )
    is_staged = all_not_null(MANDATORY_COLUMNS)
    is_hot = build_hot_key_predicate(parsed_df, ["product_code"])
    hot_ids_df = latest_versions(parsed_df.filter(is_hot & is_staged)).selectExpr(
        "product_code", "record_id AS hot_id"
    )
    code_window = Window.partitionBy(
        "product_code", is_staged, salt(is_hot | ~is_staged, "record_id")
    )
    newest_first = code_window.orderBy(
        *map(F.desc_nulls_last, VERSION_ORDER)
    ).rowsBetween(Window.unboundedPreceding, 0)
    with_latest_id_df = (
        parsed_df.withColumn("latest_id", F.first("record_id").over(newest_first))
        .join(F.broadcast(hot_ids_df), "product_code", "left")
        .withColumn("latest_id", F.coalesce("hot_id", "latest_id"))
    )
    reason = (
        F.when(F.col("product_code").isNull(), "no_code")
        .when(F.col("product_name").isNull(), "no_name")
        .when(F.col("latest_id") != F.col("record_id"), "superseded")
        .when(~within_ranges(PLAUSIBLE_RANGES), "implausible")
    )
    failed_columns = (
        F.when(~within_ranges({name: bounds}), name)
        for name, bounds in PLAUSIBLE_RANGES.items()
    )
    return (
        with_latest_id_df.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn(
            "latest_record_id",
            F.when(F.col("reason") == "superseded", F.col("latest_id")),
        )
        .withColumn(
            "failed_columns",
            F.when(F.col("reason") == "implausible", F.concat_ws(",", *failed_columns)),
        )
        .select(*QUARANTINE.columns)
    )


def load_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Count each source file's rows by load outcome. Staged rows other than the latest version are superseded."""
    is_staged = all_not_null(MANDATORY_COLUMNS)
    raw_counts_df = (
        parse_records(raw_df)
        .groupBy("source_path")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("product_code").isNull()).alias("no_code_rows"),
            F.count_if(
                F.col("product_code").isNotNull() & F.col("product_name").isNull()
            ).alias("no_name_rows"),
            F.count_if(is_staged).alias("staged_rows"),
            F.count_if(is_staged & F.col("last_modified_ts").isNull()).alias(
                "undated_rows"
            ),
        )
    )
    is_plausible = within_ranges(PLAUSIBLE_RANGES)
    latest_counts_df = (
        latest_versions(products_stg(raw_df))
        .groupBy("source_path")
        .agg(
            F.count_if(~is_plausible).alias("implausible_rows"),
            F.count_if(is_plausible).alias("fact_rows"),
        )
    )
    superseded_count = (
        F.col("staged_rows") - F.col("implausible_rows") - F.col("fact_rows")
    )
    return (
        raw_counts_df.join(latest_counts_df, "source_path", "left")
        .fillna(0)
        .select(
            *raw_counts_df.columns,
            superseded_count.alias("superseded_rows"),
            "implausible_rows",
            "fact_rows",
        )
    )


def find_duplicate_codes(staging_df: DataFrame) -> DataFrame:
    """Return codes with multiple staging rows, with distinct value counts and ties for the latest timestamp.

    Rows are pre-aggregated by code and each column's value, which distributes a hot key's values
    across tasks.
    """
    columns = ("source_path", "product_name", "brand_name", "last_modified_ts")
    per_value_df = staging_df.groupingSets(
        [["product_code", name] for name in columns], "product_code", *columns
    ).agg(
        F.when(F.grouping("last_modified_ts") == 0, F.count("*")).alias("rows_at_time")
    )
    record_count = F.sum("rows_at_time")
    return (
        per_value_df.groupBy("product_code")
        .agg(
            record_count.alias("records_cnt"),
            F.count("source_path").alias("files_cnt"),
            F.count("product_name").alias("names_cnt"),
            F.count("brand_name").alias("brands_cnt"),
            F.min("last_modified_ts").alias("first_ts"),
            F.max("last_modified_ts").alias("last_ts"),
            F.coalesce(
                F.max_by("rows_at_time", "last_modified_ts"), record_count
            ).alias("tied_latest_cnt"),
        )
        .filter(F.col("records_cnt") > 1)
    )
