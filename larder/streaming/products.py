"""Streaming jobs that load raw product updates into the staging table, the fact table and two monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.filters import all_not_null, within_ranges
from larder.plans.catalog import FACT, STAGING
from larder.plans.merges import merge_delivery, replay_deliveries
from larder.plans.staging import MANDATORY_COLUMNS, products_stg, parse_records
from larder.plans.warehouse import Warehouse
from larder.runtime import union_by_name
from larder.schemas import LINEAGE_COLUMNS, PLAUSIBLE_RANGES
from larder.sources.tables import TableSpec
from larder.streaming.sinks import (
    append_deduplicated,
    foreach_batch_writer,
    deduplicate_stream,
    upsert,
)

RECORD_CLASSES = ("incomplete", "implausible", "undated", "good")

DAILY_EDITS = TableSpec(
    "daily_edits",
    "marts",
    {
        "last_modified_date": "date",
        "primary_country_en": "string",
        "edits_cnt": "bigint",
        "products_cnt": "bigint",
        "late_cnt": "bigint",
        "last_landed_at": "timestamp_ntz",
    },
    "Editing activity by country and by the date written in the record, and how much of it was delayed.",
)

DELIVERY_QUALITY = TableSpec(
    "delivery_quality",
    "stg",
    {
        "source_path": "string",
        "delivered_cnt": "bigint",
        "records_cnt": "bigint",
        **{f"{name}_cnt": "bigint" for name in RECORD_CLASSES},
        "alarm": "boolean",
    },
    "How the records of each delivered file fare against the quality rules.",
)


def ingest_staging(warehouse: Warehouse, updates_df: DataFrame) -> DataStreamWriter:
    """Clean incoming records and append each to the staging table exactly once."""
    return append_deduplicated(
        deduplicate_stream(products_stg(updates_df), ["record_id"]),
        warehouse,
        STAGING,
        list(LINEAGE_COLUMNS),
    )


def upsert_fact(warehouse: Warehouse, updates_df: DataFrame) -> DataStreamWriter:
    """Merge each batch into an existing warehouse, first replaying deliveries merged before its last rebuild."""
    replay_deliveries(warehouse)
    return foreach_batch_writer(
        updates_df,
        warehouse,
        FACT.name,
        lambda batch_df, _: merge_delivery(warehouse, batch_df),
    )


def count_daily_edits(
    warehouse: Warehouse, updates_df: DataFrame, late_after_hours: int = 24
) -> DataStreamWriter:
    """Upsert edit counts per day and country into `DAILY_EDITS` to quickly surface inactive or lagging countries.

    Streaming doesn't support distinct aggregations, so products are deduplicated per day and country, then counted.
    """
    group_keys = ["last_modified_date", "primary_country_en"]
    staged_df = products_stg(updates_df, keep=["landed_at"])
    is_late = F.col("landed_at") - F.col("last_modified_ts") > F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    edits_df = deduplicate_stream(
        staged_df.select(
            *group_keys, "record_id", "landed_at", is_late.alias("is_late")
        ),
        ["record_id"],
    )
    distinct_products_df = deduplicate_stream(
        staged_df.select(*group_keys, "product_code"), [*group_keys, "product_code"]
    )
    totals_df = (
        union_by_name([edits_df, distinct_products_df])
        .groupBy(*group_keys)
        .agg(
            F.count("record_id").alias("edits_cnt"),
            F.count("product_code").alias("products_cnt"),
            F.count_if("is_late").alias("late_cnt"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return upsert(totals_df, warehouse, DAILY_EDITS, group_keys)


def check_deliveries(
    warehouse: Warehouse, updates_df: DataFrame, alarm_threshold: float = 0.25
) -> DataStreamWriter:
    """Count each file's records by quality class, setting `alarm` if the failure rate exceeds `alarm_threshold`."""
    record_class = (
        F.when(~all_not_null(MANDATORY_COLUMNS), "incomplete")
        .when(~within_ranges(PLAUSIBLE_RANGES), "implausible")
        .when(F.col("last_modified_ts").isNull(), "undated")
        .otherwise("good")
    )
    classified_df = deduplicate_stream(
        parse_records(updates_df).select(*LINEAGE_COLUMNS, record_class.alias("class")),
        ["record_id"],
    )
    totals_df = (
        union_by_name(
            [
                classified_df,
                updates_df.select("source_path", F.lit(True).alias("delivered")),
            ]
        )
        .groupBy("source_path")
        .agg(
            F.count("delivered").alias("delivered_cnt"),
            F.count("record_id").alias("records_cnt"),
            *(
                F.count_if(F.col("class") == name).alias(f"{name}_cnt")
                for name in RECORD_CLASSES
            ),
        )
    )
    exceeds_threshold = (
        F.col("records_cnt") - F.col("good_cnt")
        > F.col("records_cnt") * alarm_threshold
    )
    return upsert(
        totals_df.withColumn("alarm", exceeds_threshold),
        warehouse,
        DELIVERY_QUALITY,
        ["source_path"],
    )
