"""Readers for input tables, each a Parquet file or folder named `<table>.parquet` under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import RAW_COLUMNS, to_ddl

_RAW_SCHEMA = to_ddl(dict.fromkeys(RAW_COLUMNS, "string"))
_ENTRIES_SCHEMA = (
    "entry_id bigint, entry_kind string, table_name string, column_name string, "
    "entry_text string, embedding array<float>"
)

INPUT_SCHEMAS = {
    "raw_products": f"record_id bigint, source_path string, {_RAW_SCHEMA}",
    "product_updates": f"record_id bigint, source_path string, landed_at timestamp_ntz, {_RAW_SCHEMA}",
    "dump_records": "dump_file string, record_no bigint, record_bytes binary",
    "local_files": "local_path string, modified_at timestamp_ntz, file_bytes binary",
    "manifests": "manifest_path string, manifest_json string",
    "store_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "assistant_entries": _ENTRIES_SCHEMA,
    "warehouse_entries": _ENTRIES_SCHEMA,
    "assistant_questions": (
        "question_id bigint, asked_at timestamp_ntz, question_text string, intent_label string, embedding array<float>"
    ),
}


def input_path(folder: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(folder, table))


def stream_input(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Streaming sources accept a folder or glob but not a single file, so use a glob matching only this table.
    return reader.parquet(input_path(folder, f"{{{table}}}"))
