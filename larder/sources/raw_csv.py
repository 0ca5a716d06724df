"""Read and write raw layer files: UTF-8 CSV with a header and the 36 raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.filters import require_columns
from larder.operators.ranking import position_in_partition
from larder.schemas import LINEAGE_COLUMNS, RAW_COLUMNS, to_ddl
from larder.sources.folders import Folder
from larder.sources.tables import drop_external_table, sql_text
from larder.sources.volumes import (
    parse_position_offset,
    assign_volumes_by_range,
    parse_source_path,
    volume_writer,
)

_SCHEMA = to_ddl(dict.fromkeys(RAW_COLUMNS, "string"))

# Standard CSV: escape quotes by doubling them and preserve whitespace. Spark's defaults differ on both.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "recursiveFileLookup": "true",
    # This defaults to NUL, which makes the reader drop any NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv_volumes(raw_df: DataFrame, sources_df: DataFrame, folder: str) -> None:
    """Write raw rows already assigned to volumes. `sources_df` must contain every `source_path` in `raw_df`."""
    volume_writer(raw_df, sources_df, "source_path", "record_id").options(
        **_DIALECT, emptyValue=""
    ).csv(folder)


def write_projected_csv(raw_df: DataFrame, folder: str) -> None:
    """Write raw rows to a new folder, keeping sources separate and preserving record order within each."""
    columns = [*RAW_COLUMNS, *LINEAGE_COLUMNS]
    projected_df = require_columns(raw_df, columns).selectExpr(*columns)
    write_csv_volumes(
        assign_volumes_by_range(projected_df, "source_path", "record_id"),
        projected_df,
        folder,
    )


def with_source_path(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add lineage columns to a scan of the CSV files in `folder` and fill null strings with ''.

    A file not written by `write_projected_csv` is treated as its own source. `record_id` increases
    with the position within a source, because multiline CSV files are never split.
    """
    file_path = F.col("_metadata.file_path")
    lineage_cols = {
        "source_path": parse_source_path(
            file_path, Folder(scan_df.sparkSession, folder)
        ),
        "record_id": parse_position_offset(file_path) + position_in_partition(),
    }
    return scan_df.withColumns(lineage_cols).fillna("")


def read_projected_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw rows from all CSV files under `folder`."""
    return with_source_path(
        spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).csv(folder), folder
    )


def register_raw_table(spark: SparkSession, table_name: str, location: str) -> None:
    """Create or replace an external table over raw CSV files. Columns are matched by position."""
    options = ", ".join(
        f"{option} {sql_text(value)}" for option, value in _READ_OPTIONS.items()
    )
    drop_external_table(spark, table_name)
    spark.sql(
        f"CREATE TABLE {table_name} ({_SCHEMA}) USING csv OPTIONS ({options}) LOCATION {sql_text(location)}"
    )
