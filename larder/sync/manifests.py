"""File inventories, manifests and audits for each dataset and load mode.

An inventory is a DataFrame of `local_path`, `size_bytes` and `sha256`. It is built from a table of file
contents (`build_inventory`) or by scanning a file system (`scan_root_inventory`).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.ranking import top_k_per_key
from larder.plans.warehouse import MODES
from larder.runtime import materialize
from larder.sources.files import list_files, with_checksums
from larder.sources.folders import Folder

FOLDER_KEYS = ["dataset", "load_mode"]

# The path prefix and suffix that identify each file kind.
FILE_KINDS = {
    "source_csv_gz": ("source/", ".csv.gz"),
    "projected_csv": ("processing/", ".csv"),
}

_MANIFEST_FIELDS = "dataset: string, mode: string, files: array<struct<local_path: string, size_bytes: bigint, sha256: string>>"


def _checksum(content_col: str, enabled: bool) -> Column:
    return (F.sha2(content_col, 256) if enabled else F.lit(None).cast("string")).alias(
        "sha256"
    )


def build_inventory(files_df: DataFrame, checksum: bool = True) -> DataFrame:
    """Build an inventory from `local_path` and `file_bytes`. File contents are dropped right after the scan."""
    size = F.octet_length("file_bytes").cast("bigint")
    return files_df.select(
        "local_path", size.alias("size_bytes"), _checksum("file_bytes", checksum)
    )


def scan_folders_inventory(
    folders: Sequence[Folder], base_dir: Folder, checksum: bool = True
) -> DataFrame:
    """Build an inventory of all files under `folders`, with paths relative to `base_dir`."""
    files_df = list_files(base_dir.spark, folders)
    files_df = (
        with_checksums(files_df)
        if checksum
        else files_df.withColumn("sha256", F.lit(None).cast("string"))
    )
    local_path = F.substr("path", F.lit(len(base_dir.qualified().path.rstrip("/")) + 2))
    return files_df.select(local_path.alias("local_path"), "size_bytes", "sha256")


def scan_root_inventory(
    spark: SparkSession, root: str, checksum: bool = True
) -> DataFrame:
    """Build an inventory of all files under `root`, including empty and hidden files.

    Files are only opened if `checksum` is enabled.
    """
    return scan_folders_inventory([Folder(spark, root)], Folder(spark, root), checksum)


def parse_dataset_paths(df: DataFrame, path_col: str, area: str) -> DataFrame:
    """Keep rows whose path matches `<area>/<dataset>/<load_mode>/<relative_path>` and add the last three as columns."""
    pattern = rf"(?s)\A{re.escape(area)}/([^/]+)/({'|'.join(MODES)})/(.*)"
    col_names = [*FOLDER_KEYS, "relative_path"]
    parsed_cols = {
        name: F.regexp_extract(path_col, pattern, group)
        for group, name in enumerate(col_names, 1)
    }
    return df.filter(F.col(path_col).rlike(pattern)).withColumns(parsed_cols)


def filter_dataset_files(inventory_df: DataFrame, area: str = "data") -> DataFrame:
    """Return the files that belong to a dataset and load mode."""
    return parse_dataset_paths(inventory_df, "local_path", area).filter(
        F.col("relative_path") != ""
    )


def build_manifest_entries(
    inventory_df: DataFrame,
    area: str = "data",
    kinds: Mapping[str, tuple[str, str]] = FILE_KINDS,
) -> DataFrame:
    """Return each dataset file with its `kind` and the `files_cnt` and `total_bytes` of its dataset and load mode."""
    path = F.col("relative_path")
    kind_exprs = (
        F.when(path.startswith(prefix) & path.endswith(suffix), kind)
        for kind, (prefix, suffix) in kinds.items()
    )
    files_df = materialize(
        filter_dataset_files(inventory_df, area).withColumn(
            "kind", F.coalesce(*kind_exprs, F.lit("other"))
        )
    )
    totals_df = files_df.groupBy(*FOLDER_KEYS).agg(
        F.count("*").alias("files_cnt"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min(path).alias("first_path"),
        F.max(path).alias("last_path"),
    )
    return lookup_join(
        files_df, materialize(totals_df), FOLDER_KEYS, "inner", spread_by="local_path"
    )


def write_manifests(
    entries: DataFrame, output_dir: str, **extra_fields: Column
) -> None:
    """Write one JSON record per dataset and load mode, with its files, totals and any `extra_fields`.

    Each record is one line, written as sorted per-file fragments so that no task holds the full file list in memory.
    """
    json_options = {"timeZone": "UTC", "ignoreNullFields": "false"}
    metadata = {"generated_at_utc": F.current_timestamp(), **extra_fields}
    summary_cols = (
        "dataset",
        F.col("load_mode").alias("mode"),
        "files_cnt",
        "total_bytes",
    )
    header_json = F.to_json(
        F.struct(
            *summary_cols, *(value.alias(name) for name, value in metadata.items())
        ),
        json_options,
    )
    file_cols = [
        name
        for name in ("local_path", "kind", "size_bytes", "sha256", "status")
        if name in entries.columns
    ]
    path = F.col("relative_path")
    fragment = F.concat(
        F.when(
            path == F.col("first_path"),
            F.regexp_replace(header_json, r"\}\z", ',"files":['),
        ).otherwise(","),
        F.to_json(F.struct(*file_cols), json_options),
        F.when(path == F.col("last_path"), "]}\n").otherwise(""),
    )
    sorted_df = entries.repartition(*FOLDER_KEYS).sortWithinPartitions(
        *FOLDER_KEYS, path
    )
    sorted_df.select(fragment).write.option("maxRecordsPerFile", 0).text(
        output_dir, lineSep=" "
    )


def read_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read the output of `write_manifests` as the `manifest_path` and `manifest_json` used by audits and sync plans."""
    records_df = (
        spark.read.text(manifest_dir)
        .select(F.trim("value").alias("manifest_json"))
        .filter("manifest_json != ''")
    )
    dataset = F.get_json_object("manifest_json", "$.dataset")
    return records_df.select(
        F.format_string("manifests/%s_files.json", dataset).alias("manifest_path"),
        "manifest_json",
    )


def parse_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Parse rows of `manifest_path` and `manifest_json` into one row per file entry, with its list `position`.

    Entries without a path are dropped. A manifest that isn't exactly one valid JSON object yields a single
    row with `readable` set to false and an empty path.
    """
    # Spark ignores anything after the first JSON value, so append a sentinel to detect trailing content.
    wrapped_json = F.concat(F.lit("["), "manifest_json", F.lit(', {"_end": true}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_values = F.from_json(
        wrapped_json,
        f"array<struct<{_MANIFEST_FIELDS}, _end: boolean>>",
        strict_options,
    )
    is_single_value = (F.size("values") == 2) & F.get("values", 1)["_end"]
    # The explode blocks predicate pushdown. Without it, each downstream filter would re-parse the JSON.
    manifest = F.explode_outer(F.when(is_single_value, F.slice("values", 1, 1)))
    return (
        manifests_df.select("manifest_path", parsed_values.alias("values"))
        .select("manifest_path", manifest.alias("manifest"))
        .select(
            "manifest_path",
            F.col("manifest").isNotNull().alias("readable"),
            "manifest.*",
        )
        .select(
            "manifest_path",
            "readable",
            "dataset",
            "mode",
            F.posexplode_outer("files").alias("position", "file"),
        )
        .select(
            "manifest_path",
            "readable",
            "dataset",
            F.col("mode").alias("load_mode"),
            "position",
            "file.*",
        )
        .fillna({"local_path": ""})
        .filter(~F.col("readable") | (F.col("local_path") != ""))
    )


def audit_manifests(manifests_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Validate manifest entries against the inventory. If a manifest repeats a path, the first entry is used."""
    expected_df = top_k_per_key(
        parse_manifest_entries(manifests_df),
        ["manifest_path", "local_path"],
        ["position"],
        1,
        "mention",
    )
    actual_df = inventory_df.withColumnsRenamed(
        {"size_bytes": "actual_bytes", "sha256": "actual_sha256"}
    )
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("actual_bytes").isNull(), "missing")
        .when(F.col("size_bytes") != F.col("actual_bytes"), "size_differs")
        .when(F.lower("sha256") != F.col("actual_sha256"), "checksum_differs")
        .otherwise("ok")
    )
    return lookup_join(
        expected_df,
        materialize(actual_df),
        ["local_path"],
        "left",
        spread_by="manifest_path",
    ).select(
        "manifest_path",
        "local_path",
        status.alias("status"),
        F.col("size_bytes").alias("noted_bytes"),
        F.when(F.col("readable"), F.col("actual_bytes")).alias("actual_bytes"),
    )
