"""Sync planning for the raw store: files to upload and stale objects to delete. Nothing is moved or deleted here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime import materialize
from larder.sync.manifests import (
    FOLDER_KEYS,
    filter_dataset_files,
    parse_dataset_paths,
    parse_manifest_entries,
)


def select_files_to_sync(inventory_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Select the files listed in their dataset's manifest for their load mode.

    If no file in a folder matches, because the manifest is missing, unreadable, stale or
    describes another dataset or mode, fall back to all files in that folder.
    """
    path_matches_dataset = F.col("manifest_path") == F.concat(
        F.lit("manifests/"), "dataset", F.lit("_files.json")
    )
    listed_df = (
        parse_manifest_entries(manifests_df)
        .filter(path_matches_dataset)
        .select(*FOLDER_KEYS, "local_path", F.lit(True).alias("listed"))
    )
    files_df = filter_dataset_files(inventory_df).join(
        listed_df.distinct(), [*FOLDER_KEYS, "local_path"], "left"
    )
    files_df = materialize(files_df.fillna({"listed": False}))
    folders_df = materialize(
        files_df.groupBy(*FOLDER_KEYS).agg(F.bool_or("listed").alias("any_listed"))
    )
    return (
        lookup_join(files_df, folders_df, FOLDER_KEYS, "inner", spread_by="local_path")
        .filter(F.col("listed") | ~F.col("any_listed"))
        .drop("listed", "any_listed")
    )


def reconcile_inventory(
    selected_df: DataFrame, objects_df: DataFrame, prune: bool = True, area: str = "raw"
) -> DataFrame:
    """Build the sync plan, with an `action` for each object key under the selected files' prefixes.

    A file is skipped if an object with the same key and size exists, and uploaded otherwise. With
    `prune`, all other objects under those prefixes are marked for deletion.
    """
    join_keys = ["object_key", *FOLDER_KEYS]
    object_key = F.concat_ws("/", F.lit(area), *FOLDER_KEYS, "relative_path")
    local_df = selected_df.select(
        object_key.alias("object_key"),
        *FOLDER_KEYS,
        F.col("size_bytes").alias("local_bytes"),
    )
    stored_df = parse_dataset_paths(objects_df, "object_key", area).select(
        *join_keys, F.col("size_bytes").alias("stored_bytes")
    )
    if prune:
        prefixes_df = materialize(selected_df.select(*FOLDER_KEYS).distinct())
        stored_df = lookup_join(
            stored_df, prefixes_df, FOLDER_KEYS, "semi", spread_by="object_key"
        )
    action = (
        F.when(F.col("local_bytes").isNull(), "DELETE")
        .when(F.col("local_bytes") == F.col("stored_bytes"), "SKIP")
        .otherwise("UPLOAD")
    )
    joined_df = local_df.join(stored_df, join_keys, "full" if prune else "left")
    return joined_df.select(
        *join_keys, action.alias("action"), "local_bytes", "stored_bytes"
    )


def apply_plan(plan_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return the object listing that would result from executing the plan."""
    unchanged_df = objects_df.join(
        plan_df.filter(F.col("action") != "SKIP"), "object_key", "anti"
    )
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    uploads_df = plan_df.filter(F.col("action") == "UPLOAD")
    return unchanged_df.unionByName(
        uploads_df.select(
            "object_key",
            F.col("local_bytes").alias("size_bytes"),
            now_utc.alias("modified_at"),
        )
    )


def summarize_sync_plan(plan_df: DataFrame) -> DataFrame:
    """Summarize the plan per prefix: object counts by action, bytes uploaded and deleted, and synced file totals."""
    is_upload, is_skip, is_delete = (
        F.col("action") == action for action in ("UPLOAD", "SKIP", "DELETE")
    )

    def sum_bytes_if(condition: Column, size_col: str) -> Column:
        return F.sum(F.when(condition, F.col(size_col)).otherwise(0))

    return plan_df.groupBy(*FOLDER_KEYS).agg(
        F.count_if(is_upload).alias("uploaded_cnt"),
        F.count_if(is_skip).alias("skipped_cnt"),
        F.count_if(is_delete).alias("deleted_cnt"),
        sum_bytes_if(is_upload, "local_bytes").alias("uploaded_bytes"),
        sum_bytes_if(is_delete, "stored_bytes").alias("deleted_bytes"),
        F.count_if(~is_delete).alias("total_objects"),
        sum_bytes_if(~is_delete, "local_bytes").alias("total_bytes"),
    )
