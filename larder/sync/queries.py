"""Entry points that run each file job on a directory of input tables, writing to `output` or a scratch path."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import run_concurrently, new_scratch_path, write_and_read
from larder.sources.inputs import read_input
from larder.sync import manifests, plan


def file_manifest(
    spark: SparkSession,
    input_dir: str,
    checksum: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Write the JSON manifests, and return every listed file with its kind, size and checksum."""
    entries_df = manifests.build_manifest_entries(
        manifests.build_inventory(read_input(spark, input_dir, "local_files"), checksum)
    )
    manifests.write_manifests(
        entries_df, output or new_scratch_path(spark, "manifests")
    )
    return entries_df.select(
        "dataset",
        "load_mode",
        "relative_path",
        "kind",
        "size_bytes",
        "sha256",
        "total_bytes",
    )


def manifest_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each file listed in a manifest still exists with the recorded size and checksum."""
    inventory_df = manifests.build_inventory(
        read_input(spark, input_dir, "local_files")
    )
    return manifests.audit_manifests(
        read_input(spark, input_dir, "manifests"), inventory_df
    )


def raw_sync_plan(
    spark: SparkSession, input_dir: str, prune: bool = True, output: str | None = None
) -> DataFrame:
    """Write the plan of uploads, skips and deletions for the raw store, and return it."""
    inventory_df = manifests.build_inventory(
        read_input(spark, input_dir, "local_files"), checksum=False
    )
    selected_df = plan.select_files_to_sync(
        inventory_df, read_input(spark, input_dir, "manifests")
    )
    plan_df = plan.reconcile_inventory(
        selected_df, read_input(spark, input_dir, "store_objects"), prune
    )
    return write_and_read(plan_df, output)


def raw_sync_report(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sync plan, the resulting object listing and the run report, and return the report."""
    output = output or new_scratch_path(spark, "sync")
    plan_df = raw_sync_plan(spark, input_dir, output=f"{output}/plan")
    listing_df = plan.apply_plan(plan_df, read_input(spark, input_dir, "store_objects"))
    report_df, _ = run_concurrently(
        spark,
        [
            partial(
                write_and_read, plan.summarize_sync_plan(plan_df), f"{output}/report"
            ),
            partial(listing_df.write.parquet, f"{output}/listing"),
        ],
    )
    return report_df
