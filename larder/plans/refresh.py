"""Land gzip dumps in a warehouse's raw layer, and refresh every table from them."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import functions as F

from larder.plans.catalog import LANDING_RUNS
from larder.plans.projection import (
    SAMPLE_ROWS,
    DumpValidationResult,
    DumpsRefused,
    LoadConfig,
    validate_dumps,
    get_projection_row_count,
)
from larder.plans.rebuild import rebuild_warehouse
from larder.plans.warehouse import Warehouse
from larder.runtime import create_local_df, run_concurrently, union_by_name
from larder.schemas import to_ddl
from larder.sources.files import copy_files
from larder.sources.folders import Folder, get_version_label, number_of
from larder.sync.manifests import (
    FILE_KINDS,
    scan_folders_inventory,
    build_manifest_entries,
    write_manifests,
)

# Default row limit for each mode; None means no limit.
ROW_LIMITS = {"sample": SAMPLE_ROWS, "full": None}


def _archive_source_dumps(
    warehouse: Warehouse, validation: DumpValidationResult, projection: Folder
) -> str:
    """Archive the source dumps of `projection` unless already archived. Return "built" or "reused"."""
    label = f"for{number_of(projection)}"
    latest_archive = warehouse.landed_dumps.latest()
    if latest_archive and get_version_label(latest_archive) == label:
        return "reused"
    source = Folder(warehouse.spark, validation.load.source).qualified()
    paths = [file.path for file in validation.files]
    base_path = source.parent.path if paths == [source.path] else source.path
    with warehouse.landed_dumps.writing(label) as version:
        path_pairs = [
            (path, version.path + path.removeprefix(base_path)) for path in paths
        ]
        copy_files(
            create_local_df(warehouse.spark, "path string, target string", path_pairs)
        )
    return "built"


def _write_manifest(
    warehouse: Warehouse,
    config: LoadConfig,
    statuses: dict[Folder, str],
    checksum: bool,
) -> None:
    files = union_by_name(
        scan_folders_inventory([folder], warehouse.root, checksum).withColumn(
            "status", F.lit(status)
        )
        for folder, status in statuses.items()
    )
    entries = build_manifest_entries(
        files, area="raw", kinds=FILE_KINDS | {"source_csv_gz": ("source/", ".gz")}
    )
    with warehouse.output("manifest").writing() as version:
        write_manifests(
            entries,
            version.path,
            source_candidates=F.array(F.lit(config.source)),
            projection_row_limit=F.lit(config.row_limit).cast("bigint"),
            rows_written=F.lit(get_projection_row_count(warehouse.landed_csv.latest())),
        )


def _write_prune_plan(warehouse: Warehouse) -> None:
    stale_files = scan_folders_inventory(
        warehouse.landed_dumps.unused() + warehouse.landed_csv.unused(),
        warehouse.root,
        False,
    )
    plan = stale_files.selectExpr(
        "local_path AS object_key", "'DELETE' AS action", "size_bytes AS stored_bytes"
    )
    with warehouse.output("prune_plan").writing() as version:
        plan.write.parquet(version.path)


def _log_run(
    warehouse: Warehouse,
    config: LoadConfig,
    status: str,
    rows_written: int = 0,
    reason: str | None = None,
) -> None:
    runs_table = warehouse[LANDING_RUNS]
    now = datetime.now(UTC).replace(tzinfo=None)
    run_no = runs_table.read().count() + 1 if runs_table.exists() else 1
    run_record = (
        run_no,
        now,
        warehouse.mode,
        config.source,
        config.row_limit,
        status,
        rows_written,
        reason,
    )
    (runs_table.append if runs_table.exists() else runs_table.replace)(
        create_local_df(warehouse.spark, to_ddl(LANDING_RUNS.columns), [run_record])
    )


def land_dumps(
    warehouse: Warehouse,
    source: str,
    *,
    row_cap: int | None = None,
    capped: bool = True,
    force: bool = False,
    checksum: bool = False,
    **options: bool,
) -> None:
    """Load the dumps at `source` into the raw layer for the warehouse's mode.

    Full mode lands every record and archives the dumps; sample mode lands the first 250,000 records,
    or all if `capped` is false. `row_cap` overrides the limit in both modes. A completed landing with the
    same source and settings is reused unless `force` is set. `options` are passed to `LoadConfig`.

    Every run is logged in `LANDING_RUNS`. A rejected load raises without replacing any data. A successful
    one writes a manifest, and a `prune_plan` listing the mode's superseded landing files for a retention job.
    """
    config = LoadConfig(
        source,
        ROW_LIMITS[warehouse.mode] if capped and row_cap is None else row_cap,
        **options,
    )
    needs_build = force or not config.made(warehouse.landed_csv.latest())
    try:
        validation = validate_dumps(
            warehouse.spark, config, warehouse.output("rejected")
        )
        if needs_build:
            validation.project(warehouse.landed_csv)
    except (DumpsRefused, FileNotFoundError) as error:
        _log_run(warehouse, config, "refused", reason=str(error))
        raise
    projection = warehouse.landed_csv.latest()
    statuses = {projection: "built" if needs_build else "reused"}
    if warehouse.mode == "full":
        status = _archive_source_dumps(warehouse, validation, projection)
        statuses[warehouse.landed_dumps.latest()] = status
    run_concurrently(
        warehouse.spark,
        [
            partial(_write_manifest, warehouse, config, statuses, checksum),
            partial(_write_prune_plan, warehouse),
            partial(
                _log_run,
                warehouse,
                config,
                statuses[projection],
                get_projection_row_count(projection) if needs_build else 0,
            ),
        ],
    )


def refresh_warehouse(
    warehouse: Warehouse, source: str, **options: int | bool | None
) -> None:
    """Land the dumps at `source` and rebuild every table from them. `options` are passed to `land_dumps`."""
    land_dumps(warehouse, source, **options)
    rebuild_warehouse(warehouse)
