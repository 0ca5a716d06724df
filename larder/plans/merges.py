"""Incrementally merge deliveries into the category dimension, the fact table and the marts.

Each merge is recorded in a write-ahead log and then applied to each table in idempotent steps. An
interrupted merge is completed by the next one. Only the first merge after a rebuild scans staging and
the full fact table, to initialize the current version of each product code and the mart subtotals.

A rebuild uses only the raw layer. All merged records are retained, and the first merge after a
rebuild replays them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import fits_broadcast, split_by_bloom_filter
from larder.operators.ranking import latest_per_key
from larder.plans.catalog import (
    DIM_CATEGORY,
    FACT,
    MERGED_UPDATES,
    MONTH_COLUMN,
    STAGING,
    CURRENT_VERSIONS,
)
from larder.plans.changes import (
    extend_categories,
    product_changes,
    select_change_image,
    get_current_versions,
    find_newer_versions,
)
from larder.plans.core import attach_category_id
from larder.plans.marts import MARTS
from larder.plans.staging import stage_delivery
from larder.plans.subtotals import (
    update_subtotals,
    refresh_groups,
    compute_subtotals,
    build_subtotals_spec,
)
from larder.plans.warehouse import Warehouse
from larder.runtime import (
    materialize,
    create_empty_df,
    run_concurrently,
    write_and_read,
)
from larder.schemas import PRODUCT_COLUMNS, STAGING_COLUMNS, to_ddl
from larder.sources.folders import Folder, VersionedFolder, get_version_label, number_of
from larder.sources.inputs import INPUT_SCHEMAS

# Merges append to the current versions table. Every Nth merge compacts it to one row per product code.
COMPACT_EVERY = 16

_MART_KEYS = [mart.key for mart in MARTS]
MART_SUBTOTALS = build_subtotals_spec(
    "mart_subtotals", _MART_KEYS, "The sums from which merges keep the marts current."
)

_NEWER_VERSION_COLUMNS = CURRENT_VERSIONS.columns | dict.fromkeys(
    ["after", "before"], f"struct<{to_ddl(PRODUCT_COLUMNS)}>"
)
_APPLIED = "_APPLIED"


def _get_merge_log(warehouse: Warehouse) -> VersionedFolder:
    return VersionedFolder(warehouse.location("stg") / "merges")


def _get_build_label(warehouse: Warehouse) -> str:
    return f"build{number_of(warehouse[FACT].base())}"


def _read_merge_part(
    merge_folder: Folder, part: str, columns: dict[str, str]
) -> DataFrame:
    return merge_folder.spark.read.schema(to_ddl(columns)).parquet(
        (merge_folder / part).path
    )


def _store_merged_records(warehouse: Warehouse, records: DataFrame) -> None:
    merged_table = warehouse[MERGED_UPDATES]
    if merged_table.exists():
        merged_table.append_unseen(records, ["record_id"])
    else:
        merged_table.replace(records)


def _update_current_versions(
    warehouse: Warehouse, winners: DataFrame, merge_number: int
) -> None:
    versions_table = warehouse[CURRENT_VERSIONS]
    new_versions = winners.select(*CURRENT_VERSIONS.columns)
    if merge_number % COMPACT_EVERY:
        versions_table.append(new_versions)
    else:
        versions_table.replace(
            latest_per_key(
                versions_table.read().union(new_versions), ["product_code"], ["version"]
            )
        )


def _update_fact(
    warehouse: Warehouse, records: DataFrame, changes: DataFrame, label: str
) -> None:
    category_table = warehouse[DIM_CATEGORY]
    changed_codes = changes.select("product_code")
    if category_table.label() != label:
        category_table.replace(
            extend_categories(category_table.read(), records).drop("is_new"), label
        )
    # Safe to collect: there is at most one row per calendar month.
    months = (
        select_change_image(changes, "before")
        .union(select_change_image(changes, "after"))
        .select(MONTH_COLUMN)
        .distinct()
        .collect()
    )
    if not months:
        return
    fact = warehouse[FACT].read()
    upserts = attach_category_id(
        select_change_image(changes, "after"), category_table.read()
    )
    # Unchanged rows are already clustered by month, so they can be rewritten without a shuffle.
    if fits_broadcast(changed_codes):
        updated_fact = fact.join(
            F.broadcast(changed_codes), "product_code", "anti"
        ).unionByName(FACT.cluster(upserts))
    else:
        candidates, unchanged = split_by_bloom_filter(fact, changed_codes)
        updated_fact = unchanged.unionByName(
            FACT.cluster(
                candidates.join(changed_codes, "product_code", "anti").unionByName(
                    upserts
                )
            )
        )
    warehouse[FACT].replace_partitions(
        updated_fact, [month for (month,) in months], is_clustered=True
    )


def update_marts(warehouse: Warehouse, changes: DataFrame, label: str) -> None:
    """Apply the output of `product_changes` to the subtotals and stored marts. Idempotent per `label`."""
    subtotals_table = warehouse[MART_SUBTOTALS]
    before = select_change_image(changes, "before")
    after = select_change_image(changes, "after")
    if subtotals_table.label() != label:
        subtotals_table.replace(
            update_subtotals(subtotals_table.read(), before, after), label
        )
    refresh_mart = partial(
        refresh_groups, totals=subtotals_table.read(), products=before.union(after)
    )
    existing_marts = (mart for mart in MARTS if warehouse[mart.table].exists())
    run_concurrently(
        warehouse.spark,
        (partial(refresh_mart, warehouse[mart.table], mart) for mart in existing_marts),
    )


def _apply_merge(warehouse: Warehouse, merge_folder: Folder) -> DataFrame:
    records = _read_merge_part(merge_folder, "records", STAGING_COLUMNS)
    winners = _read_merge_part(merge_folder, "winners", _NEWER_VERSION_COLUMNS)
    changes = product_changes(winners)
    label = f"merge{number_of(merge_folder)}"
    if not (merge_folder / _APPLIED).exists():
        steps = [
            partial(_store_merged_records, warehouse, records),
            partial(
                _update_current_versions, warehouse, winners, number_of(merge_folder)
            ),
            partial(_update_fact, warehouse, records, changes, label),
            partial(update_marts, warehouse, changes, label),
        ]
        run_concurrently(warehouse.spark, [] if records.isEmpty() else steps)
        merge_folder.touch(_APPLIED)
    return changes


def _finish_last_merge(warehouse: Warehouse) -> bool:
    """Return whether a merge has been logged since the last rebuild, completing it if it was interrupted."""
    last_merge = _get_merge_log(warehouse).latest()
    if last_merge is None or get_version_label(last_merge) != _get_build_label(
        warehouse
    ):
        return False
    _apply_merge(warehouse, last_merge)
    return True


def merge_delivery(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge raw `updates` into the dimension, the fact table and any existing marts, and return the changes.

    Previously merged records are skipped. Only the mart groups and fact month partitions that contain
    a changed product are recomputed.
    """
    has_prior_merge = _finish_last_merge(warehouse)
    merged_table = warehouse[MERGED_UPDATES]
    fact = warehouse[FACT].read()
    versions_table = warehouse[CURRENT_VERSIONS]
    records = stage_delivery(updates)
    if merged_table.exists():
        records = merged_table.unseen(materialize(records), ["record_id"])
    if not has_prior_merge:
        records = records.unionByName(merged_table.read_or_empty())
        init_versions = partial(
            versions_table.replace, get_current_versions(warehouse[STAGING].read())
        )
        init_subtotals = partial(
            warehouse[MART_SUBTOTALS].replace, compute_subtotals(fact, _MART_KEYS)
        )
        run_concurrently(warehouse.spark, [init_versions, init_subtotals])
    with _get_merge_log(warehouse).writing(_get_build_label(warehouse)) as merge_folder:
        records = write_and_read(records, (merge_folder / "records").path)
        find_newer_versions(fact, versions_table.read(), records).write.parquet(
            (merge_folder / "winners").path
        )
    return _apply_merge(warehouse, merge_folder)


def replay_deliveries(warehouse: Warehouse) -> None:
    """Replay the records merged before the last rebuild, without waiting for another delivery."""
    if not _finish_last_merge(warehouse) and warehouse[MERGED_UPDATES].exists():
        merge_delivery(
            warehouse,
            create_empty_df(warehouse.spark, INPUT_SCHEMAS["product_updates"]),
        )
