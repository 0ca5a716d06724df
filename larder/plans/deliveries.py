"""Load an incremental delivery into staging only, to be picked up by the next rebuild of the core tables.

By contrast, `plans.merges` updates the fact table and marts immediately. Load each delivery through
one of these two paths, not both.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from larder.functions.timestamps import is_one_of_dates
from larder.operators.ranking import group_count
from larder.plans.catalog import MONTH_COLUMN, STAGING
from larder.plans.staging import products_stg, stage_delivery
from larder.plans.warehouse import Warehouse
from larder.runtime import materialize


def append_to_staging(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Append a delivery to the staging table and return `rows_before` and `rows_appended` per month."""
    staging_table = warehouse[STAGING]
    staged_updates = materialize(stage_delivery(updates))
    counts_before = materialize(
        group_count(staging_table.read(), MONTH_COLUMN, name="rows_before")
    )
    staging_table.append(staged_updates)
    return counts_before.join(
        group_count(staged_updates, MONTH_COLUMN, name="rows_appended"),
        MONTH_COLUMN,
        "full",
    ).fillna(0)


def reload_staging_months(
    warehouse: Warehouse, updates: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Overwrite the staging partitions for `months` from the raw table and `updates`; return the updates loaded."""
    if any(month.day != 1 for month in months):
        raise ValueError("A month is named by its first day.")
    is_target_month = is_one_of_dates(MONTH_COLUMN, months)
    reloaded_df = products_stg(
        warehouse.read_raw(),
        midway=lambda df: STAGING.cluster(df.filter(is_target_month)),
    )
    staged_updates = materialize(stage_delivery(updates).filter(is_target_month))
    warehouse[STAGING].replace_partitions(
        reloaded_df.union(STAGING.cluster(staged_updates)), months, is_clustered=True
    )
    return staged_updates
