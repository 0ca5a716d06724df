"""Incremental maintenance of the brand mart from an update stream, without re-aggregating all products."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.filters import filter_plausible
from larder.operators.joins import broadcast_if_small
from larder.plans.catalog import BRAND_MART
from larder.plans.changes import select_change_image
from larder.plans.core import VERSION_ORDER, latest_versions
from larder.plans.marts import BRANDS
from larder.plans.staging import products_stg
from larder.plans.subtotals import (
    SUMMED_COLUMNS,
    update_subtotals,
    refresh_groups,
    build_subtotals_spec,
)
from larder.plans.warehouse import Warehouse
from larder.runtime import materialize
from larder.schemas import PLAUSIBLE_RANGES, STAGING_COLUMNS
from larder.sources.tables import TableSpec
from larder.streaming.sinks import foreach_batch_writer

# Accepted versions are appended, then compacted to one per product code at this interval (in batches).
COMPACT_EVERY = 16

_GROUP_KEYS = [BRANDS.key, BRANDS.distinct_of]
_STATE_COLUMNS = {
    name: STAGING_COLUMNS[name]
    for name in [
        "product_code",
        *VERSION_ORDER,
        *_GROUP_KEYS,
        *SUMMED_COLUMNS,
        *PLAUSIBLE_RANGES,
    ]
}

ACCEPTED_VERSIONS = TableSpec(
    "brand_stream_versions",
    "stg",
    _STATE_COLUMNS | {"batch_id": "bigint"},
    "Each streamed product's latest version, and those that the last few batches superseded.",
)
RUNNING_TOTALS = build_subtotals_spec(
    "brand_stream_totals",
    _GROUP_KEYS,
    "Sums over the streamed current products of each brand and category.",
)
LIVE_BRAND_MART = replace(
    BRAND_MART,
    name="mart_brand_quality_live",
    comment="The brand mart over streamed updates.",
)


def _get_product_changes(incoming_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return new or updated products, with the latest version as `after` and any previous version as `before`."""
    latest_df = materialize(latest_versions(incoming_df).select(*_STATE_COLUMNS))
    existing_df = latest_versions(
        accepted_df.join(
            broadcast_if_small(latest_df.select("product_code")), "product_code", "semi"
        )
    )
    state_struct = F.struct(*_STATE_COLUMNS)
    version_struct = F.struct(*VERSION_ORDER)
    after_df, before_df = (
        df.select(
            "product_code",
            state_struct.alias(image),
            version_struct.alias(f"{image}_version"),
        )
        for image, df in (("after", latest_df), ("before", existing_df))
    )
    return after_df.join(before_df, "product_code", "left").filter(
        "before IS NULL OR after_version > before_version"
    )


def maintain_brand_mart(
    warehouse: Warehouse, updates_df: DataFrame
) -> DataStreamWriter:
    """Incrementally update `LIVE_BRAND_MART` to match the brand mart over all updates streamed so far."""
    versions_table, totals_table, mart_table = (
        warehouse[spec] for spec in (ACCEPTED_VERSIONS, RUNNING_TOTALS, LIVE_BRAND_MART)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # For idempotency, a replayed batch ignores versions stored by its first attempt and never updates totals twice.
        previous_df = versions_table.read_or_empty().filter(
            F.col("batch_id") < batch_id
        )
        batch_label = f"batch{batch_id}"
        changes_df = materialize(
            _get_product_changes(products_stg(batch_df), previous_df)
        )
        accepted_df = changes_df.select(
            "after.*", F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        if batch_id % COMPACT_EVERY:
            versions_table.append(accepted_df)
        else:
            versions_table.replace(latest_versions(previous_df).union(accepted_df))
        before_df, after_df = (
            filter_plausible(select_change_image(changes_df, image), PLAUSIBLE_RANGES)
            for image in ("before", "after")
        )
        if totals_table.label() != batch_label:
            totals_table.replace(
                update_subtotals(totals_table.read_or_empty(), before_df, after_df),
                batch_label,
            )
        refresh_groups(
            mart_table, BRANDS, totals_table.read(), before_df.union(after_df)
        )

    return foreach_batch_writer(
        updates_df, warehouse, LIVE_BRAND_MART.name, write_batch
    )
