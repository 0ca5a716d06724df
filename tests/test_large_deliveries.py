"""Tests for deliveries with too many product codes to broadcast. All products are synthetic."""

from __future__ import annotations

import random

import pytest

from larder.operators import joins
from larder.plans import changes, merges
from larder.plans.catalog import FACT, STAGING
from larder.plans.marts import MARTS
from larder.plans.rebuild import rebuild_warehouse
from larder.plans.staging import stage_delivery
from larder.plans.subtotals import compute_subtotals
from larder.sources.inputs import stream_input
from larder.streaming.products import upsert_fact
from larder.streaming.sinks import run_available_now
from tests.builders import (
    build,
    make_df,
    make_record,
    collect_sorted,
    make_updates_df,
    with_lineage,
    write_input,
)
from tests.disk import shuffle_bytes

# Incompressible ingredient text accounts for nearly all of the fact table's size.
INITIAL_RECORDS = [
    make_record(
        str(n), brands="Old", ingredients_text=random.Random(n).randbytes(5000).hex()
    )
    for n in range(300)
]
FACT_BYTES = sum(len(row["ingredients_text"]) for row in INITIAL_RECORDS)
DELIVERED_RECORDS = [
    make_record("1", "2025-01-01", brands="New"),
    make_record("2", "2025-01-01", sugars_100g="150"),
    make_record("3", "2020-01-01", brands="Late"),
    make_record("added", brands="New"),
]


@pytest.fixture
def built(spark, warehouse, monkeypatch):
    """Yield a warehouse built from the initial records, with broadcast joins disabled."""
    build(warehouse, *INITIAL_RECORDS, stages=["raw", "staging", "core"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield warehouse
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("cells", [1, 1000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(joins, "FILTER_CELLS", cells)
    values = [(None,), *((str(n),) for n in range(200))]
    df = make_df(spark, "code string", values * 2)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, make_df(spark, "code string", values[:30] * 2)
    )
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
    assert (
        unmatched_keys := set(collect_sorted(unmatched_df))
    ) and not unmatched_keys & set(values[:30])


def test_change_detection_does_not_shuffle_fact_table(spark, built):
    current_df = changes.get_current_versions(built[STAGING].read())
    delivery_df = make_updates_df(spark, *DELIVERED_RECORDS)
    with shuffle_bytes(spark) as shuffled:
        changed_rows = changes.find_newer_versions(
            built[FACT].read(), current_df, stage_delivery(delivery_df)
        ).collect()
    brands = {
        row.product_code: [
            version and version.brand_name for version in (row.before, row.after)
        ]
        for row in changed_rows
    }
    assert brands == {"1": ["Old", "New"], "2": ["Old", None], "added": [None, "New"]}
    assert 0 < shuffled.total < FACT_BYTES / 10


def assert_merged(warehouse) -> None:
    expected = {str(n): "Old" for n in range(300) if n != 2} | {
        "1": "New",
        "added": "New",
    }
    assert collect_sorted(
        warehouse[FACT].read().select("product_code", "brand_name")
    ) == sorted(expected.items())
    subtotals_df = compute_subtotals(
        warehouse[FACT].read(), [mart.key for mart in MARTS]
    )
    assert collect_sorted(warehouse[merges.MART_SUBTOTALS].read()) == collect_sorted(
        subtotals_df
    )


def test_merge_does_not_shuffle_unchanged_products(spark, built):
    with shuffle_bytes(spark) as shuffled:
        merges.merge_delivery(built, make_updates_df(spark, *DELIVERED_RECORDS))
    assert_merged(built)
    assert 0 < shuffled.total < FACT_BYTES / 10


def test_rebuild_and_streaming_upsert_do_not_shuffle_single_version_products(
    spark, built, tmp_path, monkeypatch
):
    # This limit is large enough to broadcast the single category, but not the delivery's product codes.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 60)
    write_input(tmp_path, "product_updates", with_lineage(DELIVERED_RECORDS))
    with shuffle_bytes(spark) as shuffled:
        rebuild_warehouse(built, ["core"])
        run_available_now(
            upsert_fact(built, stream_input(spark, str(tmp_path), "product_updates"))
        )
    assert_merged(built)
    assert 0 < shuffled.total < FACT_BYTES / 10
