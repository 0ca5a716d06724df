"""Tests for merging deliveries into an existing warehouse."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from larder.plans import changes, deliveries, merges
from larder.plans.catalog import (
    BRAND_MART,
    DIM_CATEGORY,
    FACT,
    STAGING,
    CURRENT_VERSIONS,
)
from larder.plans.core import current_products
from larder.plans.marts import MARTS
from larder.plans.rebuild import rebuild_warehouse
from larder.plans.staging import stage_delivery
from tests.builders import (
    build,
    make_record,
    make_staging_df,
    collect_sorted,
    make_updates_df,
)

INITIAL_RECORDS = (
    make_record("moves", brands="Old", main_category_en="Bars"),
    make_record("spoils", "2023-05-01", brands="Gone"),
    make_record("removed", "2024-06-01", sugars_100g="150"),
    make_record("ties", brands="Loaded", record_id=900),
    make_record("stays", "2022-02-02"),
)
DELIVERED_RECORDS = (
    make_record("moves", "2025-03-01", brands="New", main_category_en="Apples"),
    make_record("spoils", "2025-03-01", salt_100g="NaN"),
    make_record("removed", "2024-05-01"),
    make_record("ties", brands="Delivered"),
    make_record("stays", "2021-01-01", brands="Late"),
    make_record("arrives", None),
)


def read_product_brands(warehouse) -> dict[str, str]:
    return dict(
        collect_sorted(warehouse[FACT].read().select("product_code", "brand_name"))
    )


def assert_marts_match_fact(warehouse) -> None:
    for mart in MARTS:
        assert collect_sorted(warehouse[mart.table].read()) == collect_sorted(
            mart.build(warehouse[FACT].read())
        )


def test_change_feed(spark):
    staging_df = make_staging_df(spark, *INITIAL_RECORDS)
    delivery_df = stage_delivery(make_updates_df(spark, *DELIVERED_RECORDS))
    newer_versions_df = changes.find_newer_versions(
        current_products(staging_df),
        changes.get_current_versions(staging_df),
        delivery_df,
    )
    change_feed_df = changes.build_change_feed(
        changes.product_changes(newer_versions_df)
    )
    assert collect_sorted(
        change_feed_df.select("product_code", "change_type", "changed_columns")
    ) == [
        ("arrives", "insert", None),
        ("moves", "update", "brand_name,last_modified_ts,main_category_en"),
        ("spoils", "delete", None),
        ("ties", "update", "brand_name"),
    ]


def test_interrupted_merge_completes_on_retry(spark, warehouse, monkeypatch):
    build(warehouse, *INITIAL_RECORDS)
    untouched_files = [
        path for path in warehouse[FACT].read().inputFiles() if "2022-02-01" in path
    ]
    updates_df = make_updates_df(spark, *DELIVERED_RECORDS)
    for failing_table, write_method in (
        (FACT, "replace_partitions"),
        (BRAND_MART, "replace"),
    ):
        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(
                warehouse[failing_table],
                write_method,
                Mock(side_effect=ConnectionError),
            )
            merges.merge_delivery(warehouse, updates_df)

    assert merges.merge_delivery(warehouse, updates_df.union(updates_df)).isEmpty()
    assert read_product_brands(warehouse) == {
        "arrives": "Unknown",
        "moves": "New",
        "stays": "Unknown",
        "ties": "Delivered",
    }
    assert warehouse[FACT].read().count() == 4
    assert untouched_files and set(untouched_files) < set(
        warehouse[FACT].read().inputFiles()
    )
    assert collect_sorted(warehouse[DIM_CATEGORY].read()) == [
        (1, "Bars", 1),
        (2, "Unknown", 9),
        (3, "Apples", 1),
    ]
    assert_marts_match_fact(warehouse)


def test_latest_version_wins_across_deliveries_and_is_replayed_after_rebuild(
    spark, warehouse, monkeypatch
):
    build(
        warehouse, make_record("1"), make_record("2"), stages=["raw", "staging", "core"]
    )
    invalid_records = (make_record(code, "2025-01-01", nova_group="7") for code in "12")
    merges.merge_delivery(warehouse, make_updates_df(spark, *invalid_records))
    assert read_product_brands(warehouse) == {}
    corrections_df = make_updates_df(
        spark,
        make_record("1", "2024-12-31"),
        make_record("2", "2025-01-02", brands="Back"),
        first_id=10,
    )
    with monkeypatch.context() as patched:
        patched.setattr(merges, "COMPACT_EVERY", 2)
        patched.setattr(
            warehouse[STAGING],
            "read",
            Mock(side_effect=AssertionError("A later merge read staging.")),
        )
        merges.merge_delivery(warehouse, corrections_df)
    assert read_product_brands(warehouse) == {"2": "Back"}
    assert warehouse[CURRENT_VERSIONS].read().count() == 2
    rebuild_warehouse(warehouse, ["core"])
    assert read_product_brands(warehouse) == {"1": "Unknown", "2": "Unknown"}
    merges.replay_deliveries(warehouse)
    assert read_product_brands(warehouse) == {"2": "Back"}
    assert collect_sorted(warehouse[DIM_CATEGORY].read()) == [(1, "Unknown", 6)]


def test_marts_update_incrementally_without_reading_fact_table(
    spark, warehouse, monkeypatch
):
    build(warehouse, *INITIAL_RECORDS)
    with monkeypatch.context() as patched:
        patched.setattr(merges, "update_marts", mock_update_marts := Mock())
        merges.merge_delivery(warehouse, make_updates_df(spark, *DELIVERED_RECORDS))
    assert not any(
        FACT.name in path for path in mock_update_marts.call_args.args[1].inputFiles()
    )
    with monkeypatch.context() as patched:
        patched.setattr(
            warehouse[FACT],
            "read",
            Mock(side_effect=AssertionError("The marts read the fact.")),
        )
        merges.update_marts(*mock_update_marts.call_args.args)
    assert_marts_match_fact(warehouse)


def test_reloading_staging_months_is_idempotent(spark, warehouse):
    build(
        warehouse,
        make_record("january"),
        make_record("march", "2024-03-01"),
        stages=["raw", "staging"],
    )
    updates_df = make_updates_df(
        spark, make_record("late january"), make_record("late march", "2024-03-02")
    )
    for _ in range(2):
        deliveries.reload_staging_months(
            warehouse, updates_df, [date(2024, 1, 1), date(2024, 2, 1)]
        )
        assert collect_sorted(warehouse[STAGING].read().select("product_code")) == [
            ("january",),
            ("late january",),
            ("march",),
        ]
    with pytest.raises(ValueError, match="first day"):
        deliveries.reload_staging_months(warehouse, updates_df, [date(2024, 1, 15)])
