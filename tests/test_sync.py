"""Tests for file manifests and sync plans."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

from larder.sources import files as file_jobs
from larder.sources.inputs import INPUT_SCHEMAS
from larder.sync import manifests, plan
from tests.builders import make_df, collect_sorted

MODIFIED_AT = datetime(2026, 1, 1)


def make_inventory_df(spark, sizes: dict[str, int], checksum: bool = False):
    files = [
        (f"data/shop/full/{name}", MODIFIED_AT, b"x" * size)
        for name, size in sizes.items()
    ]
    return manifests.build_inventory(
        make_df(spark, INPUT_SCHEMAS["local_files"], files), checksum
    )


def test_sync_is_noop_after_applying_plan(spark):
    empty_manifests_df = make_df(spark, INPUT_SCHEMAS["manifests"], [])
    selected_df = plan.select_files_to_sync(
        make_inventory_df(spark, {"a": 10, "b": 20, "c": 30}), empty_manifests_df
    )
    object_sizes = {
        "raw/shop/full/a": 10,
        "raw/shop/full/b": 25,
        "raw/shop/full/d": 5,
        "raw/shop_2/full/a": 1,
    }
    objects_df = make_df(
        spark,
        INPUT_SCHEMAS["store_objects"],
        [(key, size, MODIFIED_AT) for key, size in object_sizes.items()],
    )

    def get_actions(listing_df, prune: bool = True) -> list[str]:
        return [
            row[3]
            for row in collect_sorted(
                plan.reconcile_inventory(selected_df, listing_df, prune)
            )
        ]

    assert get_actions(objects_df) == ["SKIP", "UPLOAD", "UPLOAD", "DELETE"]
    assert get_actions(objects_df, prune=False) == ["SKIP", "UPLOAD", "UPLOAD"]
    plan_df = plan.reconcile_inventory(selected_df, objects_df)
    assert collect_sorted(plan.summarize_sync_plan(plan_df)) == [
        ("shop", "full", 2, 1, 1, 50, 5, 3, 60)
    ]
    synced_df = make_df(
        spark,
        INPUT_SCHEMAS["store_objects"],
        collect_sorted(plan.apply_plan(plan_df, objects_df)),
    )
    assert ("raw/shop_2/full/a", 1, MODIFIED_AT) in collect_sorted(synced_df)
    assert get_actions(synced_df) == ["SKIP"] * 3


def test_manifest_audit_detects_checksum_mismatch_with_same_size(spark, tmp_path):
    files_df = make_inventory_df(spark, {"a": 1, "b": 2, "_empty": 0}, checksum=True)
    manifests.write_manifests(
        manifests.build_manifest_entries(files_df), str(tmp_path / "out")
    )
    manifests_df = manifests.read_manifests(spark, str(tmp_path / "out"))
    changed_df = files_df.replace(
        hashlib.sha256(b"xx").hexdigest(), hashlib.sha256(b"yy").hexdigest()
    )
    assert [
        row[2]
        for row in collect_sorted(manifests.audit_manifests(manifests_df, changed_df))
    ] == ["ok", "ok", "checksum_differs"]


def test_large_manifest_is_single_record_fully_read_by_audit_and_sync(spark, tmp_path):
    names_df = spark.range(60_000).selectExpr(
        "concat(if(id < 2, 'stall', 'shop'), '/full/\"', id) AS name"
    )
    files_df = names_df.selectExpr(
        "concat('data/', name) AS local_path",
        "2L AS size_bytes",
        "string(null) AS sha256",
    )
    manifests.write_manifests(
        manifests.build_manifest_entries(files_df), str(tmp_path / "out")
    )
    manifests_df = manifests.read_manifests(spark, str(tmp_path / "out"))
    records = [json.loads(text) for _, text in collect_sorted(manifests_df)]
    assert [(len(record["files"]), record["total_bytes"]) for record in records] == [
        (59_998, 119_996),
        (2, 4),
    ]
    assert collect_sorted(
        manifests.audit_manifests(manifests_df, files_df).groupBy("status").count()
    ) == [("ok", 60_000)]
    objects_df = names_df.selectExpr(
        "concat('raw/', name) AS object_key", "2L AS size_bytes"
    )
    plan_df = plan.reconcile_inventory(
        plan.select_files_to_sync(files_df, manifests_df), objects_df
    )
    assert collect_sorted(plan_df.groupBy("action").count()) == [("SKIP", 60_000)]


def test_inventory_scan_lists_all_files_with_sizes_and_checksums(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_jobs, "ENTRIES_PER_TASK", 1)
    contents = {
        ".hidden": b"a",
        "_marker/b.gz": b"b",
        "deep er/100%.csv": b"abc" * 4_000_000,
        "deep er/x/empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / "my data" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my data" / name).write_bytes(content)
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert (
        collect_sorted(manifests.scan_root_inventory(spark, str(tmp_path / "my data")))
        == expected
    )
