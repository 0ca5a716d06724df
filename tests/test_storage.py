"""Tests for table storage and raw CSV landing."""

from __future__ import annotations

import csv
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.plans.warehouse import Warehouse
from larder.schemas import RAW_COLUMNS
from larder.sources.raw_csv import read_projected_csv, write_projected_csv
from larder.sources.tables import TableSpec
from tests.builders import make_df, make_raw_df, make_record, collect_sorted

NOTES_SPEC = TableSpec(
    "notes",
    "stg",
    {"month": "date", "note": "string"},
    "It's a table.",
    "month",
    {"month": "A \\."},
)
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def make_notes_df(spark, *rows):
    return make_df(spark, "month date, note string", rows)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Unregister the notes table and reopen the warehouse, simulating a new session with an empty catalog."""
    warehouse.spark.sql(f"DROP TABLE {warehouse[NOTES_SPEC].name}")
    return Warehouse(
        warehouse.spark, warehouse.root.path, warehouse.dataset, warehouse.mode
    )


def test_overwrites_clears_and_appends_to_partitions(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    table.replace(make_notes_df(spark, (JAN, "kept"), (FEB, "old"), (MAR, "emptied")))
    january_files = [path for path in table.read().inputFiles() if str(JAN) in path]
    table.replace_partitions(make_notes_df(spark, (FEB, "first try")), [FEB])
    table.replace_partitions(
        make_notes_df(spark, (FEB, "new"), (JAN, "not chosen")), [FEB, MAR]
    )
    table.append(make_notes_df(spark, (FEB, "more"), (APR, "late")))

    expected = [(JAN, "kept"), (FEB, "more"), (FEB, "new"), (APR, "late")]
    assert collect_sorted(table.read()) == expected
    assert january_files and set(january_files) < set(table.read().inputFiles())
    assert collect_sorted(reopen_warehouse(warehouse)[NOTES_SPEC].read()) == expected
    assert [folder.name for folder in warehouse.unused_folders()] == ["v00000002-patch"]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    table.replace(make_notes_df(spark, (JAN, "safe")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.read().withColumn(
                "note", F.raise_error(F.lit("stopped")).cast("string")
            )
        )
    assert collect_sorted(reopen_warehouse(warehouse)[NOTES_SPEC].read()) == [
        (JAN, "safe")
    ]
    table.replace(table.read().withColumn("month", F.lit(FEB)))
    assert collect_sorted(table.read()) == [(FEB, "safe")]


def test_append_retry_with_unregistered_partition_is_idempotent(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    notes_df = make_notes_df(spark, (JAN, "a"), (FEB, "b"))
    table.replace(make_notes_df(spark))
    table.append(notes_df)
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (month = '{FEB}')")
    table.append_unseen(notes_df, ["note"])
    assert collect_sorted(table.read()) == collect_sorted(notes_df)


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    with pytest.raises(LookupError):
        table.read()
    table.replace(make_notes_df(spark))
    with pytest.raises(
        ValueError,
        match="month is string but should be date; note is absent.*extra is int",
    ):
        table.append(make_df(spark, "month string, extra int", []))
    table.append(make_notes_df(spark, (JAN, "any order")).select("note", "month"))
    assert collect_sorted(table.read()) == [(JAN, "any order")]


def test_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    table = warehouse[NOTES_SPEC]
    make_notes_df(spark, (JAN, "someone else's")).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="isn't an external table"):
        table.replace(make_notes_df(spark))
    assert collect_sorted(spark.table(table.name)) == [(JAN, "someone else's")]


def test_raw_landing_round_trips_arbitrary_text(spark, warehouse):
    # Build synthetic values from tokens that CSV readers often mishandle.
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NULL",
        "null",
        "é",
        "😀",
        "\ufeff",
        "\x00",
        "a",
    ]
    rng = random.Random(5)
    records = [
        {name: "".join(rng.choices(tokens, k=rng.randrange(4))) for name in RAW_COLUMNS}
        | {"source_path": rng.choice(["", "a/b.csv", "A/b.csv", "~2F @+*", "я" * 150])}
        for _ in range(400)
    ]
    records += [
        {"source_path": "a/b.csv"},
        {"source_path": "a/b.csv", "ingredients_text": 'long, "text"\n' * 20_000},
    ]
    warehouse.land_raw(make_raw_df(spark, *records))
    warehouse.register_raw()
    warehouse.register_raw()

    landed_records = (
        warehouse.read_raw()
        .orderBy("source_path", "record_id")
        .drop("record_id")
        .toArrow()
        .to_pylist()
    )
    sorted_records = sorted(records, key=lambda record: record["source_path"])
    assert landed_records == [
        dict.fromkeys(RAW_COLUMNS, "") | record for record in sorted_records
    ]


def test_externally_landed_csv_uses_file_name_as_source_path(warehouse):
    with pytest.raises(LookupError):
        warehouse.read_raw()
    landing_dir = Path(warehouse.landed_csv.root.path.removeprefix("file:"))
    landing_dir.mkdir(parents=True)
    (landing_dir / "my products.csv").write_text(
        "any,header\n007,url,2024-01-15,Oat bar\n"
    )
    landed_df = warehouse.read_raw().select(
        "product_code", "product_name", "sodium_100g", "source_path"
    )
    assert collect_sorted(landed_df) == [("007", "Oat bar", "", "my products.csv")]


def test_splits_large_source_into_part_files_preserving_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = make_raw_df(
        session, *(make_record(str(n), brands='A, "B"') for n in range(100))
    )
    write_projected_csv(raw_df, str(tmp_path / "raw"))

    files = sorted(Path(tmp_path).rglob("part-*.csv"))
    assert len(files) > 1
    assert next(csv.reader(files[0].read_text().splitlines())) == list(RAW_COLUMNS)
    assert (
        files[0].read_bytes().split(b"\n")[1]
        == b'0,,2024-01-15,Oat bar,,,,"A, ""B"""' + b"," * 28
    )
    codes_df = (
        read_projected_csv(session, str(tmp_path / "raw"))
        .orderBy("record_id")
        .select("product_code")
    )
    assert [int(row[0]) for row in codes_df.collect()] == list(range(100))
