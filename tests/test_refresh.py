"""Tests for loading gzip dumps and for rebuilding and querying the warehouse."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest

from larder import cli
from larder.plans import marts, projection, rebuild, refresh
from larder.plans.access import data_dictionary, query_tables
from larder.plans.catalog import ANALYST_TABLES, BRAND_MART, FACT, LANDING_RUNS, STAGING
from larder.plans.warehouse import Warehouse
from larder.sources import dumps, volumes
from larder.sources.quoted_lines import join_quoted_lines
from larder.sync.manifests import read_manifests
from tests.builders import (
    DUMP_HEADER,
    build,
    make_dump_line,
    make_record,
    collect_sorted,
    with_lineage,
    write_gzip_dump,
    write_input,
)


def product_line(
    code: str, name: str = "Oat bar", header: list[str] = DUMP_HEADER
) -> bytes:
    return make_dump_line(
        header, code=code, product_name=name, last_modified_datetime="2024-01-15"
    )


@pytest.fixture
def source(tmp_path) -> str:
    reversed_header = DUMP_HEADER[::-1]
    lines = [product_line("1"), product_line("2", "older"), product_line("2", "later")]
    write_gzip_dump(tmp_path / "dumps/a.csv.gz", *lines)
    write_gzip_dump(
        tmp_path / "dumps/b.csv.gz",
        product_line("1", "from b", reversed_header),
        header=reversed_header,
    )
    incomplete_header = [name for name in DUMP_HEADER if name not in ("code", "brands")]
    write_gzip_dump(tmp_path / "dumps/lacking.csv.gz", b"9", header=incomplete_header)
    write_gzip_dump(tmp_path / "dumps/void.csv.gz", header=None)
    return str(tmp_path / "dumps")


def names(df) -> list[tuple]:
    return collect_sorted(df.select("product_code", "product_name"))


def read_latest_manifest(warehouse) -> dict:
    return json.loads(
        read_manifests(
            warehouse.spark, warehouse.output("manifest").latest().path
        ).first()[1]
    )


def test_gzip_reader_round_trips_records(spark, tmp_path):
    # Synthetic records covering every quoting style and an invalid UTF-8 byte.
    records = [
        b'"a\tb"\t"say ""hi"""',
        b'"one\n\n""two""\n"\t"\n"\tx',
        b"",
        b'5" nail\tback\\',
        b"\xff\r",
        b'""\t"open',
    ]
    write_gzip_dump(tmp_path / "one.csv.gz", *records, header=None)
    dump_df = dumps.read_dump(spark, str(tmp_path / "one.csv.gz")).orderBy("record_no")
    actual = dump_df.select(
        "record_bytes", dumps.split_fields(dump_df.record_bytes)
    ).collect()
    assert [row[0] for row in actual] == records
    assert [row[1] for row in actual] == [
        ["a\tb", 'say "hi"'],
        ['one\n\n"two"\n', "\n", "x"],
        [""],
        ['5" nail', "back\\"],
        ["�\r"],
        ["", "open"],
    ]


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 100])
def test_unclosed_quote_does_not_consume_subsequent_records(chunk_lines):
    # Synthetic records, two of which have an unclosed quote.
    records = [
        b'1\t"stray',
        b"2",
        b'3\t"fine"',
        b'"4\n""\n"\t"\n"\r',
        b"",
        b'"stray ""too""',
        b"6",
        b'7\t""',
    ]
    lines = pa.array(b"\n".join(records).split(b"\n"))
    chunks = (
        lines[start : start + chunk_lines]
        for start in range(0, len(lines), chunk_lines)
    )
    actual = pa.Table.from_batches(join_quoted_lines(chunks)).to_pydict()
    assert actual == {
        "record_bytes": records,
        "open_quote": [b"stray" in record for record in records],
    }


def test_unclosed_quote_raises_only_in_strict_mode(spark, tmp_path):
    write_gzip_dump(
        tmp_path / "[a].gz",
        *(product_line(str(n), '"Oat' if n == 1 else "Oat") for n in range(1000)),
    )
    assert (
        projection.project_dumps(
            spark, str(tmp_path / "[a].gz"), str(tmp_path / "raw")
        ).count()
        == 1000
    )
    with pytest.raises(projection.DumpsRefused, match="never closes in 1 records"):
        projection.project_dumps(
            spark,
            str(tmp_path / "[a].gz"),
            str(tmp_path / "raw"),
            force=True,
            strict=True,
        )


def test_validates_all_headers_and_lists_all_rejections_despite_row_cap(
    spark, source, tmp_path
):
    # Synthetic invalid inputs: a non-gzip file, and headers prefixed with a byte-order mark.
    (Path(source) / "c.csv.gz").write_bytes(b"not gzip")
    for index in range(40):
        write_gzip_dump(
            Path(source) / f"z{index}.csv.gz",
            header=[f"\ufeff{DUMP_HEADER[0]}", *DUMP_HEADER[1:]],
        )
    expected_errors = "c.csv.gz is unreadable; lacking.csv.gz lacks the columns code,brands; void.csv.gz is empty; z0.csv.gz"
    with pytest.raises(
        projection.DumpsRefused,
        match=f"Rejected 43 of 45 dumps, all listed in .*: {expected_errors}",
    ):
        projection.project_dumps(
            spark, source, str(tmp_path / "raw"), row_cap=1, strict=True
        )
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in tmp_path.glob("raw/_rejected/*/part*.json")
        )
        == 43
    )


def test_landing_respects_options_and_rejected_run_leaves_data_unchanged(
    spark, warehouse, tmp_path
):
    def run_landing(**options) -> tuple:
        refresh.land_dumps(warehouse, str(dump_path), **options)
        manifest = read_latest_manifest(warehouse)
        (status,) = {file["status"] for file in manifest["files"]}
        return manifest["projection_row_limit"], manifest["rows_written"], status

    lines = [
        "\t".join(DUMP_HEADER).encode(),
        *(make_dump_line(code=str(n), sodium_100g='"1\r\n"') for n in range(10)),
    ]
    write_gzip_dump(
        dump_path := tmp_path / "windows.csv.gz",
        *(line + b"\r" for line in lines),
        b"",
        header=None,
    )
    assert run_landing(crlf=True, row_cap=4) == (4, 4, "built")
    superseded_paths = {
        file["local_path"] for file in read_latest_manifest(warehouse)["files"]
    }
    assert run_landing(crlf=True) == (None, 10, "built")
    with pytest.raises(projection.DumpsRefused):
        run_landing(force=True)
    assert run_landing(crlf=True) == (None, 10, "reused")
    assert (
        collect_sorted(warehouse.read_raw().select("sodium_100g")) == [("1\r\n",)] * 10
    )
    logged_runs = [row[4:7] for row in collect_sorted(warehouse[LANDING_RUNS].read())]
    assert logged_runs == [
        (4, "built", 4),
        (None, "built", 10),
        (None, "refused", 0),
        (None, "reused", 0),
    ]
    assert {
        row[0]
        for row in spark.read.parquet(
            warehouse.output("prune_plan").latest().path
        ).collect()
    } == superseded_paths


def test_projection_is_reused_only_if_complete_and_not_forced(spark, source, tmp_path):
    target = tmp_path / "projection"
    (target / "v00000001-full").mkdir(parents=True)
    (target / "v00000001-full/half.csv").write_text("header\nhalf written")
    assert projection.project_dumps(spark, source, str(target)).count() == 4
    write_gzip_dump(Path(source) / "c.csv.gz", product_line("3"))
    assert projection.project_dumps(spark, source, str(target)).count() == 4
    assert projection.project_dumps(spark, source, str(target), force=True).count() == 5


def test_sample_decompresses_only_required_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(volumes, "POSITIONS_PER_VOLUME", 2)
    for index in range(8):
        write_gzip_dump(
            tmp_path / f"a+b c/{index}.csv.gz",
            product_line(f"{index}a"),
            product_line(f"{index}b"),
        )
    # A deliberately truncated synthetic file that would fail the job if read to the end.
    write_gzip_dump(
        truncated_path := tmp_path / "a+b c/9.csv.gz",
        *map(product_line, map(str, range(20_000))),
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-100])

    def collect_sample(source: str, n: int) -> list[tuple]:
        sample_df = projection.build_sample(
            spark, str(tmp_path / source), str(tmp_path / "sample"), n, overwrite=True
        )
        return collect_sorted(
            sample_df.select("sample_no", "product_code", "source_path")
        )

    assert collect_sample("a+b c", 3) == [
        (1, "0a", "0.csv.gz"),
        (2, "0b", "0.csv.gz"),
        (3, "1a", "1.csv.gz"),
    ]
    assert collect_sample("a+b c/5.csv.gz", 1) == [(1, "5a", "5.csv.gz")]
    with pytest.raises(FileExistsError):
        projection.build_sample(
            spark, str(tmp_path / "a+b c"), str(tmp_path / "sample"), 2
        )
    with pytest.raises(FileNotFoundError):
        projection.build_sample(
            spark, str(tmp_path / "absent"), str(tmp_path / "sample"), 1
        )


def test_rejects_invalid_arguments(spark, warehouse, source, tmp_path):
    with pytest.raises(ValueError, match="mode"):
        Warehouse(spark, str(tmp_path), "catalog", "partial")
    with pytest.raises(ValueError, match="SQL name"):
        Warehouse(spark, str(tmp_path), "../catalog")
    with pytest.raises(ValueError, match="polish"):
        rebuild.rebuild_warehouse(warehouse, ["staging", "polish"])
    with pytest.raises(ValueError, match="row cap"):
        refresh.refresh_warehouse(warehouse, source, row_cap=0)
    with pytest.raises(FileNotFoundError):
        projection.build_sample(
            spark, str(tmp_path / "absent"), str(tmp_path / "sample")
        )


def test_modes_use_separate_raw_files_and_share_curated_tables(
    spark, warehouse, source
):
    refresh.refresh_warehouse(warehouse, source, checksum=True)
    assert names(warehouse[FACT].read()) == [("1", "from b"), ("2", "later")]
    initial_marts = collect_sorted(marts.union_marts(warehouse))

    root = Path(warehouse.root.path.removeprefix("file:"))
    manifest = read_latest_manifest(warehouse)
    assert {file["kind"] for file in manifest["files"]} == {
        "source_csv_gz",
        "projected_csv",
        "other",
    }
    source_checksums = {
        file["sha256"] for file in manifest["files"] if file["kind"] == "source_csv_gz"
    }
    assert source_checksums == {
        hashlib.sha256(path.read_bytes()).hexdigest() for path in Path(source).iterdir()
    }
    contents = [(root / file["local_path"]).read_bytes() for file in manifest["files"]]
    checksums = [hashlib.sha256(content).hexdigest() for content in contents]
    assert [file["sha256"] for file in manifest["files"]] == checksums
    assert manifest["total_bytes"] == sum(map(len, contents))
    assert len({path.parts[-3] for path in root.glob("runs/*/full/*/*/*.csv")}) == 8

    sample_warehouse = Warehouse(
        spark, warehouse.root.path, warehouse.dataset, "sample"
    )
    refresh.refresh_warehouse(sample_warehouse, source, row_cap=2)
    assert names(warehouse[FACT].read()) == [("1", "Oat bar"), ("2", "older")]
    assert (sample_warehouse.read_raw().count(), warehouse.read_raw().count()) == (2, 4)

    refresh.refresh_warehouse(warehouse, source)
    assert collect_sorted(marts.union_marts(warehouse)) == initial_marts


def test_rebuild_stops_at_failed_stage_and_resumes(warehouse, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(
        rebuild.StageFailed
    ) as exc_info:
        patched.setitem(rebuild.STAGES, "core", lambda _: 1 / 0)
        build(warehouse, make_record("1"), make_record("2"))
    assert exc_info.value.stage == "core"
    assert warehouse[STAGING].exists() and not warehouse[BRAND_MART].exists()
    rebuild.rebuild_warehouse(warehouse, ["marts", "core"])
    assert warehouse[BRAND_MART].read().first().products_cnt == 2

    entries = data_dictionary(warehouse).collect()
    declared_columns = {
        (spec.name, name, dtype)
        for spec in ANALYST_TABLES
        for name, dtype in spec.columns.items()
    }
    assert {entry[:3] for entry in entries} == declared_columns
    assert [entry[:2] for entry in entries if entry.is_partition] == [
        (FACT.name, "last_modified_month")
    ]
    assert all(entry.table_comment for entry in entries)
    assert (
        sum(
            bool(entry.column_comment)
            for entry in entries
            if entry.table_name == FACT.name
        )
        == 8
    )


def test_sql_resolves_unqualified_table_names(warehouse):
    build(
        warehouse,
        make_record("1"),
        make_record("2"),
        make_record("3"),
        make_record(" "),
        stages=["raw", "staging"],
    )
    statement = """WITH codes AS (SELECT product_code FROM PRODUCTS_STG WHERE product_code > :after)
                   SELECT product_code, (SELECT count(*) FROM raw_products) FROM codes ORDER BY 1 DESC; """
    assert list(
        map(tuple, query_tables(warehouse, statement, {"after": "1"}).collect())
    ) == [("3", 4), ("2", 4)]
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        query_tables(warehouse, "DROP TABLE products_stg")


def test_command_line(warehouse, source, capsys, tmp_path):
    def run_cli(*args: str) -> int:
        return cli.main(
            ["--root", warehouse.root.path, "--dataset", warehouse.dataset, *args],
            warehouse.spark,
        )

    assert run_cli("refresh", source, "--rows", "3") == 0
    assert run_cli("refresh", f"{source}/lacking.csv.gz", "--force") == 1
    statement = (
        "SELECT product_name FROM fact_products_current WHERE product_code = :code"
    )
    assert run_cli("sql", statement, "--parameter", "code=2") == 0
    assert "later" in capsys.readouterr().out
    write_input(tmp_path, "product_updates", with_lineage([make_record("streamed")]))
    assert run_cli("stream", "staging", str(tmp_path)) == 0
    assert warehouse[STAGING].read().count() == 4
    assert run_cli("verify") == 0
    warehouse[BRAND_MART].replace(warehouse[BRAND_MART].read().limit(0))
    assert run_cli("verify") == 1
