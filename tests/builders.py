"""Builders for small test inputs. All products, files and questions are synthetic, including the corrupted ones."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.vectors import DIMENSIONS
from larder.operators import graphs, joins, near_repeats, nearest, similarity
from larder.plans.rebuild import rebuild_warehouse
from larder.plans.staging import products_stg
from larder.schemas import DUMP_COLUMN_MAPPING
from larder.sources.inputs import INPUT_SCHEMAS, input_path

DUMP_HEADER = list(DUMP_COLUMN_MAPPING.values())


def lower_size_limits(monkeypatch) -> None:
    """Lower the size thresholds so small inputs trigger shuffle joins, salting and multi-task execution."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 20)
    monkeypatch.setattr(nearest, "BLOCK_POINTS", 8)
    monkeypatch.setattr(similarity, "CORPUS_ROWS_PER_TASK", 16)
    monkeypatch.setattr(near_repeats, "CELL_VECTORS", 100)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_record(code: str | None, time: str | None = "2024-01-15", **overrides) -> dict:
    """Build a minimal raw record with a default product name, applying any field overrides."""
    return {
        "product_code": code,
        "product_name": "Oat bar",
        "last_modified_datetime": time,
    } | overrides


def with_lineage(records, first_id: int = 1) -> list[dict]:
    """Add sequential record IDs and a default source path and landing time, preserving existing values."""
    defaults = {"source_path": "a.csv", "landed_at": datetime(2026, 3, 1)}
    return [
        defaults | {"record_id": record_id} | record
        for record_id, record in enumerate(records, first_id)
    ]


def make_raw_df(spark, *records: dict):
    return make_df(spark, INPUT_SCHEMAS["raw_products"], with_lineage(records))


def make_updates_df(spark, *records: dict, first_id: int = 1):
    return make_df(
        spark, INPUT_SCHEMAS["product_updates"], with_lineage(records, first_id)
    )


def make_staging_df(spark, *records: dict):
    return products_stg(make_raw_df(spark, *records))


def build(warehouse, *records: dict, stages=("raw", "staging", "core", "marts")):
    """Land the raw records and run the given warehouse stages."""
    warehouse.land_raw(make_raw_df(warehouse.spark, *records))
    rebuild_warehouse(warehouse, stages)
    return warehouse


def write_input(
    input_dir: Path, table: str, rows: list[dict], part: str = "part-0"
) -> None:
    """Add a Parquet file to an input table."""
    path = Path(input_path(str(input_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{part}.parquet")


def make_dump_line(header: list[str] = DUMP_HEADER, **fields: str) -> bytes:
    return "\t".join(fields.get(name, "") for name in header).encode()


def write_gzip_dump(
    path: Path, *lines: bytes, header: list[str] | None = DUMP_HEADER
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    header_lines = [] if header is None else ["\t".join(header).encode()]
    path.write_bytes(gzip.compress(b"\n".join([*header_lines, *lines])))


def make_embedding(*prefix: float) -> list[float]:
    """Build an embedding by zero-padding the given values to DIMENSIONS."""
    return [*map(float, prefix), *[0.0] * (DIMENSIONS - len(prefix))]


INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, 2.0],
    make_embedding(),
    make_embedding(1, np.nan),
    make_embedding(np.inf),
    [None, *make_embedding(1, 1)[1:]],
]
