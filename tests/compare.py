"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from larder.sources.inputs import INPUT_SCHEMAS, input_path


def tables_folder(name: str) -> str:
    """Return the path of the named dataset directory under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(input_path(input_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _ordered_rows(table: pa.Table) -> list[dict]:
    # Sort by float columns last, because their final digits may differ.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pylist()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_ordered_rows(actual), _ordered_rows(expected)):
        if actual_row != expected_row:
            differences = {
                name: (actual_row[name], expected_row[name])
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name])
            }
            assert not differences, f"{differences} in {actual_row}"[:1500]


def assert_matches_sql(result_df, sql: str, input_dir: str) -> None:
    """Assert that the Spark result matches the DuckDB query over the tables in the directory."""
    assert_same_table(result_df.toArrow(), connect(input_dir).sql(sql).to_arrow_table())
