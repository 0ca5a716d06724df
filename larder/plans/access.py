"""Ad-hoc SQL access to the warehouse, and a data dictionary describing its tables."""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.plans.catalog import ANALYST_TABLES
from larder.plans.warehouse import Warehouse
from larder.sources.tables import TableSpec

RAW_TABLE_NAME = "raw_products"

_LITERAL_OR_COMMENT = re.compile(
    r"""(?s)('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*`)|--[^\r\n]*|/\*.*?\*/"""
)
_DICTIONARY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "is_partition": pa.bool_(),
        "table_comment": pa.string(),
        "column_comment": pa.string(),
    }
)


def wrap_as_subquery(sql: str, bindings: Mapping[str, str] | None = None) -> str:
    """Wrap the statement in parentheses so that only a query parses, and prepend the table `bindings` as CTEs."""
    masked_sql = _LITERAL_OR_COMMENT.sub(
        lambda match: ("'" if match[1] else " ") * len(match[0]), sql
    )
    query = f"(\n{sql[: len(masked_sql.rstrip(string.whitespace + ';'))]}\n)"
    ctes = ", ".join(
        f"{alias} AS (TABLE {qualified_name})"
        for alias, qualified_name in (bindings or {}).items()
    )
    return f"WITH {ctes} {query}" if ctes else query


def bind_tables(warehouse: Warehouse, names: Collection[str]) -> dict[str, str]:
    """Register the stored warehouse tables among `names` and map each to its qualified catalog name."""
    qualified_names = {}
    for table in warehouse.find_tables(names):
        table.publish()
        qualified_names[table.spec.name] = table.name
    if RAW_TABLE_NAME in names or warehouse.schema("raw") in names:
        warehouse.register_raw()
        qualified_names[RAW_TABLE_NAME] = warehouse.raw_table
    return qualified_names


def query_tables(
    warehouse: Warehouse, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query, resolving unqualified table names against this warehouse and binding `:name` parameters.

    All stored tables are available, including streaming tables; the raw table is exposed as `raw_products`.
    Names are bound with CTEs, so the session's current schema and views are unaffected.
    """
    bindings = bind_tables(warehouse, set(re.findall(r"\w+", sql.lower())))
    return warehouse.spark.sql(
        wrap_as_subquery(sql, bindings), args=dict(parameters or {})
    )


def data_dictionary(
    warehouse: Warehouse, tables: Sequence[TableSpec] = ANALYST_TABLES
) -> DataFrame:
    """Return one row per table column, with its data type and comments from the catalog."""
    catalog, entries = warehouse.spark.catalog, []
    for spec in tables:
        warehouse[spec].publish()
        table_comment = catalog.getTable(warehouse[spec].name).description
        entries += [
            (
                spec.name,
                column.name,
                column.dataType,
                column.isPartition,
                table_comment,
                column.description,
            )
            for column in catalog.listColumns(warehouse[spec].name)
        ]
    return warehouse.spark.createDataFrame(
        pa.table(list(zip(*entries)), schema=_DICTIONARY_SCHEMA)
    )
