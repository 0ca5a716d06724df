"""Validate the assistant's stored SQL examples, which go stale as the warehouse changes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from larder.functions.numbers import is_finite
from larder.functions.text import blank_to_null
from larder.plans.access import RAW_TABLE_NAME, bind_tables, wrap_as_subquery
from larder.plans.catalog import CURATED_TABLES
from larder.plans.warehouse import Warehouse
from larder.runtime import (
    create_local_df,
    create_empty_df,
    run_concurrently,
    union_by_name,
)
from larder.schemas import to_ddl
from larder.sources.tables import TableSpec

_OUTCOME_COLUMNS = {
    "status": "string",
    "tables_read": "string",
    "row_cnt": "bigint",
    "column_cnt": "int",
    "value_sum": "double",
    "diagnosis": "string",
}
EXAMPLE_CHECKS = TableSpec(
    "sql_example_checks",
    "marts",
    {"entry_id": "bigint"} | _OUTCOME_COLUMNS,
    "Whether each stored SQL example still runs, and what it reads and gives.",
)

_KNOWN_TABLES = {RAW_TABLE_NAME, *(spec.name for spec in CURATED_TABLES)}
_STATEMENT_BATCH_SIZE = 256
# Even a SELECT can write data by running a script or calling a Java method.
_CODE_EXECUTION_PATTERN = re.compile(
    r"(?im)^[\s:+-]*'?ScriptTransformation |'(?:\w+\.)*(?:reflect|try_reflect|java_method)\("
)


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _find_referenced_tables(
    plan: JavaObject, cte_names: frozenset[str] = frozenset()
) -> Iterator[str]:
    """Yield the table names referenced in an unresolved logical plan, excluding CTEs."""
    node_name = plan.nodeName()
    if node_name == "UnresolvedRelation":
        yield from {plan.tableName().lower()} - cte_names
    elif node_name == "PlanWithUnresolvedIdentifier":
        yield "a computed name"
    for inner_plan in _scala_seq_to_list(plan.innerChildren()):
        new_ctes = (
            {inner_plan.alias().lower()} if node_name == "UnresolvedWith" else set()
        )
        yield from _find_referenced_tables(
            inner_plan,
            cte_names | new_ctes if new_ctes and plan.allowRecursion() else cte_names,
        )
        cte_names |= new_ctes
    for child in _scala_seq_to_list(plan.children()):
        yield from _find_referenced_tables(child, cte_names)


def _summarise_result(df: DataFrame) -> tuple[int, int, float]:
    df = df.toDF(*(f"column{index}" for index in range(len(df.columns))))
    numeric_columns = (
        F.col(field.name).cast("double")
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    )
    total = sum(
        (
            F.zeroifnull(F.sum(F.when(is_finite(column), column)))
            for column in numeric_columns
        ),
        F.lit(0.0),
    )
    # Evaluate every column; otherwise column pruning would hide errors in the non-numeric ones.
    force_evaluation = F.max(F.length(F.struct("*").cast("string")))
    row_cnt, value_sum, _ = df.agg(F.count("*"), total, force_evaluation).first()
    return row_cnt, len(df.columns), value_sum


def _check_statement(
    spark: SparkSession, bindings: dict[str, str], statement: str
) -> tuple:
    def build_error_row(status: str, diagnosis: object) -> tuple:
        return (
            statement,
            status,
            None,
            None,
            None,
            None,
            str(diagnosis).strip().partition("\n")[0],
        )

    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        plan = parser.parsePlan(statement)
        parser.parsePlan(wrap_as_subquery(statement))
        if _CODE_EXECUTION_PATTERN.search(plan.toString()):
            return build_error_row("not_a_query", "It runs code outside SQL.")
        tables = sorted(set(_find_referenced_tables(plan)))
        if unknown_tables := [name for name in tables if name not in bindings]:
            return build_error_row(
                "unknown_table",
                f"It reads {', '.join(unknown_tables)}, which the warehouse lacks.",
            )
        result_df = spark.sql(
            wrap_as_subquery(statement, {name: bindings[name] for name in tables})
        )
        return statement, "ok", ",".join(tables), *_summarise_result(result_df), None
    except ParseException as error:
        return build_error_row("not_a_query", error)
    except PySparkException as error:
        return build_error_row("failed", error)
    except Py4JJavaError as error:
        return build_error_row("failed", error.java_exception.toString())


def check_sql_examples(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Run each SQL example in `entries`, then write and return `EXAMPLE_CHECKS`.

    Failures have a `status` of 'no_sql', 'not_a_query', 'unknown_table' or 'failed', plus a `diagnosis`.
    Successes have 'ok', plus the tables read, row and column counts, and the sum of finite numeric values.
    Only read-only queries over the raw and curated tables are run, once per distinct statement.
    """
    spark = warehouse.spark
    schema = to_ddl({"statement": "string"} | _OUTCOME_COLUMNS)
    statement = blank_to_null(F.regexp_extract("entry_text", r"(?s)\n(.*)", 1)).alias(
        "statement"
    )
    examples = entries.filter(F.col("entry_kind") == "sql_pair").select(
        "entry_id", statement
    )
    run_check = partial(_check_statement, spark, bind_tables(warehouse, _KNOWN_TABLES))
    outcome_dfs = [create_empty_df(spark, schema)]
    for batch in batched(
        examples.select("statement").dropna().distinct().toLocalIterator(),
        _STATEMENT_BATCH_SIZE,
    ):
        outcome_dfs.append(
            create_local_df(
                spark,
                schema,
                run_concurrently(spark, (partial(run_check, *row) for row in batch)),
            )
        )
    no_sql_outcome = {
        "status": "no_sql",
        "diagnosis": "No statement follows the question.",
    }
    overrides = {
        name: F.when(F.isnull("statement"), text).otherwise(F.col(name))
        for name, text in no_sql_outcome.items()
    }
    report = examples.join(union_by_name(outcome_dfs), "statement", "left").withColumns(
        overrides
    )
    return warehouse.replace_table(EXAMPLE_CHECKS, report.drop("statement"))
