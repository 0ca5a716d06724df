"""Tests for the physical plan properties that the jobs rely on to perform well at scale."""

from __future__ import annotations

import re

import pytest

from larder.assistant.queries import retrieve_tables
from larder.operators.joins import lookup_join
from larder.plans.access import query_tables
from larder.plans.queries import staged_rows
from larder.reports.queries import top_categories
from tests.builders import build, lower_size_limits, make_record
from tests.compare import tables_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_has_no_shuffles_or_python_udfs(spark, plan_of):
    plan = plan_of(staged_rows(spark, tables_folder("sf0.001")))
    assert set(get_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_report_prunes_columns_and_applies_window_group_limit_before_shuffle(
    spark, plan_of
):
    plan = plan_of(top_categories(spark, tables_folder("sf0.001")))
    assert "ingredients_text" not in plan and "fat_100g" not in plan
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")
    assert get_plan_operators(plan).count(
        "Scan"
    ) == 1 and "TakeOrderedAndProject" in get_plan_operators(plan)


def test_retrieval_scores_embeddings_before_any_shuffle(spark, plan_of):
    operators = get_plan_operators(
        plan_of(retrieve_tables(spark, tables_folder("sf0.001")))
    )
    assert operators.count("Exchange") == 1 and operators.index(
        "MapInArrow"
    ) < operators.index("Exchange")


def test_month_parameter_prunes_partitions(warehouse, plan_of):
    build(warehouse, make_record("1"), stages=["raw", "staging"])
    df = query_tables(
        warehouse,
        "SELECT 1 FROM products_stg WHERE last_modified_month = :m",
        {"m": "2024-01-01"},
    )
    assert re.search(r"PartitionFilters: .*2024-01-01", plan_of(df))


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, monkeypatch):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(2).toDF("key")
    assert "BroadcastHashJoin" in get_plan_operators(
        plan_of(lookup_join(df, lookup_df, ["key"], "left", spread_by="id"))
    )
    lower_size_limits(monkeypatch)
    assert "BroadcastHashJoin" not in get_plan_operators(
        plan_of(lookup_join(df, lookup_df, ["key"], "left", spread_by="id"))
    )
