"""Run the data quality checks on deliberately invalid tables to verify that each one can fail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from larder.plans.staging import parse_records
from larder.quality import acceptance, accounting, rules
from tests.builders import make_df, make_raw_df, make_record, collect_sorted


def values(checks_df) -> dict:
    return dict(collect_sorted(checks_df.select("check_name", "value")))


def test_checks_count_invalid_rows(spark):
    raw_df = make_raw_df(
        spark,
        make_record("1"),
        make_record("\t", None),
        make_record("2", product_name="", generic_name="Bar"),
    )
    assert values(acceptance.check_raw(raw_df)) == {
        "raw_products_count": 3,
        "raw_key_nulls": 2,
    }
    parsed_df = parse_records(raw_df)
    assert values(acceptance.check_fact(parsed_df))["fact_product_code_nulls"] == 1
    assert collect_sorted(
        acceptance.summarize_table(parsed_df, "last_modified_date")
    ) == [(3, date(1970, 1, 1), date(2024, 1, 15))]
    null_date_df = parsed_df.withColumn(
        "last_modified_date", F.to_date("last_modified_ts")
    )
    assert list(values(acceptance.check_staging(null_date_df)).values()) == [1, 0, 3]

    mart_df = make_df(
        spark,
        "products_cnt bigint, avg_sugars_100g double",
        [(0, -1.0), (-1, None), (1, 0.0)],
    )
    assert (
        values(acceptance.check_category_mart(mart_df))[
            "mart_category_non_positive_products_rows"
        ]
        == 2
    )
    assert (
        values(acceptance.check_country_mart(mart_df))[
            "mart_country_negative_products_rows"
        ]
        == 2
    )
    assert (
        values(acceptance.check_brand_mart(mart_df))["mart_brand_negative_sugar_rows"]
        == 1
    )
    empty_mart_results = values(acceptance.check_brand_mart(mart_df.limit(0)))
    assert empty_mart_results == {
        "mart_brand_quality_count": 0,
        "mart_brand_negative_sugar_rows": None,
    }


def test_missing_schemas_are_reported(warehouse):
    warehouse.create_layers("raw", "stg")
    failed_df = acceptance.check_layers(warehouse).filter("NOT passed")
    assert collect_sorted(failed_df.select("check_name")) == [("schema_marts_exists",)]


def test_rules_count_each_violation_type(spark):
    invalid_df = parse_records(
        make_raw_df(
            spark,
            make_record("1", None),
            make_record("1", "2020-01-01"),
            make_record("1", salt_100g="101"),
            make_record(None),
        )
    )
    results = rules.evaluate_rules(
        invalid_df, invalid_df, {"empty": invalid_df.limit(0), "filled": invalid_df}
    ).collect()
    violations = {(row.table_name, row.rule_name): row.violations for row in results}
    for table in ("products_stg", "fact_products_current"):
        assert [violations[table, rule] for rule in rules.PRODUCT_RULES] == [1, 3, 2, 1]
    assert (violations["empty", "not_empty"], violations["filled", "not_empty"]) == (
        1,
        0,
    )
    assert [row.table_name for row in results if row.passed] == ["filled"]


def test_quarantine_preserves_raw_values(spark):
    raw_df = make_raw_df(spark, make_record(" 1 ", nova_group="05", sugars_100g="NaN"))
    (rejected,) = accounting.rejected_records(raw_df).collect()
    assert (rejected.product_code, rejected.failed_columns) == (
        "1",
        "sugars_100g,nova_group",
    )
    assert (rejected.raw_values.product_code, rejected.raw_values.nova_group) == (
        " 1 ",
        "05",
    )
