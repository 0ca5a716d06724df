"""Parse raw text into typed staging rows. Parsing needs no shuffle and never fails on malformed values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame

from larder.functions.numbers import try_parse_number
from larder.functions.text import (
    blank_to_null,
    first_list_item,
    first_non_blank,
    label_or_default,
    normalize_grade,
    parse_flag,
)
from larder.functions.timestamps import day_bucket, month_bucket, normalize_timestamp
from larder.operators.filters import drop_incomplete
from larder.schemas import NUMERIC_COLUMNS, PLAUSIBLE_RANGES, STAGING_COLUMNS
from larder.sources.tables import StoredTable

Step = Callable[[DataFrame], DataFrame]

MANDATORY_COLUMNS = ("product_code", "product_name")


@cache
def label_rules() -> dict[str, Column]:
    """Return the expressions that derive each staged code, name, label, grade and flag from the raw columns."""
    return {
        "product_code": blank_to_null("product_code"),
        "product_name": first_non_blank(
            "product_name", "abbreviated_product_name", "generic_name"
        ),
        "brand_name": label_or_default("brands_en", "brands"),
        "main_category_en": label_or_default("main_category_en"),
        "primary_country_en": first_list_item("countries_en"),
        "nutriscore_grade": normalize_grade("nutriscore_grade"),
        "environmental_score_grade": normalize_grade("environmental_score_grade"),
        "ingredients_text": blank_to_null("ingredients_text"),
        "no_nutrition_data": parse_flag("no_nutrition_data"),
    }


@cache
def _typing_steps() -> tuple[dict[str, Column], ...]:
    """Return the parsing rules in three groups: filter and deduplication columns, date buckets, and the rest."""
    rules = label_rules() | {
        name: try_parse_number(name, data_type)
        for name, data_type in NUMERIC_COLUMNS.items()
    }
    early_rules = {
        name: rules.pop(name) for name in (*MANDATORY_COLUMNS, *PLAUSIBLE_RANGES)
    }
    timestamp_column = "last_modified_ts"
    early_rules[timestamp_column] = normalize_timestamp("last_modified_datetime")
    return (
        early_rules,
        {
            "last_modified_date": day_bucket(timestamp_column),
            "last_modified_month": month_bucket(timestamp_column),
        },
        rules,
    )


def parse_records(
    raw: DataFrame, keep: Sequence[str] = (), midway: Step = lambda df: df
) -> DataFrame:
    """Parse raw records into the staging columns, followed by the extra columns named in `keep`.

    `midway` may filter or repartition rows once the code, name, timestamp and range-checked columns
    are parsed. The remaining columns are never parsed for rows that it drops. A shuffle at that point
    also splits the generated code in two; as a single unit it is too large for the JVM to compile.
    """
    early_rules, date_rules, remaining_rules = _typing_steps()
    partially_parsed = raw.withColumns(early_rules).withColumns(date_rules)
    return (
        midway(partially_parsed)
        .withColumns(remaining_rules)
        .selectExpr(*STAGING_COLUMNS, *keep)
    )


def products_stg(
    raw: DataFrame, keep: Sequence[str] = (), midway: Step = lambda df: df
) -> DataFrame:
    """Return the parsed records that have a product code and name. Duplicates and older versions are kept."""
    return parse_records(
        raw, keep, lambda df: midway(drop_incomplete(df, MANDATORY_COLUMNS))
    )


def store_staging(table: StoredTable, raw: DataFrame) -> None:
    """Overwrite the staging table with the staging rows parsed from `raw`."""
    table.replace(products_stg(raw, midway=table.spec.cluster), is_clustered=True)


def stage_delivery(updates: DataFrame) -> DataFrame:
    """Parse a delivery of updates into staging rows, deduplicated by `record_id`."""
    return products_stg(updates, midway=lambda df: df.dropDuplicates(["record_id"]))
