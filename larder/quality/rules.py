"""The warehouse's data contract: pass/fail rules that downstream consumers can rely on."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import is_blank
from larder.operators.filters import within_ranges
from larder.plans.catalog import FACT, MART_TABLES, STAGING
from larder.plans.warehouse import Warehouse
from larder.runtime import materialize, union_by_name
from larder.schemas import PLAUSIBLE_RANGES

PRODUCT_RULES = (
    "mandatory_keys",
    "one_row_per_code",
    "latest_version",
    "plausible_values",
)


@dataclass(frozen=True)
class ValidationResult:
    """Rule results (one row per table and rule) and whether all enforced rules passed."""

    rules: DataFrame
    passed: bool


def _build_rule_results(
    violations_df: DataFrame, table_name: str, enforced_rules: Collection[str]
) -> DataFrame:
    return violations_df.unpivot(
        [], violations_df.columns, "rule_name", "violations"
    ).select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        F.col("rule_name").isin(*enforced_rules).alias("enforced"),
    )


def _aggregate_by_code(df: DataFrame) -> DataFrame:
    """Return row and violation counts per code, plus the latest timestamp and its row count. Nulls sort oldest."""
    per_timestamp_df = df.groupBy(
        "product_code", F.col("last_modified_ts").alias("time")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_blank("product_code") | is_blank("product_name")).alias(
            "keyless"
        ),
        F.count_if(~within_ranges(PLAUSIBLE_RANGES)).alias("implausible"),
    )
    totals = (F.sum(name).alias(name) for name in ("rows", "keyless", "implausible"))
    return per_timestamp_df.groupBy("product_code").agg(
        *totals, F.max(F.struct("time", "rows")).alias("newest")
    )


def _count_violations(per_code_df: DataFrame, stale_count_df: DataFrame) -> DataFrame:
    counts_df = per_code_df.agg(
        F.sum("keyless").alias("mandatory_keys"),
        (F.sum("rows") - F.count("product_code")).alias("one_row_per_code"),
        F.sum("implausible").alias("plausible_values"),
    )
    return counts_df.withColumn("latest_version", stale_count_df.scalar()).fillna(0)


def evaluate_rules(
    staging_df: DataFrame, fact_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count violations per table and rule. Staging keeps all versions, so only `mandatory_keys` is enforced there."""
    staging_stats_df = materialize(_aggregate_by_code(staging_df))
    keyed_df = staging_stats_df.filter(F.col("product_code").isNotNull())
    superseded_df = keyed_df.agg(F.sum(F.col("rows") - F.col("newest.rows")))
    is_stale = F.coalesce(
        F.col("newest.time") > F.col("last_modified_ts"),
        F.col("newest.time").isNotNull(),
    )
    stale_df = (
        fact_df.groupBy("product_code", "last_modified_ts")
        .count()
        .join(keyed_df, "product_code")
        .filter(is_stale)
    )
    return union_by_name(
        [
            _build_rule_results(
                _count_violations(staging_stats_df, superseded_df),
                STAGING.name,
                ["mandatory_keys"],
            ),
            _build_rule_results(
                _count_violations(
                    _aggregate_by_code(fact_df), stale_df.agg(F.sum("count"))
                ),
                FACT.name,
                PRODUCT_RULES,
            ),
            *(
                _build_rule_results(
                    df.agg((F.count("*") == 0).cast("bigint").alias("not_empty")),
                    name,
                    ["not_empty"],
                )
                for name, df in marts.items()
            ),
        ]
    )


def verify_data_contract(warehouse: Warehouse) -> ValidationResult:
    """Validate the stored tables against all rules."""
    marts = {spec.name: warehouse[spec].read() for spec in MART_TABLES}
    results_df = materialize(
        evaluate_rules(warehouse[STAGING].read(), warehouse[FACT].read(), marts)
    )
    return ValidationResult(
        results_df, passed=results_df.filter("enforced AND NOT passed").count() == 0
    )
