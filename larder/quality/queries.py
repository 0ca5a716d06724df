"""Entry points for the data quality jobs. Each runs on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.queries import build_scratch_warehouse, current_rows, staged_rows
from larder.plans.warehouse import scratch_warehouse
from larder.quality import acceptance, accounting, audits, profile, rules
from larder.sources.inputs import read_input


def acceptance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and run the nineteen acceptance checks on the stored tables."""
    return acceptance.verify_warehouse(build_scratch_warehouse(spark, folder))


def table_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and date range of the current products a load would produce, without writing tables."""
    return acceptance.summarize_table(current_rows(spark, folder), "last_modified_date")


def verify_data_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and return a pass/fail result for each data quality rule."""
    return rules.verify_data_contract(build_scratch_warehouse(spark, folder)).rules


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw records excluded from the fact table and return them with their rejection reasons."""
    rejected_df = accounting.rejected_records(read_input(spark, folder, "raw_products"))
    return (
        scratch_warehouse(spark)
        .replace_table(accounting.QUARANTINE, rejected_df)
        .drop("raw_values")
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts per source file: loaded and rejected rows add up to the raw row count."""
    return accounting.load_reconciliation(read_input(spark, folder, "raw_products"))


def repeated_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate codes, showing where deduplication hides conflicting values or relies on a tie-breaker."""
    return accounting.find_duplicate_codes(staged_rows(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's completeness, cardinality and parse failures."""
    return profile.raw_column_profile(read_input(spark, folder, "raw_products"))


def nutrient_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """List inconsistent nutrient values for editors to review, such as sugars exceeding carbohydrates."""
    return audits.check_nutrient_consistency(current_rows(spark, folder))


def nutrient_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely data entry and unit errors: in-range values that are outliers for their category."""
    return audits.find_nutrient_outliers(current_rows(spark, folder))


def barcode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate barcodes and identify product codes that normalize to the same GTIN-14."""
    return audits.audit_barcodes(current_rows(spark, folder))
