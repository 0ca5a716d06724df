"""Aggregate expressions shared by marts, reports and checks. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import as_column


def distinct_count(value: Column | str) -> Column:
    """Return the exact count of distinct non-null values."""
    return F.count_distinct(value)


def mean_of(value: Column | str) -> Column:
    """Return the mean of the non-null values as a double, or null if there are none."""
    return F.avg(as_column(value).cast("double"))


def means_of(*names: str) -> list[Column]:
    """Return the mean of each column, aliased as `avg_<column>`."""
    return [mean_of(name).alias(f"avg_{name}") for name in names]


def share_of(condition: Column, scale: int | None = None) -> Column:
    """Return the fraction (0 to 1) of rows matching the condition, treating null as false.

    If `scale` is given, the result is rounded half up to that many decimal places.
    """
    fraction = F.avg(F.when(condition, 1.0).otherwise(0.0))
    return fraction if scale is None else F.round(fraction, scale)


def violation_count(condition: Column) -> Column:
    """Count rows matching the condition. Empty input returns null, so an empty table doesn't appear valid."""
    return F.sum(F.when(condition, 1).otherwise(0))


def is_nutriscore_ab() -> Column:
    """Check whether a product's Nutri-Score grade is A or B."""
    return F.col("nutriscore_grade").isin("A", "B")


def products_cnt() -> Column:
    """Count the products in the group."""
    return F.count("*").alias("products_cnt")


def pct_nutriscore_ab(scale: int | None = None) -> Column:
    """Return the fraction of the group's products graded A or B. The denominator includes ungraded products."""
    return share_of(is_nutriscore_ab(), scale).alias("pct_nutriscore_ab")
