"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranges = Mapping[str, tuple[float, float]]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise a `ValueError` listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def within_ranges(ranges: Ranges) -> Column:
    """Return a predicate that each column is null or within its inclusive range. NaN is always out of range."""
    checks = (
        f"coalesce(`{name}` >= {low} AND `{name}` <= {high}, true)"
        for name, (low, high) in ranges.items()
    )
    return F.expr(" AND ".join(checks) or "true")


def filter_plausible(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Keep the rows that pass all range checks."""
    return df.filter(within_ranges(ranges))


def filter_min_support(groups: DataFrame, products: int) -> DataFrame:
    """Keep groups with a product count of at least `products`, so that their averages are meaningful."""
    return groups.filter(F.col("products_cnt") >= products)
