"""Numeric parsing that returns null on invalid input instead of failing the job.

Values are validated with a regex before casting. Spark's cast alone is more permissive ('inf', '1d', hexadecimal
floats) and throws an exception internally for each invalid value, which is slow on columns that are often blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import as_column, trim

INTEGER_PATTERN = r"[+-]?[0-9]++"
DOUBLE_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)|NaN"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, ignoring surrounding whitespace."""
    return text.rlike(rf"\A\p{{javaWhitespace}}*+(?:{pattern})\p{{javaWhitespace}}*+\z")


def _cast_if_matches(text: Column, pattern: str, kind: str) -> Column:
    # The cast already ignores ASCII padding, so the costlier full trim only runs for other whitespace.
    return F.when(
        matches_pattern(text, pattern),
        F.coalesce(text.try_cast(kind), trim(text).try_cast(kind)),
    )


def safe_integer(text: Column | str, kind: str = "int") -> Column:
    """Parse optionally signed digits as an int or bigint. Return null for '4.0', '1e2' or overflow."""
    return _cast_if_matches(as_column(text), INTEGER_PATTERN, kind)


def safe_double(text: Column | str) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double. Return null for '1,5' or '12 g'."""
    return _cast_if_matches(as_column(text), DOUBLE_PATTERN, "double")


def try_parse_number(text: Column | str, kind: str) -> Column:
    """Parse the text as the given numeric SQL type, returning null if it is invalid."""
    return safe_double(text) if kind == "double" else safe_integer(text, kind)


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")
