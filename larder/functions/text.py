"""Text cleaning. A value is blank when it is null, empty or only whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import UNKNOWN_GRADE, UNKNOWN_LABEL

# Java's whitespace characters: ASCII controls and Unicode separators, excluding non-breaking spaces.
# Spark's built-in trim only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)

# Accepted string values for boolean flags.
TRUE_WORDS = ("1", "true", "yes")
FALSE_WORDS = ("0", "false", "no")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def blank_to_null(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.nullif(trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return blank_to_null(text).isNull()


def first_non_blank(*texts: Column | str) -> Column:
    """Return the first non-blank value, trimmed."""
    return F.coalesce(*map(blank_to_null, texts))


def label_or_default(*texts: Column | str, default: str = UNKNOWN_LABEL) -> Column:
    """Return the first non-blank value, falling back to `default` so that a grouping key is never null."""
    return F.coalesce(*map(blank_to_null, texts), F.lit(default))


def normalize_grade(text: Column | str) -> Column:
    """Convert a grade to uppercase. Values outside A to E are preserved so that reports can show them."""
    return F.coalesce(F.upper(blank_to_null(text)), F.lit(UNKNOWN_GRADE))


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean flag, returning null for unrecognised values."""
    normalized = F.lower(trim(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def first_list_item(text: Column | str, default: str = UNKNOWN_LABEL) -> Column:
    """Return the first comma-separated item, or `default` if it is blank, even when more items follow."""
    return label_or_default(F.substring_index(text, ",", 1), default=default)


def list_items(text: Column | str) -> Column:
    """Split on commas into trimmed, non-blank items, preserving order. Null returns an empty array."""
    items = F.split(F.coalesce(text, F.lit("")), ",")
    return F.array_remove(F.transform(items, trim), "")


def words(text: Column | str) -> Column:
    """Tokenise the full text into lowercase alphanumeric words. Null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
