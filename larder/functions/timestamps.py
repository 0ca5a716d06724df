"""Parsing of modification timestamps, which arrive in three source formats.

Timestamps are timezone-naive, rounded half up to milliseconds and limited to years 1 to 9999. All
arithmetic uses `timestamp_ntz`, so the session time zone and its DST gaps have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.numbers import DOUBLE_PATTERN, matches_pattern
from larder.functions.text import as_column, trim

# Matches year 0 and the last half millisecond of 9999, which would round up to year 10000.
_OUT_OF_RANGE_PATTERN = r"0000|9999-12-31T23:59:59\.999[5-9]"
_ISO_PATTERN = rf"\A(?!{_OUT_OF_RANGE_PATTERN})\d{{4}}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d{{1,9}})?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
# Fast path: nearly all records use this format, which needs no second regex or rounding.
_COMMON_ISO_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_MILLIS_PREFIX_PATTERN = r"\A.{10}[T\d:]*+(?:\.\d{1,3})?"
_PLAIN_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"

# 0001-01-01 and 10000-01-01 in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS_EXCLUSIVE = 253_402_300_800_000


def _parse_iso(text: Column) -> Column:
    truncated = F.regexp_extract(text, _ISO_MILLIS_PREFIX_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )
    carry = (text.contains(".") & text.rlike(r"\.\d{3}[5-9]")).cast("int")
    fast_path = F.when(
        text.rlike(_COMMON_ISO_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
    return fast_path.when(
        text.rlike(_ISO_PATTERN), truncated + F.expr("INTERVAL '0.001' SECOND") * carry
    )


def _parse_epoch(text: Column) -> Column:
    shifted_millis = trim(text).try_cast("double") * 1000 + 0.5
    elapsed = F.expr("INTERVAL '0.001' SECOND") * F.floor(shifted_millis)
    is_valid = (
        matches_pattern(text, DOUBLE_PATTERN)
        & (shifted_millis >= _MIN_EPOCH_MILLIS)
        & (shifted_millis < _MAX_EPOCH_MILLIS_EXCLUSIVE)
    )
    return F.when(is_valid, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed)


def _parse_plain(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {"iso": _parse_iso, "epoch": _parse_epoch, "plain": _parse_plain}


def normalize_timestamp(text: Column | str) -> Column:
    """Parse ISO 8601, epoch seconds or 'yyyy-M-d H:m:s', returning null for anything else.

    ISO offsets are ignored: the wall-clock time is preserved as written.
    """
    return F.coalesce(*(parser(as_column(text)) for parser in _PARSERS.values()))


def timestamp_form(text: Column | str) -> Column:
    """Detect the timestamp format: 'iso', 'epoch', 'plain' or 'none'."""
    matches = (
        F.when(parser(as_column(text)).isNotNull(), format_name)
        for format_name, parser in _PARSERS.items()
    )
    return F.coalesce(*matches, F.lit("none"))


def day_bucket(timestamp: Column | str) -> Column:
    """Return the timestamp's date, defaulting to 1970-01-01 for null."""
    return F.coalesce(as_column(timestamp).cast("date"), F.expr("DATE '1970-01-01'"))


def month_bucket(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month. Never null, so it is safe as a partition value."""
    return F.trunc(day_bucket(timestamp), "month")


def is_one_of_dates(column_name: str, dates: Iterable[date]) -> Column:
    """Check whether the column value is in `dates`. Uses SQL literals because `isin` fails before year 1000."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"`{column_name}` IN ({literals})" if literals else "false")
