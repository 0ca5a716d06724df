"""Tests for the scalar cleaning functions against hand-written expected values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from larder.functions import barcodes, numbers, text, timestamps
from tests.builders import make_df


def evaluate(spark, function, cases: dict) -> dict:
    input_df = make_df(spark, "value string", [(value,) for value in cases])
    results = input_df.select(
        "value", function(F.col("value")).alias("result")
    ).toArrow()
    return dict(zip(results["value"].to_pylist(), results["result"].to_pylist()))


SIMPLE_CASES = {
    text.blank_to_null: {
        " 001 ": "001",
        "\t\n\x1f\u2003\u3000": None,
        "": None,
        None: None,
        "\u00a0": "\u00a0",
        "\u2007a\u202f ": "\u2007a\u202f",
        " a  b ": "a  b",
    },
    text.label_or_default: {" X,Y ": "X,Y", " ": "Unknown", None: "Unknown"},
    text.normalize_grade: {
        " a ": "A",
        "": "UNKNOWN",
        "not-applicable": "NOT-APPLICABLE",
        "ß": "SS",
    },
    text.parse_flag: {
        " YES ": True,
        "1": True,
        "False": False,
        "no": False,
        "on": None,
        None: None,
    },
    text.first_list_item: {
        " Norland , Sudia": "Norland",
        ",Sudia": "Unknown",
        None: "Unknown",
    },
    text.list_items: {"a, ,b ,a,": ["a", "b", "a"], "": [], None: []},
    text.words: {"Crème (20%), X300!": ["crème", "20", "x300"], None: []},
    numbers.safe_integer: {
        "+3": 3,
        "02": 2,
        "\u2003-7\t": -7,
        "2147483647": 2147483647,
        "2147483648": None,
        "4.0": None,
        "1e2": None,
        "\x003": None,
        "٣": None,
        "": None,
    },
    numbers.safe_double: {
        "1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "\u3000+1.5E-1 ": 0.15,
        "-Infinity": -math.inf,
        "1e999": math.inf,
        **dict.fromkeys(
            [
                "1,5",
                "<0.5",
                "12 g",
                "inf",
                "nan",
                "+NaN",
                "1d",
                "0x1p3",
                ".",
                "\u00a01",
                None,
            ]
        ),
    },
    barcodes.barcode_status: {
        "96385074": "valid",
        "4006381333931": "valid",
        "4006381333932": "bad_check_digit",
        "00000000": "all_zero",
        "0000": "bad_length",
        "000000096385074": "bad_length",
        "9638507٤": "not_digits",
    },
}


@pytest.mark.parametrize(
    "function", SIMPLE_CASES, ids=lambda function: function.__name__
)
def test_cleaning_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, SIMPLE_CASES[function]) == SIMPLE_CASES[function]


def test_safe_double_parses_nan(spark):
    assert math.isnan(evaluate(spark, numbers.safe_double, {" NaN": None})[" NaN"])


def test_safe_integer_supports_bigint_range(spark):
    cases = {"99999999999": 99_999_999_999, "9223372036854775808": None}
    assert (
        evaluate(spark, lambda value: numbers.safe_integer(value, "bigint"), cases)
        == cases
    )


TIMESTAMP_CASES = {
    "2024-01-31": ("iso", datetime(2024, 1, 31)),
    "2024-01-31T23:30Z": ("iso", datetime(2024, 1, 31, 23, 30)),
    "2024-01-31T23:30:00Z": ("iso", datetime(2024, 1, 31, 23, 30)),
    "2024-01-31T23:30:00-02:00": ("iso", datetime(2024, 1, 31, 23, 30)),
    "2024-01-31T23:30:00+23:00": ("iso", datetime(2024, 1, 31, 23, 30)),
    "2024-03-10T02:30:00": ("iso", datetime(2024, 3, 10, 2, 30)),
    "2024-01-31T10:00:00.123499999": ("iso", datetime(2024, 1, 31, 10, 0, 0, 123_000)),
    "2024-01-31T23:59:59.9995Z": ("iso", datetime(2024, 2, 1)),
    "9999-12-31T23:59:59.9994": ("iso", datetime(9999, 12, 31, 23, 59, 59, 999_000)),
    " 1700000000.5 ": ("epoch", datetime(2023, 11, 14, 22, 13, 20, 500_000)),
    "1700000000.0005": ("epoch", datetime(2023, 11, 14, 22, 13, 20, 1000)),
    "20240131": ("epoch", datetime(1970, 8, 23, 6, 15, 31)),
    "-62135596800": ("epoch", datetime(1, 1, 1)),
    "2024-1-3 1:2:3": ("plain", datetime(2024, 1, 3, 1, 2, 3)),
    **dict.fromkeys(
        [None, "", "now", "NaN", "Infinity", "1e30", "1700000000000", "-62135596801"],
        ("none", None),
    ),
    **dict.fromkeys(
        ["2024-02-30", "0000-01-01", " 2024-01-31", "2024-01-31\n", "2024-1-3"],
        ("none", None),
    ),
    **dict.fromkeys(
        ["2024-01-31T24:00", "2024-01-31 23:59:60", "9999-12-31T23:59:59.9995"],
        ("none", None),
    ),
    **dict.fromkeys(
        ["0000-01-01T00:00:00Z", "2023-02-29T00:00:00Z", "2024-01-31T23:59:60Z"],
        ("none", None),
    ),
}


def test_normalizes_timestamps_and_detects_format(spark):
    assert evaluate(spark, timestamps.normalize_timestamp, TIMESTAMP_CASES) == {
        value: ts for value, (_, ts) in TIMESTAMP_CASES.items()
    }
    assert evaluate(spark, timestamps.timestamp_form, TIMESTAMP_CASES) == {
        value: fmt for value, (fmt, _) in TIMESTAMP_CASES.items()
    }


def test_date_buckets_are_never_null(spark):
    day_cases = {"2024-02-29T23:59": date(2024, 2, 29), None: date(1970, 1, 1)}
    month_cases = {value: day.replace(day=1) for value, day in day_cases.items()}
    assert (
        evaluate(
            spark,
            lambda value: timestamps.day_bucket(value.cast("timestamp_ntz")),
            day_cases,
        )
        == day_cases
    )
    assert (
        evaluate(
            spark,
            lambda value: timestamps.month_bucket(value.cast("timestamp_ntz")),
            month_cases,
        )
        == month_cases
    )
