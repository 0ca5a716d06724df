"""Validate barcodes against the GTIN rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GTIN_LENGTHS = (8, 12, 13, 14)


def to_gtin14(code: Column) -> Column:
    """Zero-pad a valid barcode to the standard GTIN-14 format."""
    return F.lpad(code, 14, "0")


def barcode_status(code: Column) -> Column:
    """Return the first validation rule the barcode fails, or 'valid'."""
    digits = (
        F.ascii(F.substring(to_gtin14(code), position, 1)) - ord("0")
        for position in range(1, 15)
    )
    checksum = sum(digit * weight for digit, weight in zip(digits, (3, 1) * 7))
    return (
        F.when(code.rlike("[^0-9]"), "not_digits")
        .when(~F.length(code).isin(*GTIN_LENGTHS), "bad_length")
        .when(to_gtin14(code) == "0" * 14, "all_zero")
        .when(checksum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )
