"""Small helpers for rows and expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. The optimizer would otherwise inline it at every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`. A count of 0 drops the row."""
    count, chunk_size = F.col(count_col), 1 << 16
    # Explode in two stages to bound the array size for very large counts.
    sizes = F.transform(
        F.sequence(F.lit(0), count - 1, F.lit(chunk_size)),
        lambda offset: F.least(count - offset, F.lit(chunk_size)),
    )
    chunks = df.filter(count > 0).select(
        F.struct("*").alias("row"), F.explode(sizes).alias("share")
    )
    return chunks.select(F.inline(F.array_repeat("row", F.col("share").cast("int"))))
