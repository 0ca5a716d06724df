"""Sorting, row numbering, top-k selection and deduplication."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime import materialize

Order = Sequence[Column | str]

_POSITIONS_PER_BLOCK = 100_000


def position_in_partition() -> Column:
    """Return the row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def group_count(df: DataFrame, *keys: str, name: str = "products_cnt") -> DataFrame:
    """Count the rows per key. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def percent_of_total(counts_df: DataFrame, count_col: str) -> Column:
    """Return a column for `counts_df` with each group's percentage (0 to 100) of the `count_col` total."""
    return 100.0 * F.col(count_col) / counts_df.select(F.sum(count_col)).scalar()


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Sort in ascending order with nulls last; Spark's default would put them first."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def top_k(df: DataFrame, order_by: Sequence[str], k: int, tie_break: str) -> DataFrame:
    """Return the top `k` rows by `order_by` descending, nulls last. Ties are broken by `tie_break` ascending."""
    return df.orderBy(*map(F.desc_nulls_last, order_by), tie_break).limit(k)


def top_k_per_key(
    df: DataFrame, keys: Order, order_by: Order, k: int, name: str
) -> DataFrame:
    """Return the first `k` rows per key, with their rank in column `name`.

    Spark also applies this limit before the shuffle, so a hot key sends only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= k)


def latest_per_key(
    df: DataFrame, keys: Order, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `version_cols`. Nulls sort as oldest."""
    newest_first = [F.desc_nulls_last(name) for name in version_cols]
    return top_k_per_key(df, keys, newest_first, 1, "_recency").drop("_recency")


def add_surrogate_key(
    df: DataFrame, order_by: Order, name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in `order_by` order, starting at `after + 1`.

    Each sorted range partition is numbered independently and offset by the row count of the preceding ones.
    The partitions are materialized first so that a retried task can't see different range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_position": position_in_partition()}
        )
    )
    # Safe to collect: one row per partition.
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "_range"
    )
    return partitioned_df.select((offset + F.col("_position")).alias(name), *df.columns)


def head_sample(
    df: DataFrame, n: int, file_col: str, position_col: str, name: str = "sample_no"
) -> DataFrame:
    """Return the first `n` rows ordered by file and position, numbered from 1 in column `name`.

    Positions are grouped into blocks, and only the per-block counts are sorted globally. No block is empty,
    so the first `n` blocks contain the whole sample. Their rows are numbered per block in parallel.
    """
    if n < 1:
        raise ValueError(f"A sample needs at least one row, not {n}.")
    block_keys = [file_col, "_block"]
    with_block_df = df.withColumn(
        "_block", F.expr(f"{position_col} div {_POSITIONS_PER_BLOCK}")
    )
    rows_before = F.sum("count").over(Window.orderBy(*block_keys)) - F.col("count")
    leading_blocks = (
        with_block_df.groupBy(*block_keys)
        .count()
        .orderBy(*block_keys)
        .limit(n)
        .select(*block_keys, rows_before.alias("_before"))
        .filter(F.col("_before") < n)
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return (
        lookup_join(
            with_block_df,
            materialize(leading_blocks),
            block_keys,
            "inner",
            spread_by=position_col,
        )
        .select(row_number.alias(name), *df.columns)
        .filter(F.col(name) <= n)
    )
