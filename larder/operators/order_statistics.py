"""Exact order statistics per group, without a full sort of any group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime import materialize


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    ranks: Mapping[str, Column],
    *,
    spread_by: str,
) -> DataFrame:
    """Return each group's row count `n` and, for each entry in `ranks`, a column with the value at that rank.

    Ranks are 1-based in ascending order and may reference column `n`. `bucket` must be a monotonically
    non-decreasing mapping from values to a bounded number of buckets. A histogram identifies the
    buckets that contain a requested rank, and only the distinct values in those buckets are sorted.
    """
    bucketed_df = df.withColumn("_cell", bucket)
    group_window = Window.partitionBy(*keys)
    histogram = bucketed_df.groupBy(*keys, "_cell").agg(F.count("*").alias("_rows"))
    histogram = histogram.withColumns(
        {
            "n": F.sum("_rows").over(group_window),
            "_before": F.sum("_rows").over(group_window.orderBy("_cell"))
            - F.col("_rows"),
        }
    )
    contains_rank = reduce(
        or_,
        (
            (rank - F.col("_before")).between(1, F.col("_rows"))
            for rank in ranks.values()
        ),
    )
    target_buckets = materialize(histogram.filter(contains_rank).drop("_rows"))

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_last_position") >= rank, F.col(value_col)))

    last_position = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_cell").orderBy(value_col)
    )
    return (
        lookup_join(
            bucketed_df, target_buckets, [*keys, "_cell"], "inner", spread_by=spread_by
        )
        .groupBy(*keys, "n", "_cell", "_before", value_col)
        .count()
        .withColumn("_last_position", last_position)
        .groupBy(*keys, "n")
        .agg(*(value_at_rank(rank).alias(name) for name, rank in ranks.items()))
    )
