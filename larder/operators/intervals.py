"""Build SCD Type 2 validity intervals from timestamped observations of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _get_slice_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Derive each time slice's carried-over state, version offset and next change from the key's other slices."""
    slices = changes.groupBy(key, "_slice").agg(
        F.count("*").alias("starts"),
        F.min_by("state", "valid_from").alias("first_state"),
        F.max_by("state", "valid_from").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("first_state").eqNullSafe(F.col("_carried"))
    first_change = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    cumulative_versions = F.sum(F.col("starts") - is_continuation.cast("int")).over(
        key_window
    )
    return slices.withColumn("_carried", F.lag("last_state").over(key_window)).select(
        key,
        "_slice",
        "_carried",
        is_continuation.alias("_continues"),
        (cumulative_versions - F.col("starts")).alias("_shift"),
        F.min(first_change).over(later_slices_window).alias("_next_change"),
    )


def build_scd2_intervals(
    df: DataFrame, key: str, time_col: str, tracked: Sequence[str], is_hot: Column
) -> DataFrame:
    """Return one row per key and run of unchanged `tracked` values. Input must be unique on `key` and `time_col`.

    Each row has `version_no`, `valid_from` and `valid_to`, with the values in the `state` and
    `previous_state` structs. Keys matching `is_hot` are partitioned into hourly slices that are processed
    independently. Only one summary row per hour goes to the key's task, to merge runs across slice boundaries.
    """
    hour = F.unix_date(F.col(time_col).cast("date")) * 24 + F.hour(time_col)
    sliced = df.select(
        key,
        F.when(is_hot, hour).otherwise(0).alias("_slice"),
        F.col(time_col).alias("valid_from"),
        F.struct(*tracked).alias("state"),
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy("valid_from")
    changes = (
        sliced.withColumn("previous_state", F.lag("state").over(slice_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous_state")))
        .withColumns(
            {
                "_no": F.row_number().over(slice_window),
                "valid_to": F.lead("valid_from").over(slice_window),
            }
        )
    )
    return (
        changes.join(
            _get_slice_boundaries(changes.filter(is_hot), key).hint("merge"),
            [key, "_slice"],
            "left",
        )
        .filter((F.col("_no") > 1) | ~F.col("_continues").eqNullSafe(True))
        .select(
            key,
            (F.col("_no") + F.zeroifnull("_shift")).alias("version_no"),
            "valid_from",
            F.coalesce("valid_to", "_next_change").alias("valid_to"),
            "state",
            F.coalesce("previous_state", "_carried").alias("previous_state"),
        )
    )
