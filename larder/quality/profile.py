"""Raw column profiling, including counts of values that staging would silently convert to null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import try_parse_number
from larder.functions.text import parse_flag, trim
from larder.functions.timestamps import normalize_timestamp
from larder.schemas import NUMERIC_COLUMNS, RAW_COLUMNS

_PARSED_COLUMNS = ("last_modified_datetime", "no_nutrition_data", *NUMERIC_COLUMNS)


def _is_unreadable(column: Column, value: Column) -> Column:
    is_unparseable = F.when(
        column == "last_modified_datetime", normalize_timestamp(value).isNull()
    )
    is_unparseable = is_unparseable.when(
        column == "no_nutrition_data", parse_flag(value).isNull()
    )
    for dtype in dict.fromkeys(NUMERIC_COLUMNS.values()):
        has_dtype = column.isin(
            [name for name in NUMERIC_COLUMNS if NUMERIC_COLUMNS[name] == dtype]
        )
        is_unparseable = is_unparseable.when(
            has_dtype, try_parse_number(value, dtype).isNull()
        )
    return is_unparseable


def raw_column_profile(raw_df: DataFrame) -> DataFrame:
    """Return null, blank, filled, padded, distinct and unparseable counts and the maximum length per raw column.

    Rows are pre-aggregated by value, so each distinct value is trimmed and parsed only once.
    """
    column = F.col("column_name")
    value = F.col("value")
    trimmed = F.col("trimmed")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts = {
        "null_cnt": count_rows_where(value.isNull()),
        "blank_cnt": count_rows_where(trimmed == ""),
        "filled_cnt": count_rows_where(trimmed != ""),
        "padded_cnt": count_rows_where((trimmed != "") & (trimmed != value)),
    }
    unparseable_count = count_rows_where(
        (trimmed != "") & _is_unreadable(column, value)
    )
    per_trimmed_value_df = (
        raw_df.unpivot([], list(RAW_COLUMNS), "column_name", "value")
        .groupBy(column, value)
        .count()
        .withColumn("trimmed", trim(value))
        .groupBy(column, trimmed)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.length(value)).alias("max_length"),
            unparseable_count.alias("unreadable_cnt"),
        )
    )
    profile_df = per_trimmed_value_df.groupBy(column).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count_if(trimmed != "").alias("distinct_cnt"),
        F.max("max_length").alias("max_length"),
        F.sum("unreadable_cnt").alias("unreadable_cnt"),
    )
    column_names_df = raw_df.sparkSession.tvf.explode(F.lit(list(RAW_COLUMNS))).toDF(
        "column_name"
    )
    return (
        column_names_df.join(profile_df, "column_name", "left")
        .fillna(0, [*counts, "distinct_cnt"])
        .withColumn(
            "unreadable_cnt",
            F.when(column.isin(*_PARSED_COLUMNS), F.zeroifnull("unreadable_cnt")),
        )
    )
