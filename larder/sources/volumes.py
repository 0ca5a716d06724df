"""A text file layout that preserves each row's source and order while allowing parallel writes.

Each source is split into numbered volumes, `source0=<name>/volume=<number>/part-...`, so a large source
becomes many evenly sized files. Source names are escaped to ASCII, and a name too long for one directory
is split across `source1=`, `source2=` and so on.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from larder.sources.folders import Folder

POSITIONS_PER_VOLUME = 1 << 17

_NAME_CHARS_PER_FOLDER = 200
_BEFORE_NAME = "/source0="
_AFTER_NAME = "@/volume="
_POSITION_BITS = 30


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def assign_volumes_by_range(rows: DataFrame, source: str, position: str) -> DataFrame:
    """Add a `volume` column by range partitioning. Supports arbitrary positions, but requires a sampling pass."""
    return rows.repartitionByRange(source, position).withColumn(
        "volume", F.spark_partition_id()
    )


def assign_volumes_by_position(
    rows: DataFrame, source: str, position: str
) -> DataFrame:
    """Add a `volume` column in a single pass. Assumes positions are consecutive within each file."""
    return rows.withColumn(
        "volume", F.expr(f"{position} div {POSITIONS_PER_VOLUME}")
    ).repartition(source, "volume")


def volume_writer(
    rows: DataFrame, sources_df: DataFrame, source: str, position: str
) -> DataFrameWriter:
    """Return a writer that encodes `source` in the partition path and `position` in the row order.

    `sources_df` must contain every source name in `rows`.
    """
    escaped_name = _replace_literal(
        _replace_literal(F.url_encode(source), "*", "%2A"), "%", "~"
    )
    max_name_length = (
        sources_df.select(source)
        .distinct()
        .agg(F.max(F.length(escaped_name)))
        .first()[0]
        or 1
    )
    # Suffix each segment with '@', because Spark can't distinguish an empty partition value from null.
    partition_cols = {
        f"source{level}": F.concat(
            F.substring(escaped_name, start + 1, _NAME_CHARS_PER_FOLDER), F.lit("@")
        )
        for level, start in enumerate(range(0, max_name_length, _NAME_CHARS_PER_FOLDER))
    }
    sorted_df = rows.withColumns(partition_cols).sortWithinPartitions(
        *partition_cols, "volume", position
    )
    return (
        sorted_df.drop(source, position)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols, "volume")
    )


def parse_source_path(file_uri: Column, folder: Folder) -> Column:
    """Extract the source name from a file URI, falling back to the path relative to `folder` for non-volume files.

    This runs per row, so it uses substring searches: a regex here costs more than parsing the row.
    """
    name_segments = F.substring_index(
        F.substring_index(file_uri, _BEFORE_NAME, -1), _AFTER_NAME, 1
    )
    joined_name = F.when(
        file_uri.contains("@/source1="),
        F.regexp_replace(name_segments, r"@/source\d+=", ""),
    ).otherwise(name_segments)
    depth = urlsplit(folder.qualified().path).path.count("/")
    relative_path = F.regexp_replace(
        file_uri, rf"\A[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{depth}}}", ""
    )
    encoded_path = F.when(
        file_uri.contains(_AFTER_NAME), _replace_literal(joined_name, "~", "%")
    ).otherwise(_replace_literal(relative_path, "+", "%2B"))
    return F.url_decode(encoded_path)


def parse_position_offset(file_uri: Column) -> Column:
    """Return the offset to add to in-file positions so that they increase across a source's volumes."""
    volume = F.substring_index(
        F.substring_index(file_uri, _AFTER_NAME, -1), "/", 1
    ).cast("bigint")
    return F.when(
        file_uri.contains(_AFTER_NAME), F.shiftleft(volume, _POSITION_BITS)
    ).otherwise(0)
