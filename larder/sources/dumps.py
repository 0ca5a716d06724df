"""Read and write source dumps: gzipped TSV files, each with its own header.

Spark's CSV reader applies one header to all files and skips blank records. Dumps have different
columns and every record must be counted, so they are read as `(dump_file, record_no,
record_bytes)` rows and parsed into fields afterwards. Since gzip is not splittable, this also
minimizes the work done by the single task that decompresses each file.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, groupby, islice, pairwise, takewhile
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime import create_local_df
from larder.schemas import DUMP_COLUMN_MAPPING
from larder.sources.files import open_file
from larder.sources.folders import Folder
from larder.sources.inputs import INPUT_SCHEMAS
from larder.sources.quoted_lines import join_quoted_lines
from larder.sources.volumes import (
    parse_position_offset,
    assign_volumes_by_range,
    parse_source_path,
    volume_writer,
)

RECORD_SCHEMA = f"{INPUT_SCHEMAS['dump_records']}, open_quote boolean"

# A field is quoted only if it starts with a quote. Quoted fields may contain tabs, newlines and doubled quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^\t]*+'


def write_dump(records_df: DataFrame, folder: str) -> None:
    """Write records unchanged as gzip volumes, which can be read in parallel unlike a single gzip file."""
    lines_df = records_df.select(
        "dump_file", "record_no", F.col("record_bytes").cast("string")
    )
    writer = volume_writer(
        assign_volumes_by_range(lines_df, "dump_file", "record_no"),
        lines_df,
        "dump_file",
        "record_no",
    )
    writer.text(folder, compression="gzip", lineSep="\n")


def require_source(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if no file or folder exists at `path`."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"No dump at {path}")


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.gz"
    )


def _dump_location_columns(
    spark: SparkSession, path: str, file_uri: Column
) -> tuple[Column, Column]:
    return parse_source_path(file_uri, Folder(spark, path)).alias(
        "dump_file"
    ), parse_position_offset(file_uri).alias("first_no")


def _strip_carriage_return(col_name: str) -> Column:
    stripped = F.substring(col_name, 1, F.length(col_name) - 1)
    return F.when(F.endswith(col_name, F.lit(b"\r")), stripped).otherwise(
        F.col(col_name)
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for batch in batches:
        file_names = batch["dump_file"]
        offsets = batch["first_no"]
        is_boundary = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(offsets[1:], offsets[:-1]),
        )
        for start, end in pairwise(
            [
                0,
                *(i + 1 for i in pc.indices_nonzero(is_boundary).to_pylist()),
                len(batch),
            ]
        ):
            yield (file_names[start].as_py(), offsets[start].as_py()), batch["value"][
                start:end
            ]


def _lines_to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (dump_file, record_no), file_chunks in groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        for records in join_quoted_lines(lines for _, lines in file_chunks):
            records = records.add_column(
                0, "record_no", pa.array(record_no + np.arange(len(records)))
            )
            record_no += len(records)
            yield records.add_column(0, "dump_file", pa.repeat(dump_file, len(records)))


def read_dump(
    spark: SparkSession, path: str, files: Sequence[str] = (), crlf: bool = False
) -> DataFrame:
    """Read records from a gzip dump or a folder of dumps, optionally restricted to `files`.

    `record_no` increases within each dump, and `open_quote` flags lines with an unterminated quote.
    If `crlf` is set, a trailing carriage return is stripped from each record.
    """
    require_source(spark, path)
    location_cols = _dump_location_columns(spark, path, F.col("_metadata.file_path"))
    lines_df = _scan_lines(spark, files or [path]).select(
        *location_cols, F.col("value").cast("binary")
    )
    records_df = lines_df.mapInArrow(_lines_to_records, RECORD_SCHEMA)
    return (
        records_df.withColumn("record_bytes", _strip_carriage_return("record_bytes"))
        if crlf
        else records_df
    )


def _peek_header(path: str) -> tuple[int, bytes | None, bool]:
    """Return a gzip file's size, its first record (None if decompression fails) and whether it has more records."""
    with open_file(path) as stream, gzip.open(stream) as file:
        lines = (line.removesuffix(b"\n") for line in file)
        chunks = takewhile(
            len,
            (
                pa.array(islice(lines, 2 << chunk_index), pa.binary())
                for chunk_index in count()
            ),
        )
        records = (
            record.as_py()
            for batch in join_quoted_lines(chunks)
            for record in batch["record_bytes"]
        )
        try:
            return stream.size(), next(records, b""), next(records, None) is not None
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return stream.size(), None, False


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record_bytes: Column) -> Column:
    """Split a record into fields, replacing invalid UTF-8 bytes with U+FFFD."""
    text = F.make_valid_utf8(record_bytes.cast("string"))
    fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), text), F.lit(rf'\t({_FIELD}|"{_QUOTED_TEXT})'), 1
    )
    has_quotes = record_bytes.cast("string").contains('"')
    return F.when(has_quotes, F.transform(fields, _unquote)).otherwise(
        F.split(text, "\t")
    )


def _validate_headers(
    dumps_df: DataFrame, mapping: Mapping[str, str], *keep: str
) -> DataFrame:
    header = F.col("header")
    header_names = F.col("names")
    required_names = F.split(F.lit("\t".join(mapping.values())), "\t")
    missing_names = F.array_except(required_names, header_names)
    status = (
        F.when(header.isNull(), "unreadable")
        .when((F.size(header_names) == 0) & (F.col("records_cnt") == 0), "empty")
        .when(F.size(missing_names) > 0, "missing_columns")
        .otherwise("ok")
    )
    return dumps_df.withColumn(
        "names", F.when(F.length(header) > 0, split_fields(header)).otherwise(F.array())
    ).select(
        "dump_file",
        status.alias("status"),
        F.when(status == "missing_columns", F.array_join(missing_names, ",")).alias(
            "missing_columns"
        ),
        F.size(header_names).alias("header_fields"),
        *keep,
        "header_no",
        F.transform(
            required_names,
            lambda name: F.size(header_names)
            - F.array_position(F.reverse(header_names), name),
        )
        .cast("array<int>")
        .alias("positions"),
    )


def read_headers(
    records_df: DataFrame, mapping: Mapping[str, str] = DUMP_COLUMN_MAPPING
) -> DataFrame:
    """Return one row per dump with its header metadata and `status` ('ok', 'empty' or 'missing_columns').

    `mapping` maps each required column to its header name, and `positions` holds their indices in
    the header. If a name is duplicated, its last occurrence is used.
    """
    dumps_df = records_df.groupBy("dump_file").agg(
        F.min("record_no").alias("header_no"),
        F.min_by("record_bytes", "record_no").alias("header"),
        (F.count("*") - 1).alias("records_cnt"),
    )
    return _validate_headers(dumps_df, mapping, "records_cnt")


def check_headers(
    spark: SparkSession,
    path: str,
    crlf: bool = False,
    mapping: Mapping[str, str] = DUMP_COLUMN_MAPPING,
) -> DataFrame:
    """Validate the dump headers at `path` like `read_headers`, decompressing only the start of each file.

    Each row lists the dump's `files` in order. The status is 'unreadable' if any of them isn't gzip. Headers
    are read as raw bytes, so a byte-order mark, which a Spark scan would drop, stays in the first column name.
    """
    require_source(spark, path)
    uris = (
        (uri, unquote(uri).replace(":///", ":/", 1))
        for uri in _scan_lines(spark, [path]).inputFiles()
    )
    header_info = F.udf(
        _peek_header, "size_bytes bigint, header binary, goes_on boolean", useArrow=True
    )("path").alias("start")
    files_df = create_local_df(spark, "uri string, path string", uris).select(
        *_dump_location_columns(spark, path, F.col("uri")), "path", header_info
    )
    header = _strip_carriage_return("start.header") if crlf else F.col("start.header")
    dumps_df = files_df.groupBy("dump_file").agg(
        F.min("first_no").alias("header_no"),
        F.when(F.every(header.isNotNull()), F.min_by(header, "first_no")).alias(
            "header"
        ),
        (F.count("*") - 1 + F.count_if("start.goes_on")).alias("records_cnt"),
        F.sort_array(
            F.collect_list(F.struct("first_no", "path", "start.size_bytes"))
        ).alias("files"),
    )
    return _validate_headers(dumps_df, mapping, "files")


def filter_accepted_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-header records of dumps with status 'ok', joined with each dump's `positions`."""
    valid_headers_df = headers_df.filter(F.col("status") == "ok").select(
        "dump_file", "header_no", "positions"
    )
    joined_df = lookup_join(
        records_df, valid_headers_df, ["dump_file"], "inner", spread_by="record_no"
    )
    return joined_df.filter(F.col("record_no") != F.col("header_no")).drop("header_no")


def project_columns(
    accepted_df: DataFrame,
    mapping: Mapping[str, str] = DUMP_COLUMN_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project the output of `filter_accepted_records` to the mapped raw columns, padding short records with ''."""
    field_exprs = (
        f"coalesce(get(fields, get(positions, {index})), '') AS `{name}`"
        for index, name in enumerate(mapping)
    )
    return accepted_df.withColumn(
        "fields", split_fields(F.col("record_bytes"))
    ).selectExpr(
        *field_exprs, "dump_file AS source_path", "record_no AS record_id", *keep
    )
