"""Distributed file listing, hashing and copying.

Spark's readers skip empty and hidden files, and load binary files fully into memory. These jobs
stream through Arrow filesystems instead, which read credentials from the executor environment.
Each `path` uses Spark's format: with a scheme and without percent-encoding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.runtime import materialize, create_empty_df, union_by_name
from larder.sources.folders import Folder

ENTRIES_PER_TASK = 20_000

_CHUNK_BYTES = 8 << 20
_LISTING_SCHEMA = "path string, size_bytes bigint"


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", path
    ).groups("")
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, root.rstrip("/") + uri_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for binary reading, without decompression."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def _read_chunks(path: str) -> Iterator[bytes]:
    with open_file(path) as file:
        while chunk := file.read(_CHUNK_BYTES):
            yield chunk


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition explicitly, since Spark would size tasks by the path strings rather than the I/O per file."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _walk_folders(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files recursively. Once `limit` is reached, unvisited folders are emitted with a null size."""
    pending = [path for batch in batches for path in batch["path"].to_pylist()]
    file_sizes = {}
    while pending and len(file_sizes) < limit:
        folder = pending.pop()
        filesystem, fs_path = _resolve_path(folder)
        for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
            if entry.is_file:
                file_sizes[f"{folder}/{entry.base_name}"] = entry.size
            elif entry.type == fs.FileType.Directory:
                pending.append(f"{folder}/{entry.base_name}")
    if file_sizes := file_sizes | dict.fromkeys(pending):
        yield pa.record_batch(
            {
                "path": list(file_sizes),
                "size_bytes": pa.array(file_sizes.values(), pa.int64()),
            }
        )


def list_files(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    """List the `path` and `size_bytes` of every file under `folders`, distributing large trees across tasks."""
    if not folders:
        return create_empty_df(spark, _LISTING_SCHEMA)
    file_dfs = []
    limit = ENTRIES_PER_TASK
    is_file = F.col("size_bytes").isNotNull()
    pending_df = spark.createDataFrame(
        pa.table({"path": [folder.qualified().path for folder in folders]})
    )
    while True:
        listing_df = materialize(
            pending_df.mapInArrow(
                lambda batches: _walk_folders(limit, batches), _LISTING_SCHEMA
            )
        )
        file_dfs.append(listing_df.filter(is_file))
        if listing_df.filter(~is_file).isEmpty():
            return union_by_name(file_dfs)
        pending_df = _repartition_files(listing_df.filter(~is_file))


def _sha256(path: str) -> str:
    digest = hashlib.sha256()
    for chunk in _read_chunks(path):
        digest.update(chunk)
    return digest.hexdigest()


def with_checksums(files: DataFrame) -> DataFrame:
    """Add a `sha256` checksum column. Content is hashed in chunks to support files of any size."""
    return _repartition_files(files).withColumn(
        "sha256", F.udf(_sha256, "string", useArrow=True)("path")
    )


def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            filesystem, target_path = _resolve_path(file["target"])
            filesystem.create_dir(target_path.rpartition("/")[0])
            with filesystem.open_output_stream(
                target_path, compression=None
            ) as output_stream:
                output_stream.writelines(_read_chunks(file["path"]))
        yield batch


def copy_files(files: DataFrame) -> None:
    """Copy each `path` to its `target`, byte for byte."""
    files.mapInArrow(_copy, files.schema).write.format("noop").mode("append").save()
