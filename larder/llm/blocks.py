"""Serialisation of NumPy records into binary blocks, so Spark shuffles one row per batch and bucket.

Records are only a few bytes each, so shuffling them as individual rows would take several times the space and time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from larder.llm.batches import iter_group_chunks, release_memory, find_run_starts

type Batches = Iterator[pa.RecordBatch]


def to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine the columns into a structured array of the given `dtype`."""
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def as_blocks(rows: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialise the rows between consecutive `offsets` into one binary block each, or a single block by default."""
    offsets = np.array([0, len(rows)]) if offsets is None else offsets
    byte_offsets = pa.array(
        offsets * rows.itemsize * math.prod(rows.shape[1:]), pa.int32()
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(rows).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def decode_blocks(blocks: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialise all non-null blocks into one array of records, preserving order."""
    return np.frombuffer(
        b"".join(blocks.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def block_lengths(blocks: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Return the number of records in each block, or 0 for null."""
    return pc.binary_length(blocks).fill_null(0).to_numpy() // np.dtype(dtype).itemsize


def group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort rows by bucket, the distinct buckets, and their offsets in the sorted order."""
    index_bits = len(buckets).bit_length()
    sorted_keys = np.sort(
        buckets.astype(np.int64) << index_bits | np.arange(len(buckets))
    )
    starts = find_run_starts(sorted_keys >> index_bits)
    return (
        sorted_keys & ((1 << index_bits) - 1),
        sorted_keys[starts] >> index_bits,
        np.append(starts, len(buckets)),
    )


def partition_into_blocks(
    buckets: np.ndarray, dtype: np.dtype, *columns: np.ndarray
) -> list:
    """Partition records by bucket, returning the distinct buckets and one block per bucket."""
    order, distinct_buckets, offsets = group_by_bucket(buckets)
    return [
        distinct_buckets,
        as_blocks(to_records(dtype, *(values[order] for values in columns)), offsets),
    ]


def map_buckets(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    keys: Sequence[str] = ("bucket",),
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `func` once per bucket. Rows are streamed in chunks sorted by `order`, so a bucket needn't fit in memory."""

    def process_partition(batches: Batches) -> Batches:
        for chunks in iter_group_chunks(batches, keys):
            yield from func(chunks)
        release_memory()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
