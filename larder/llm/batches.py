"""Executor-side helpers for processing Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TEXT_BYTES_PER_SLICE = 4 << 20
PARTIAL_SUM_ROWS = 1_000_000


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values in order of appearance and the indices into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow's pool and the C allocator (used by NumPy and the tokenizers) each retain freed memory and can't
    share it. Workers are reused across tasks, so they would otherwise hold both peaks indefinitely.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice holds a few megabytes of the `text` column.

    Spark sizes batches by row count, and the derived arrays are many times larger than the text.
    """
    for batch in batches:
        if batch.num_rows:
            offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
            num_slices = -(-offsets[-1] // TEXT_BYTES_PER_SLICE)
            for start, end in pairwise(
                [
                    *find_run_starts(offsets[:-1] * num_slices // offsets[-1]),
                    batch.num_rows,
                ]
            ):
                yield batch.slice(start, end - start)
                release_memory()


def preaggregate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial sums of `n` grouped by all other columns before a shuffle, using bounded memory."""

    def sum_counts(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys = [name for name in chunks[0].schema.names if name != "n"]
        sums = (
            pa.Table.from_batches(chunks)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.rename_columns({"n_sum": "n"})
            .select(chunks[0].schema.names)
            .to_batches(100_000)
        )

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= PARTIAL_SUM_ROWS:
            yield from sum_counts(buffered)
            buffered = []
    if buffered:
        yield from sum_counts(buffered)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each group of consecutive rows with equal `keys`."""

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*find_run_starts(*columns), batch.num_rows]):
                yield [values[start] for values in columns], batch.slice(
                    start, end - start
                )

    for _, runs in groupby(iter_runs(), itemgetter(0)):
        yield (chunk for _, chunk in runs)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.concat_batches(list(chunks)) for chunks in iter_group_chunks(batches, keys)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each partition's groups, passed as one batch per group with rows sorted by `order`.

    Unlike `applyInArrow`, this has negligible per-group overhead and lets a task merge results across groups.
    Keys must be non-null integers, and the caller must bound the group size.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(
        lambda batches: func(_iter_groups(batches, keys)), schema
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    Everything `factory` captures is broadcast, so it must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["result"]

    return get_or_create
