"""Stream deduplication and idempotent sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.joins import broadcast_if_small
from larder.plans.warehouse import Warehouse
from larder.runtime import materialize
from larder.sources.folders import get_version_label, number_of
from larder.sources.tables import TableSpec

_STREAM_LABEL = "streamed"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive.

    Spark's stateful deduplication shuffles every row. Each Arrow batch is deduplicated locally
    first, so that a hot key doesn't overload a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` on each micro-batch and checkpoints under the warehouse root."""
    checkpoint_dir = warehouse.root / "streams" / warehouse.dataset / job_name
    writer = stream_df.writeStream.queryName(f"{warehouse.dataset}_{job_name}").option(
        "checkpointLocation", checkpoint_dir.path
    )
    return writer.foreachBatch(write_batch)


def append_deduplicated(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Append an already deduplicated stream to a table, applying the `finish` transform to each batch.

    Only the first batch after startup can be a replay, so only that batch is deduplicated against the table.
    If another job has overwritten the table, the stream restarts with a new checkpoint to restore its rows.
    """
    table, last_batch_id = warehouse[spec], None
    was_replaced = table.exists() and get_version_label(table.base()) != _STREAM_LABEL
    job_name = f"{spec.name}_{number_of(table.base())}" if was_replaced else spec.name

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_batch_id
        is_consecutive, last_batch_id = last_batch_id == batch_id - 1, None
        if not table.exists():
            table.replace(finish(batch_df), _STREAM_LABEL)
        elif is_consecutive:
            table.append(finish(batch_df))
        else:
            table.append_unseen(materialize(finish(batch_df)), keys)
        last_batch_id = batch_id

    return foreach_batch_writer(stream_df, warehouse, job_name, write_batch)


def upsert(
    totals: DataFrame, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table. Batches hold full values, not deltas, so replays are idempotent."""
    table = warehouse[spec]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = materialize(batch_df)
        unchanged_df = table.read_or_empty().join(
            broadcast_if_small(changed_df.select(*keys)), list(keys), "anti"
        )
        table.replace(unchanged_df.unionByName(changed_df))

    return foreach_batch_writer(totals, warehouse, spec.name, write_batch).outputMode(
        "update"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
