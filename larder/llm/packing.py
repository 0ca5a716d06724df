"""Sequence packing: pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a few long pieces cost more than many short ones,
and a training step waits for its most expensive sequence. Pieces are therefore assigned longest
first to the lowest-cost sequence with enough capacity (LPT scheduling; Graham, 1969).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    list_lengths,
    map_groups,
    lengths_to_offsets,
    slice_text_batches,
)
from larder.llm.tokenizer import TextEncoder, distribute_encoder
from larder.llm.words import text_or_empty
from larder.operators.joins import build_hot_key_predicate

_PIECES_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, ids binary"
)


class Piece(NamedTuple):
    """A document slice of `length` tokens beginning at token `start`, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class Layout:
    """Packing configuration: sequence length, end-of-document token id and attention cost.

    `attention_weight` is the cost of one token attending to another, relative to passing one
    token through the dense layers. The default, 1 / (6 × width), suits a model of width 1024.
    """

    capacity: int = 2048
    end_id: int = 1
    attention_weight: float = 1 / (6 * 1024)

    def cost[T: (int, np.ndarray)](self, length: T) -> T:
        """Estimate the training cost of a piece as a linear plus a quadratic term in its length."""
        return length + self.attention_weight * length * length


def plan_balanced_packing(lengths: Sequence[int], layout: Layout) -> list[Piece]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A long document first fills whole sequences. Beyond that, a document is split only if it fits in no
    sequence: it then fills the emptiest one and the remainder is requeued. Ties are broken by lowest index.
    """
    capacity, pieces, queue = layout.capacity, [], []
    for document, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            pieces.append(Piece(document, start, capacity, len(pieces), 0))
        if remainder:
            queue.append((-remainder, document, length - remainder))
    heapq.heapify(queue)

    cost_heap = [
        (0.0, sequence, 0)
        for sequence in range(len(pieces), -(-sum(lengths) // capacity))
    ]
    # Sequences too full for an earlier piece, ordered emptiest first and held until a shorter piece fits.
    fill_heap: list[tuple[int, int, float]] = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(fill_heap)[::-1])
        while cost_heap and cost_heap[0][2] + length > capacity:
            heapq.heappush(fill_heap, heapq.heappop(cost_heap)[::-1])
        cost, sequence, used = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(fill_heap)[::-1]
        )
        piece_length = min(length, capacity - used)
        pieces.append(Piece(document, start, piece_length, sequence, used))
        if used + piece_length < capacity:
            heapq.heappush(
                cost_heap,
                (cost + layout.cost(piece_length), sequence, used + piece_length),
            )
        if piece_length < length:
            heapq.heappush(
                queue, (piece_length - length, document, start + piece_length)
            )
    return pieces


def _pack_batch(
    docs: pa.RecordBatch, encoder: TextEncoder, layout: Layout, id_offset: int
) -> pa.RecordBatch:
    encoded = encoder.encode(docs["text"])
    lengths = list_lengths(encoded) + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(lengths - 1), layout.end_id
    ).astype("<u4")
    # Sorting by document and start matches the order of the pieces in `token_ids`.
    document, start, length, sequence, offset = np.array(
        sorted(plan_balanced_packing(lengths.tolist(), layout))
    ).T
    buffers = [
        None,
        pa.py_buffer(
            (lengths_to_offsets(length) * token_ids.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(document),
            "row_id": id_offset + document,
            "start": start,
            "length": length,
            "doc_tokens": lengths[document],
            "sequence_id": id_offset + sequence,
            "offset": offset,
            "cost": layout.cost(length.astype(float)),
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )


def _pack_pools(
    get_encoder: Callable[[], TextEncoder],
    layout: Layout,
    pools: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pool in pools:
        id_offset = pool["pool"][0].as_py() << 32
        for docs in slice_text_batches([pool]):
            pieces = _pack_batch(docs, get_encoder(), layout, id_offset)
            # There are at least as many pieces as documents or sequences, so ids never collide.
            id_offset += pieces.num_rows
            yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: Layout = Layout(),
    *,
    pool_bytes: int = 3 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize all documents and assign every token to exactly one piece of one sequence.

    Returns one row per piece: `doc_id`, a `row_id` that distinguishes duplicate rows, `start` and `length`
    within the document's `doc_tokens`, `sequence_id`, `offset` within that sequence, `cost`, and the token
    `ids` as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about `pool_bytes` of text. Each pool is packed
    independently, with less than one sequence of padding. This mixes the sources and makes the result
    independent of row order. `docs` is read twice and should be persisted.

    Null or empty text produces only the end-of-document token. Duplicate rows and null ids are packed
    like any other row. Empty input returns no pieces, and other columns are ignored.
    """
    if min(layout.capacity, pool_bytes) < 1:
        raise ValueError("Sequences and pools must have room for at least one token.")
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length(text)) + 16)).first()[0] or 0
    )
    num_pools = total_bytes // pool_bytes + 1
    # Salt hot keys with the partition id so that a heavily duplicated row doesn't overload one pool.
    salt = F.when(build_hot_key_predicate(texts, ["doc_id"]), F.spark_partition_id())
    pooled = texts.withColumn("text_hash", F.xxhash64("text"))
    pooled = pooled.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text_hash", salt), F.lit(num_pools))
    )
    pack_fn = partial(
        _pack_pools, distribute_encoder(docs.sparkSession, tokenizer_path), layout
    )
    return map_groups(
        pooled, ["pool"], pack_fn, _PIECES_SCHEMA, order=["doc_id", "text_hash"]
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids`, `cost`, and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("placed"), F.sum("cost").alias("cost")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "placed.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "cost",
        F.col("placed.doc_id").alias("doc_ids"),
        F.col("placed.length").alias("lengths"),
    )
