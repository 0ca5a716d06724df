"""Count tokens exactly, splitting long texts into overlapping chunks that are encoded in parallel.

Tokenization is unreliable near a chunk's edges, so adjacent chunks are merged inside their overlap, at a
boundary between two pre-tokens (the spans within which a tokenizer merges) that both chunks encode
identically, away from either edge. This is safe because the pre-tokenizer scans left to right with no
lookbehind. The left chunk is correct up to the boundary, since the pre-token after it is complete.
The right chunk is correct from there on, since a scan that restarts at a true boundary stays aligned.
For a SentencePiece model, the two characters around a boundary confirm it, since no piece spans them.
If an overlap contains no such boundary, the text is split again with larger overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import list_lengths, slice_text_batches
from larder.llm.tokenizer import TokenSpans, TextEncoder, distribute_encoder
from larder.llm.words import text_or_empty
from larder.operators.joins import lookup_join
from larder.runtime import materialize, union_by_name

_OVERLAP_GROWTH_FACTOR = 8
# Maximum distance at which a split can affect non-adjacent pre-tokens, in addition to the special token length.
_LOOKAHEAD_CHARS = 8
_TEXT_BOUNDARY_KEY = 0

_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "chunk": pa.int64(),
        "chunks": pa.int64(),
        "text": pa.string(),
    }
)
_OVERLAP_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "seam": pa.int64(),
        "left": _BOUNDARY_MAP_TYPE,
        "right": _BOUNDARY_MAP_TYPE,
    }
)


def _count_short_text_tokens(
    get_encoder: Callable[[], TextEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        counts = list_lengths(get_encoder().encode(batch["text"]))
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        row for batch in slice_text_batches(batches) for row in batch.to_pylist()
    ):
        starts = range(0, max(1, len(row["text"]) - overlap), stride)
        for index, start in enumerate(starts):
            chunk = {
                "chunk": index,
                "chunks": len(starts),
                "text": row["text"][start : start + stride + overlap],
            }
            yield pa.RecordBatch.from_pylist([row | chunk], _CHUNK_SCHEMA)


def _find_token_boundaries(
    chunk: TokenSpans, offset: int, overlap: int, margin: int
) -> dict[int, int]:
    """Map each pre-token boundary in the overlap starting at `offset` to the number of tokens before it.

    The key is a hash of the relative offsets and token ids of the two adjacent pre-tokens, which must
    lie at least `margin` inside the overlap.
    """
    tokens = chunk.tokens
    pre_tokens = np.append(chunk.pre_tokens, len(chunk.tokens))
    starts = pre_tokens[:-2]
    boundaries = pre_tokens[1:-1]
    ends = pre_tokens[2:]
    in_overlap = (tokens[starts, 0] >= offset + margin) & (
        tokens[ends - 1, 1] <= offset + overlap - margin
    )
    return {
        xxhash.xxh3_64_intdigest((tokens[start:end] - [offset, offset, 0]).tobytes())
        >> 1: int(boundary)
        for start, boundary, end in zip(
            starts[in_overlap], boundaries[in_overlap], ends[in_overlap]
        )
    }


def _encode_chunks(
    get_encoder: Callable[[], TextEncoder],
    stride: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk and yield the boundaries in its two overlaps. `seam` 0 pairs the text's end and start."""
    margin = _LOOKAHEAD_CHARS + get_encoder().longest_special
    for batch in slice_text_batches(batches):
        chunk_edges = []
        for row in batch.to_pylist():
            chunk = get_encoder().locate(row["text"])
            head_overlap_id = row["chunk"]
            tail_overlap_id = (row["chunk"] + 1) % row["chunks"]
            head = (
                _find_token_boundaries(chunk, 0, overlap, margin)
                if head_overlap_id
                else {_TEXT_BOUNDARY_KEY: 0}
            )
            tail = (
                _find_token_boundaries(chunk, stride, overlap, margin)
                if tail_overlap_id
                else {_TEXT_BOUNDARY_KEY: len(chunk.tokens)}
            )
            chunk_edges.append(
                {"digest": row["digest"], "seam": head_overlap_id, "right": head}
            )
            chunk_edges.append(
                {"digest": row["digest"], "seam": tail_overlap_id, "left": tail}
            )
        yield pa.RecordBatch.from_pylist(chunk_edges, _OVERLAP_SCHEMA)


def _merge_chunk_counts(
    texts: DataFrame, get_encoder: Callable[[], TextEncoder], stride: int, overlap: int
) -> DataFrame:
    """Merge chunk token counts into one `spliced` total per `digest`, valid only if all overlaps are `aligned`."""
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, stride, overlap),
        "digest binary, chunk bigint, chunks bigint, text string",
    )
    # Deduplicate chunks of identical texts. The shuffle also distributes each text's chunks across the cluster.
    chunk_edges = chunks.dropDuplicates(["digest", "chunk"]).mapInArrow(
        partial(_encode_chunks, get_encoder, stride, overlap),
        "digest binary, seam bigint, left map<bigint, bigint>, right map<bigint, bigint>",
    )
    overlaps = chunk_edges.groupBy("digest", "seam").agg(
        *(F.first(side, True).alias(side) for side in ("left", "right"))
    )
    boundary = F.get(F.array_intersect(F.map_keys("left"), F.map_keys("right")), 0)
    token_delta = F.try_element_at("left", boundary) - F.try_element_at(
        "right", boundary
    )
    return overlaps.groupBy("digest").agg(
        F.sum(token_delta).alias("spliced"),
        F.count("*").alias("n_chunks"),
        F.every(token_delta.isNotNull()).alias("aligned"),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_chars: int = 32_000,
    overlap_chars: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` (the number of chunks encoded) for each row.

    Counts match encoding the whole text with the `.json` or `.model` tokenizer, without adding special tokens.
    Texts of up to `chunk_chars` characters are not split. Longer texts are retried with larger overlaps until
    all their chunks align, so a text consisting of one very long word also ends up as a single chunk.

    Null and empty texts have 0 tokens. Duplicate rows and null ids are preserved, empty input returns
    no rows, and other columns are ignored.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")

    pending = texts.filter(is_long).select(digest, "text")
    overlap = overlap_chars
    attempts = []
    while True:
        attempts.append(
            materialize(
                _merge_chunk_counts(
                    pending, get_encoder, max(chunk_chars, 2 * overlap), overlap
                )
            )
        )
        unaligned = attempts[-1].filter(~F.col("aligned")).select("digest")
        if unaligned.isEmpty():
            break
        long_docs = texts.filter(is_long).select(digest, "text", "doc_id")
        pending = lookup_join(
            long_docs, unaligned, ["digest"], "semi", spread_by="doc_id"
        ).drop("doc_id")
        overlap *= _OVERLAP_GROWTH_FACTOR

    short_docs = texts.filter(~is_long).select("doc_id", n_bytes, "text")
    short_docs = short_docs.mapInArrow(
        partial(_count_short_text_tokens, get_encoder),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    long_docs = texts.filter(is_long).select("doc_id", n_bytes, digest)
    long_docs = lookup_join(
        long_docs,
        union_by_name(attempts).filter("aligned"),
        ["digest"],
        "left",
        spread_by="doc_id",
    )
    return short_docs.withColumn("n_chunks", F.lit(1).cast("bigint")).unionByName(
        long_docs.select(
            "doc_id", "n_bytes", F.col("spliced").alias("n_tokens"), "n_chunks"
        )
    )
