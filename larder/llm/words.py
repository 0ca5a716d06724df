"""Spark and Arrow helpers for splitting and hashing words, which are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.batches import list_lengths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
    np.int64
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split the text into an array of words. Null yields an empty array."""
    # Splitting on a single literal character is twice as fast as matching every word with a regex.
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, flattened into `codes` that index the `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Return the list of words in each text, or null if it has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words, so that later steps can run once per distinct word."""
    lists = word_lists(texts)
    encoded = lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        list_lengths(lists),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


def hash_words_vectorized(words: pa.Array) -> np.ndarray:
    """Compute a stable 64-bit hash of each word, vectorized over eight-byte chunks.

    This is cheaper than deduplicating the words first. The hashes are not interchangeable with `hash_words`.
    """
    if not len(words):
        return np.empty(0, np.int64)
    words = words.cast(pa.binary())
    offsets = np.frombuffer(
        words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
    ).astype(np.int64)
    padded = words.buffers()[2].to_pybytes() + bytes(8)
    chunks = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hashes = extend_hash(lengths, chunks[starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)])
    pending = np.flatnonzero(lengths > 8)
    for bytes_read in (8, 16, 24):
        bytes_left = lengths[pending] - bytes_read
        hashes[pending] = extend_hash(
            hashes[pending],
            chunks[starts[pending] + bytes_read]
            & _LOW_BYTE_MASKS[bytes_left.clip(0, 8)],
        )
        pending = pending[bytes_left > 8]
    hashes[pending] = hash_words(words.take(pending))
    return hashes


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one item to it."""
    mixed = hashes.view(np.uint64) * _HASH_MULTIPLIERS[0] + items.astype(
        np.int64, copy=False
    ).view(np.uint64)
    for multiplier in _HASH_MULTIPLIERS[1:]:
        mixed ^= mixed >> np.uint64(29)
        mixed *= multiplier
    return mixed.view(np.int64)
