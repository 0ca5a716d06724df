"""Compute word n-gram (shingle) sets, their MinHash bands and their exact intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.batches import lengths_to_offsets, find_run_starts
from larder.llm.words import extend_hash, hash_words, split_words

_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercased word `n`-grams.

    A text with fewer than `n` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    # Zero-pad each text so that its windows don't overlap the next text.
    padded = np.zeros(len(words.codes) + n * len(texts) + n, np.int64)
    word_hashes = hash_words(pc.utf8_lower(words.vocabulary))
    padded[np.arange(len(words.codes)) + n * words.owners()] = word_hashes[words.codes]
    window_hashes = padded[:-n]
    for offset in range(1, n):
        window_hashes = extend_hash(window_hashes, padded[offset : offset - n])
    shingle_sets = []
    for start, length in zip(
        lengths_to_offsets(words.counts + n).tolist(), words.counts.tolist()
    ):
        sorted_hashes = np.sort(
            window_hashes[start : start + max(length - n + 1, min(length, 1))]
        )
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by `left` and `right`.

    Computed as a product of binary incidence matrices, with one column per shingle found in at least two sets.
    """
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.diff(find_run_starts(all_shingles[order]), append=len(all_shingles))
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        [*find_run_starts(columns // _SHINGLE_BATCH_SIZE), len(columns)]
    ):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


@dataclass(frozen=True)
class Banding:
    """LSH scheme with `bands` of `rows` MinHash values each. Two sets are candidates if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> Banding:
        """Return the most selective banding that achieves `recall` for pairs exactly at the `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one bucket hash per band for each shingle set."""
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(self.bands * self.rows, 1), dtype=np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            # Multiplying by an odd number permutes the 32-bit integers.
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=signature,
                )
        buckets = np.tile(np.arange(self.bands), (len(shingle_sets), 1))
        for row in np.split(signatures, self.rows, axis=1):
            buckets = extend_hash(buckets, row)
        return buckets
