"""Token streams and the tree of their contexts, as arrays for use inside tasks.

Words and contexts are known by 64-bit hashes, so no task needs a vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.batches import factorize, list_lengths, find_run_starts, count_values
from larder.llm.words import extend_hash, hash_words_vectorized, word_lists

ROOT = 0
# Stands for the end of a text as a token, and for its beginning in a context.
BOUNDARY = 1


class Tokens(NamedTuple):
    """The tokens of some texts, one text after the other, as `codes` that index the distinct `symbols`."""

    symbols: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """The words of each text with A-Z in lower case, followed by one end token."""
        lists = word_lists(pc.ascii_lower(texts))
        words, codes, _ = factorize_hashes(hash_words_vectorized(lists.flatten()))
        counts = list_lengths(lists)
        return cls(
            np.append(words, BOUNDARY),
            np.insert(codes, counts.cumsum(), len(words)),
            counts + 1,
        )

    def longer_contexts(
        self, depth: int, places: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Lengthen the `contexts` before these `places` to `depth` tokens, unless they began their text."""
        if depth > 1:
            inside = self.codes[places - depth + 1] != len(self.symbols) - 1
            places = places[inside]
            contexts = contexts[inside]
        return places, extend_hash(contexts, self.symbols[self.codes[places - depth]])

    def frequent_contexts(self, max_depth: int, min_count: float) -> Iterator[tuple]:
        """For each depth, the contexts that occur `min_count` times or more, their suffixes and their counts."""
        places = np.arange(len(self.codes))
        contexts = np.full(len(self.codes), ROOT)
        for depth in range(1, max_depth + 1):
            places, longer = self.longer_contexts(depth, places, contexts[places])
            distinct, counts = count_values(longer)
            distinct = distinct[counts >= min_count]
            counts = counts[counts >= min_count]
            codes = _index_in(distinct, longer)
            frequent = np.flatnonzero(codes >= 0)
            places = places[frequent]
            suffixes = np.empty_like(distinct)
            suffixes[codes[frequent]] = contexts[places]
            yield depth, distinct, suffixes, counts
            contexts[places] = longer[frequent]


def _index_in(few: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pc.index_in(values, pa.array(few)).fill_null(-1).to_numpy()


def _argsort_high_bits(hashes: np.ndarray) -> np.ndarray:
    """The order by the hashes' high bits. Sorting values that end in their place is much faster than `argsort`."""
    low_bits = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~low_bits
    order |= np.arange(len(hashes))
    order.sort()
    order &= low_bits
    return order


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The order that sorts the hashes."""
    order = _argsort_high_bits(hashes)
    ordered = hashes[order]
    return (
        order[np.argsort(ordered, kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, each hash's index among them, and a place where each occurs."""
    order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[order])
    steps = np.zeros_like(order)
    codes = np.empty_like(order)
    steps[starts[1:]] = 1
    codes[order] = steps.cumsum(out=steps)
    places = order[starts]
    return hashes[places], codes, places


def find_hashes(ordered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The index of each hash in the sorted array, or -1."""
    if not len(ordered):
        return np.full(len(hashes), -1)
    # Hashes in order are found several times faster.
    order = _argsort_high_bits(hashes)
    wanted = hashes[order]
    indexes = np.empty_like(order)
    nearest = np.searchsorted(ordered[:-1], wanted)
    indexes[order] = (nearest + 1) * (ordered[nearest] == wanted) - 1
    return indexes


class Level(NamedTuple):
    """How often words followed the contexts of one depth. `above` indexes the same word one level up."""

    words: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    above: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Contexts in the order of their `hashes`. A node's parent is its context without the oldest token."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, suffixes: np.ndarray, depths: np.ndarray
    ) -> ContextTree:
        """The tree of the empty context and these others, which must include their `suffixes`."""
        hashes, suffixes, depths = (
            np.append(values, ROOT).astype(np.int64)
            for values in (hashes, suffixes, depths)
        )
        order = np.argsort(hashes)
        return cls(
            hashes[order],
            np.searchsorted(hashes[order], suffixes[order]),
            depths[order],
        )

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def root(self) -> int:
        """The node of the empty context."""
        return int(self.depths.argmin())

    def with_ancestors(self, chosen: np.ndarray) -> np.ndarray:
        """Widen a choice of nodes to the root and all nodes on the way there."""
        chosen = chosen | (self.depths == 0)
        for _ in range(self.depths.max()):
            chosen[self.parents[chosen]] = True
        return chosen

    def nearest_of(self, chosen: np.ndarray) -> np.ndarray:
        """For each node, the first `chosen` one on its way to the root, starting with itself."""
        nodes = np.arange(len(self))
        for _ in range(self.depths.max()):
            nodes = np.where(chosen[nodes], nodes, self.parents[nodes])
        return nodes

    def states(self, tokens: Tokens) -> np.ndarray:
        """For each token, the node of the longest context in the tree that precedes it."""
        after_word = _index_in(
            self.hashes, extend_hash(np.array([ROOT]), tokens.symbols)
        ).astype(np.int64)
        nodes = np.where(after_word < 0, self.root, after_word)[
            np.roll(tokens.codes, 1)
        ]
        has_longer = np.bincount(self.parents[self.depths > 1], minlength=len(self)) > 0
        places = np.flatnonzero(has_longer[nodes])
        for depth in range(2, self.depths.max() + 1):
            places, contexts = tokens.longer_contexts(
                depth, places, self.hashes[nodes[places]]
            )
            matches = _index_in(self.hashes, contexts)
            found = np.flatnonzero(matches >= 0)
            places = places[found]
            nodes[places] = matches[found]
        return nodes

    def levels(
        self, words: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> list[Level]:
        """From the root down, the counts of words after every suffix of the `states` they were seen in."""
        levels = []
        lifted = Level(*[np.empty(0, np.int64)] * 4)
        for depth in range(self.depths.max(), -1, -1):
            here = self.depths[states] == depth
            keys = np.concatenate([lifted.words, words[here]]) * len(self)
            keys, codes = factorize(
                keys + np.concatenate([self.parents[lifted.nodes], states[here]])
            )
            if levels:
                levels[-1] = lifted._replace(above=codes[: len(lifted.words)])
            sums = np.bincount(
                codes, np.concatenate([lifted.counts, counts[here]]), len(keys)
            ).astype(np.int64)
            lifted = Level(*np.divmod(keys, len(self)), sums, np.arange(len(keys)))
            levels.append(lifted)
        return levels[::-1]
