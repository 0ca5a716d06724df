"""Exact counts and gains for all contexts outside the trunk, the tree of the most frequent contexts.

A branch consists of a root context that extends one token past the trunk, plus all longer contexts with that
suffix. Each token is shuffled once, with its preceding words, to the task that owns its branch. Branches are
infrequent by definition, so no word or passage in the training corpus can cause partition skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import as_lists, slice_text_batches
from larder.llm.blocks import (
    Batches,
    as_blocks,
    block_lengths,
    group_by_bucket,
    partition_into_blocks,
    decode_blocks,
    map_buckets,
    to_records,
)
from larder.llm.contexts import (
    BOUNDARY,
    ROOT,
    ContextTree,
    Tokens,
    find_hashes,
    argsort_hashes,
    factorize_hashes,
)
from larder.llm.interim import interim_tables, write_and_release
from larder.llm.words import extend_hash
from larder.runtime import union_by_name

TOKENS_PER_BUCKET = 400_000
# Number of words dictionary-encoded in two bytes. Other words use the last code as an escape and send their full hash.
SHORT_CODES = (1 << 16) - 1
# Context windows are larger than the source text, so only a subset of the buckets is on disk at a time.
TRAINING_PASSES = 2

GAIN_DTYPE = np.dtype([("key", "i8"), ("gain", "f8")])
PROBABILITY_DTYPE = np.dtype([("key", "i8"), ("chance", "f8"), ("left_out", "f8")])
# `suffix` indexes the parent level's contexts or the trunk's nodes. `above` indexes the same word's pair at that level.
_CONTEXT_DTYPE = np.dtype(
    [
        ("hash", "i8"),
        ("suffix", "i4"),
        ("tokens", "i4"),
        ("words", "i4"),
        ("singles", "i4"),
    ]
)
_PAIR_DTYPE = np.dtype([("key", "i8"), ("context", "i4"), ("above", "i4"), ("n", "i4")])
_REQUEST_DTYPE = np.dtype([("key", "i8"), ("asker", "i4")])


def bucket_count(total_tokens: int) -> int:
    """Return the number of buckets to use for a corpus of this size."""
    return total_tokens // TOKENS_PER_BUCKET + 1


class Windows(NamedTuple):
    """Context windows: one row of `words` ending in each token, and the `depths` of the tokens' trunk contexts."""

    words: np.ndarray
    depths: np.ndarray

    def states(self) -> np.ndarray:
        """Return the hash of each token's longest context in the trunk."""
        hashes = np.full(len(self.depths), ROOT)
        rows = np.arange(len(self.depths))
        for depth in range(1, self.words.shape[1]):
            rows = rows[self.depths[rows] >= depth]
            hashes[rows] = extend_hash(hashes[rows], self.words[:, -1 - depth][rows])
        return hashes

    def lengthen(
        self, level: int, rows: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the `contexts` of `rows` by one word to `level`. Return their hashes and whether they can extend further."""
        columns = self.words.shape[1] - 2 - level - self.depths[rows]
        preceding_words = self.words.ravel()[rows * self.words.shape[1] + columns]
        return extend_hash(contexts, preceding_words), (columns > 0) & (
            preceding_words != BOUNDARY
        )


@dataclass(frozen=True)
class Branches:
    """The branches of a `trunk`. `short_words` holds the sorted hashes of up to `SHORT_CODES` frequent words."""

    trunk: ContextTree
    short_words: np.ndarray
    max_depth: int
    buckets: int

    def roots(
        self, tokens: Tokens, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's branch root hash and a mask of the tokens that have a branch."""
        depths = self.trunk.depths[states]
        boundary_code = len(tokens.symbols) - 1
        context_starts = np.arange(len(states)) - depths
        at_text_start = (depths > 0) & (tokens.codes[context_starts] == boundary_code)
        preceding_words = tokens.symbols[
            tokens.codes.take(context_starts - 1, mode="wrap")
        ]
        return (
            extend_hash(self.trunk.hashes[states], preceding_words),
            (depths < self.max_depth) & ~at_text_start,
        )

    def _before(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the `max_depth + 1` values ending at each position, left-padded with the final end-of-text marker."""
        padded = np.concatenate([values[-1:].repeat(self.max_depth), values])
        return sliding_window_view(padded, self.max_depth + 1)[positions]

    def windows(
        self, tokens: Tokens, states: np.ndarray, positions: np.ndarray
    ) -> Windows:
        """Return the context windows of the tokens at `positions`."""
        return Windows(
            self._before(tokens.symbols[tokens.codes], positions),
            self.trunk.depths[states[positions]],
        )

    def pack(
        self,
        tokens: Tokens,
        states: np.ndarray,
        roots: np.ndarray,
        positions: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> dict[str, np.ndarray | pa.Array]:
        """Serialise the context windows at `positions` and any per-token `extra_columns` into one row per bucket."""
        order, buckets, offsets = group_by_bucket(roots[positions] % self.buckets)
        positions = positions[order]
        indices = find_hashes(self.short_words, tokens.symbols)
        short_codes = np.where(indices < 0, SHORT_CODES, indices).astype(np.uint16)
        codes = self._before(short_codes[tokens.codes], positions)
        rows, columns = np.divmod(
            np.flatnonzero(codes == SHORT_CODES), self.max_depth + 1
        )
        hashes = tokens.symbols[
            tokens.codes[np.maximum(positions[rows] + columns - self.max_depth, -1)]
        ]
        depths = self.trunk.depths.astype(np.min_scalar_type(self.max_depth))[states]
        return {
            "bucket": buckets,
            "codes": as_blocks(codes, offsets),
            "hashes": as_blocks(hashes, np.searchsorted(rows, offsets)),
            **{
                name: as_blocks(values[positions], offsets)
                for name, values in {"depths": depths, **extra_columns}.items()
            },
        }

    def unpack(self, blocks: pa.RecordBatch) -> Windows:
        """Deserialise context windows from rows produced by `pack`."""
        codes = decode_blocks(blocks["codes"], np.uint16)
        words = np.append(self.short_words, 0).take(codes, mode="clip")
        words[np.flatnonzero(codes == SHORT_CODES)] = decode_blocks(
            blocks["hashes"], np.int64
        )
        depths = decode_blocks(blocks["depths"], np.min_scalar_type(self.max_depth))
        return Windows(words.reshape(-1, self.max_depth + 1), depths.astype(np.int64))


@dataclass(frozen=True)
class BranchLearner:
    """Prunes the contexts in `branches` and computes gains for those retained."""

    branches: Branches
    min_count: int
    min_divergence: float
    discount: float

    def learn(self, texts: DataFrame, probabilities_df: DataFrame) -> DataFrame:
        """Compute the `gains` and back-off weights, retained `roots` and parent trunk `states` for each `bucket`.

        `probabilities_df` holds `PROBABILITY_DTYPE` blocks for words whose count after a trunk context exceeds the discount.
        """
        num_passes = min(TRAINING_PASSES, self.branches.buckets)
        result_dfs = []
        for pass_index in range(num_passes):
            with interim_tables(texts.sparkSession) as materialise:
                levels_df = materialise(self._levels(texts, pass_index, num_passes))
                combined_df = union_by_name(
                    [
                        levels_df.drop("wanted"),
                        materialise(self._wanted_chances(levels_df, probabilities_df)),
                    ]
                )
                schema = "bucket bigint, gains binary, roots binary, states array<int>"
                for shard in range(num_passes):
                    blocks_df = combined_df.filter(
                        F.col("bucket") % num_passes == shard
                    )
                    result_dfs.append(
                        write_and_release(
                            map_buckets(blocks_df, self._weigh, schema, order=["level"])
                        )
                    )
        return union_by_name(result_dfs)

    def _levels(self, texts: DataFrame, pass_index: int, num_passes: int) -> DataFrame:
        branches = self.branches

        def partition_windows(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                tokens = Tokens.of(batch["text"])
                states = branches.trunk.states(tokens)
                roots, has_branch = branches.roots(tokens, states)
                positions = np.flatnonzero(
                    has_branch
                    & (
                        roots % branches.buckets * num_passes // branches.buckets
                        == pass_index
                    )
                )
                yield pa.record_batch(branches.pack(tokens, states, roots, positions))

        blocks_df = texts.mapInArrow(
            partition_windows,
            "bucket bigint, codes binary, hashes binary, depths binary",
        )
        schema = (
            "bucket bigint, level bigint, contexts binary, pairs binary, wanted binary"
        )
        return map_buckets(blocks_df, self._count, schema)

    def _count(self, chunks: Batches) -> Batches:
        """Yield a bucket's candidate contexts and context-word pairs with a positive gain, one branch level at a time.

        The first level also lists the lookup keys of the trunk probabilities that its pairs back off to.
        """
        blocks = pa.concat_batches(list(chunks))
        windows = self.branches.unpack(blocks)
        states = windows.states()
        next_words = windows.words[:, -1].copy()
        rows = np.arange(len(states))
        contexts = states
        suffixes = states
        parent_pairs = np.zeros_like(states)
        for level in range(self.branches.max_depth):
            contexts, can_extend = windows.lengthen(level, rows, contexts)
            distinct_contexts, context_ids, context_rows = factorize_hashes(contexts)
            keys, pair_ids, pair_rows = factorize_hashes(
                extend_hash(contexts, next_words[rows])
            )
            pair_contexts = context_ids[pair_rows]
            counts = np.bincount(pair_ids)
            token_counts = np.bincount(context_ids)
            distinct_counts = np.bincount(pair_contexts)
            singleton_counts = np.bincount(pair_contexts, counts == 1)

            # A context or its extensions can only save bits if some word's leave-one-out count exceeds the discount.
            is_candidate = (
                np.bincount(pair_contexts, counts - 1 > self.discount) > 0
            ) | (self.min_divergence <= 0)
            is_candidate &= token_counts >= self.min_count
            if not is_candidate.any():
                return
            has_gain = is_candidate[pair_contexts] & (counts > self.discount)
            context_ranks = is_candidate.cumsum() - 1
            pair_ranks = has_gain.cumsum() - 1
            candidates = np.flatnonzero(is_candidate)
            gain_indices = np.flatnonzero(has_gain)
            pair_rows = pair_rows[gain_indices]
            suffixes = suffixes[context_rows[candidates]]
            parent_pairs = parent_pairs[pair_rows]
            lookup_keys = keys[:0]
            if not level:
                suffixes = np.searchsorted(self.branches.trunk.hashes, suffixes)
                lookup_keys, parent_pairs, _ = factorize_hashes(
                    extend_hash(states[pair_rows], next_words[pair_rows])
                )
            context_records = to_records(
                _CONTEXT_DTYPE,
                distinct_contexts[candidates],
                suffixes,
                token_counts[candidates],
                distinct_counts[candidates],
                singleton_counts[candidates],
            )
            pair_records = to_records(
                _PAIR_DTYPE,
                keys[gain_indices],
                context_ranks[pair_contexts[gain_indices]],
                parent_pairs,
                counts[gain_indices],
            )
            columns = [
                blocks["bucket"][:1],
                [level],
                *map(as_blocks, (context_records, pair_records, lookup_keys)),
            ]
            yield pa.record_batch(
                columns, ["bucket", "level", "contexts", "pairs", "wanted"]
            )

            active = np.flatnonzero(is_candidate[context_ids] & can_extend)
            rows, contexts = rows[active], contexts[active]
            suffixes = context_ranks[context_ids[active]]
            parent_pairs = pair_ranks[pair_ids[active]]

    def _wanted_chances(
        self, levels_df: DataFrame, probabilities_df: DataFrame
    ) -> DataFrame:
        """Look up the trunk probabilities requested by each `bucket`."""
        num_buckets = self.branches.buckets

        def partition_requests(batches: Batches) -> Batches:
            for batch in batches:
                keys = decode_blocks(batch["wanted"], np.int64)
                source_buckets = (
                    batch["bucket"]
                    .to_numpy()
                    .repeat(block_lengths(batch["wanted"], np.int64))
                )
                yield pa.record_batch(
                    partition_into_blocks(
                        keys % num_buckets, _REQUEST_DTYPE, keys, source_buckets
                    ),
                    ["bucket", "requests"],
                )

        def partition_probabilities(batches: Batches) -> Batches:
            for batch in batches:
                trunk_probs = decode_blocks(batch["chances"], PROBABILITY_DTYPE)
                columns = (trunk_probs[name] for name in PROBABILITY_DTYPE.names)
                yield pa.record_batch(
                    partition_into_blocks(
                        trunk_probs["key"] % num_buckets, PROBABILITY_DTYPE, *columns
                    ),
                    ["bucket", "chances"],
                )

        def look_up_probabilities(chunks: Batches) -> Batches:
            blocks = pa.concat_batches(list(chunks))
            requests = decode_blocks(blocks["requests"], _REQUEST_DTYPE)
            trunk_probs = decode_blocks(blocks["chances"], PROBABILITY_DTYPE)
            order = argsort_hashes(trunk_probs["key"])
            matches = order[find_hashes(trunk_probs["key"][order], requests["key"])]
            columns = (trunk_probs[name][matches] for name in PROBABILITY_DTYPE.names)
            yield pa.record_batch(
                partition_into_blocks(requests["asker"], PROBABILITY_DTYPE, *columns),
                ["bucket", "chances"],
            )

        requests_df = levels_df.select("bucket", "wanted").mapInArrow(
            partition_requests, "bucket bigint, requests binary"
        )
        lookup_df = probabilities_df.mapInArrow(
            partition_probabilities, "bucket bigint, chances binary"
        )
        return map_buckets(
            union_by_name([requests_df, lookup_df]),
            look_up_probabilities,
            "bucket bigint, chances binary",
        )

    def _weigh(self, chunks: Batches) -> Batches:
        """Score a bucket's contexts top-down, retaining those that meet `min_divergence` along with their ancestors."""
        blocks = pa.concat_batches(list(chunks))
        trunk_probs = decode_blocks(blocks["chances"], PROBABILITY_DTYPE)
        order = argsort_hashes(trunk_probs["key"])
        probs = trunk_probs["chance"][order]
        loo_probs = trunk_probs["left_out"][order]
        levels = []
        for row in range(blocks["level"].null_count, blocks.num_rows):
            contexts = decode_blocks(blocks["contexts"].slice(row, 1), _CONTEXT_DTYPE)
            pairs = decode_blocks(blocks["pairs"].slice(row, 1), _PAIR_DTYPE)
            pair_contexts = pairs["context"]
            counts = pairs["n"]
            token_counts = contexts["tokens"][pair_contexts]
            discount_mass = self.discount * contexts["words"][pair_contexts]
            backoff_mass = discount_mass * probs[pairs["above"]]
            loo_backoff_mass = discount_mass * loo_probs[pairs["above"]]
            discounted = counts - self.discount
            loo_discounted = np.maximum(counts - 1 - self.discount, 0)
            saved_bits = np.bincount(
                pair_contexts,
                counts * np.log2(1 + loo_discounted / loo_backoff_mass),
                len(contexts),
            )
            net_bits = (
                self._backoff_bits(
                    contexts["tokens"], contexts["words"], contexts["singles"]
                )
                + saved_bits
            )
            levels.append(
                (
                    contexts,
                    pairs,
                    np.log10(1 + discounted / backoff_mass),
                    net_bits >= self.min_divergence * contexts["tokens"],
                )
            )
            probs = (discounted + backoff_mass) / token_counts
            loo_probs = (loo_discounted + loo_backoff_mass) / (token_counts - 1)

        gain_records, suffixes = [], np.empty(0, np.int32)
        for contexts, pairs, gains, is_retained in reversed(levels):
            is_retained[suffixes] = True
            retained = contexts[is_retained]
            pair_mask = is_retained[pairs["context"]]
            gain_records.append(
                to_records(
                    GAIN_DTYPE,
                    ~retained["hash"],
                    np.log10(self.discount * retained["words"] / retained["tokens"]),
                )
            )
            gain_records.append(
                to_records(GAIN_DTYPE, pairs["key"][pair_mask], gains[pair_mask])
            )
            suffixes = retained["suffix"]
        states = np.unique(suffixes)
        columns = [
            as_blocks(np.concatenate(gain_records)),
            as_blocks(retained["hash"]),
            as_lists(states, [len(states)]),
        ]
        yield pa.record_batch(
            [blocks["bucket"][:1], *columns], ["bucket", "gains", "roots", "states"]
        )

    def _backoff_bits(
        self,
        token_counts: np.ndarray,
        distinct_counts: np.ndarray,
        singleton_counts: np.ndarray,
    ) -> np.ndarray:
        """Sum each context's leave-one-out log2 back-off weights. Omitting a singleton also lowers the distinct word count."""
        weight_per_word = self.discount / (token_counts - 1)
        return singleton_counts * np.log2(
            weight_per_word * np.maximum(distinct_counts - 1, 1)
        ) + (token_counts - singleton_counts) * np.log2(
            weight_per_word * distinct_counts
        )
