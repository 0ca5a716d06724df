"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each token is predicted from its longest preceding context in the tree. A context is retained
if it recurs and its next-word distribution diverges from that of its suffix. Distributions
are smoothed by absolute discounting, backing off through the suffixes to an add-alpha unigram:

    P(w | s) = max(c(s, w) - discount, 0) / c(s) + backoff(s) * P(w | suffix(s))

The log probability decomposes into a constant plus additive terms called `gains`: one for the word and,
for each matching context, a back-off weight plus a gain if the word was observed after that context. The
number of gains grows with the corpus, so they are stored in one bucketed table. A word's gain is keyed by
the hash of context and word, and a back-off weight by the bitwise complement of the context hash.

Training partitions the counts of the most frequent contexts (the trunk) by word, and all others by branch.
The trunk cutoff only affects partitioning, not the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    as_lists,
    cache_per_worker,
    find_run_starts,
    preaggregate_counts,
    count_values,
    slice_text_batches,
)
from larder.llm.blocks import (
    Batches,
    as_blocks,
    group_by_bucket,
    partition_into_blocks,
    decode_blocks,
    map_buckets,
    to_records,
)
from larder.llm.branches import (
    PROBABILITY_DTYPE,
    GAIN_DTYPE,
    SHORT_CODES,
    Branches,
    BranchLearner,
    bucket_count,
)
from larder.llm.contexts import ContextTree, Level, Tokens, factorize_hashes
from larder.llm.interim import Store, interim_tables, write_and_release
from larder.llm.tree_scores import GainCache, GainTable, Scorer, bloom_filter_masks
from larder.llm.words import extend_hash, text_or_empty
from larder.runtime import union_by_name

# Maximum gains to broadcast. Larger trees broadcast only the most frequent trunk gains. Does not affect scores.
BROADCAST_GAINS = 1_500_000
# Maximum 64-bit cells in the Bloom filter broadcast for the other gains. A fuller filter shuffles more tokens needlessly.
FILTER_CELLS = 1 << 21
# Contexts preceding this fraction of all tokens are too frequent for one task to count, and form the trunk.
TRUNK_SHARE = 1e-4
# If the tree isn't fully broadcast, score in passes so that only one shard's tokens are on disk at a time.
SCORING_PASSES = 4

_TRANSITION_DTYPE = np.dtype([("word", "i8"), ("state", "i4"), ("n", "i8")])
# `band` is a log-scale frequency bin: 4 * log2(count).
_TRUNK_GAIN_DTYPE = np.dtype(
    [("key", "i8"), ("gain", "f8"), ("node", "i4"), ("band", "u1")]
)

type _NodeSums = Callable[[list[Level]], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Smoothing:
    """Absolute discounting based on the number of `tokens` and distinct `words` following each node of `tree`."""

    tree: ContextTree
    tokens: np.ndarray
    words: np.ndarray
    alpha: float
    discount: float

    def unigram(self, counts: np.ndarray | int, left_out: int = 0) -> np.ndarray:
        """Return add-alpha unigram probabilities for `counts`. All unseen words share one entry with count 0."""
        n_tokens = self.tokens[self.tree.root]
        vocab_size = self.words[self.tree.root]
        return (counts - left_out + self.alpha) / (
            n_tokens - left_out + self.alpha * (vocab_size + 1)
        )

    def probabilities(
        self, levels: list[Level], left_out: int = 0
    ) -> Iterator[tuple[Level, np.ndarray, np.ndarray]]:
        """Yield each non-root level with P(w | s) and P(w | suffix(s)). Pass `left_out=1` for leave-one-out."""
        suffix_probs = self.unigram(levels[0].counts, left_out)
        for level in levels[1:]:
            counts = level.counts - left_out
            n_tokens = self.tokens[level.nodes] - left_out
            backoff = (
                self.discount
                * (self.words[level.nodes] - (counts == 0))
                / np.maximum(n_tokens, 1)
            )
            discounted = np.maximum(counts - self.discount, 0) / np.maximum(n_tokens, 1)
            probs = (
                discounted
                + np.where(n_tokens > 0, backoff, 1) * suffix_probs[level.above]
            )
            yield level, probs, suffix_probs[level.above]
            suffix_probs = probs

    def log_backoffs(self) -> np.ndarray:
        """Return the log10 back-off weight of each node, or 0 for the root."""
        weights = self.discount * np.maximum(self.words, 1) / np.maximum(self.tokens, 1)
        return np.where(self.tree.depths > 0, np.log10(weights), 0)


def _build_trunk(
    texts: DataFrame, max_depth: int, min_support: float, store: Store
) -> tuple[ContextTree, int]:
    """Return a tree of frequent contexts and the total token count, in one pass over the corpus.

    The tree includes every context that precedes at least a `min_support` fraction of the tokens. Each
    batch emits the contexts that reach half that support locally. The omitted counts sum to less than
    the other half, so a frequent context's emitted counts reach at least half the support globally.
    At most 2 / `min_support` contexts per depth can do so.
    """

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = Tokens.of(batch["text"])
            yield pa.record_batch(
                {"depth": [0], "context": [0], "suffix": [0], "n": [len(tokens.codes)]}
            )
            for depth, *columns in tokens.frequent_contexts(
                max_depth, len(tokens.codes) * min_support / 2
            ):
                yield pa.record_batch(
                    [np.full(len(columns[0]), depth), *columns],
                    ["depth", "context", "suffix", "n"],
                )

    candidates = texts.mapInArrow(
        lambda batches: preaggregate_counts(count_candidates(batches)),
        "depth bigint, context bigint, suffix bigint, n bigint",
    )
    candidates = store(
        candidates.groupBy("depth", "context", "suffix").agg(F.sum("n").alias("n"))
    )
    total_tokens = sum(
        row.n for row in candidates.filter(F.col("depth") == 0).collect()
    )
    frequent = candidates.filter(
        (F.col("depth") > 0) & (F.col("n") >= total_tokens * min_support / 2)
    ).toArrow()
    return (
        ContextTree.of(
            *(frequent[name].to_numpy() for name in ("context", "suffix", "depth"))
        ),
        total_tokens,
    )


def _count_transitions(texts: DataFrame, tree: ContextTree, buckets: int) -> DataFrame:
    """Return one row per word bucket with its (word, state) counts in `seen` and its top words in `commonest`."""
    short_codes_per_bucket = -(-SHORT_CODES // buckets)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = Tokens.of(batch["text"])
            pairs, counts = count_values(
                tokens.codes.astype(np.int64) * len(tree) + tree.states(tokens)
            )
            codes, states = np.divmod(pairs, len(tree))
            bucket_ids = (tokens.symbols % buckets)[codes]
            yield pa.record_batch(
                partition_into_blocks(
                    bucket_ids, _TRANSITION_DTYPE, tokens.symbols[codes], states, counts
                ),
                ["bucket", "seen"],
            )

    def merge_counts(batches: Batches) -> Batches:
        transitions = np.empty(0, _TRANSITION_DTYPE)
        for batch in batches:
            transitions = np.concatenate(
                [transitions, decode_blocks(batch["seen"], _TRANSITION_DTYPE)]
            )
            words, codes, _ = factorize_hashes(transitions["word"])
            pairs = codes * len(tree) + transitions["state"]
            order = np.argsort(pairs)
            starts = find_run_starts(pairs[order])
            codes, states = np.divmod(pairs[order[starts]], len(tree))
            transitions = to_records(
                _TRANSITION_DTYPE,
                words[codes],
                states,
                np.add.reduceat(transitions["n"][order], starts),
            )
        top_words = words[
            np.argsort(-np.bincount(codes, transitions["n"]))[:short_codes_per_bucket]
        ]
        yield pa.record_batch(
            {
                "seen": as_blocks(transitions),
                "commonest": as_lists(top_words, [len(top_words)]),
            }
        )

    partial_counts = texts.mapInArrow(count_per_batch, "bucket bigint, seen binary")
    return map_buckets(
        partial_counts, merge_counts, "seen binary, commonest array<bigint>"
    )


def _levels(
    tree: ContextTree, transitions: Batches
) -> Iterator[tuple[np.ndarray, list[Level]]]:
    """Yield each bucket's words and their counts at every tree level."""
    for block in (block for batch in transitions for block in batch["seen"]):
        records = np.frombuffer(block.as_buffer(), _TRANSITION_DTYPE)
        words, codes, _ = factorize_hashes(records["word"])
        yield words, tree.levels(
            codes, records["state"].astype(np.int64), records["n"].copy()
        )


def _sum_by_node(
    transitions: DataFrame, tree: ContextTree, terms: _NodeSums
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-node sum and count of the values yielded by `terms`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(tree))
        counts = np.zeros(len(tree), np.int64)
        for nodes, values in (
            term for _, levels in _levels(tree, batches) for term in terms(levels)
        ):
            sums += np.bincount(nodes, values, len(tree))
            counts += np.bincount(nodes, minlength=len(tree))
        yield pa.record_batch(
            {"node": np.arange(len(tree)), "sum": sums, "count": counts}
        ).filter(counts > 0)

    partial_sums = transitions.select("seen").mapInArrow(
        aggregate_partition, "node bigint, sum double, count bigint"
    )
    nodes, sums, counts = (
        column.to_numpy()
        for column in partial_sums.groupBy("node").sum("sum", "count").toArrow()
    )
    return np.bincount(nodes, sums, len(tree)), np.bincount(nodes, counts, len(tree))


def _divergence_terms(
    smoothing: Smoothing, levels: list[Level]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield nodes and their divergence terms. Without leave-one-out, every rare context would appear to diverge."""
    for level, probs, suffix_probs in smoothing.probabilities(levels, left_out=1):
        yield level.nodes, level.counts * np.log2(probs / suffix_probs)


def _compute_trunk_gains(smoothing: Smoothing, transitions: DataFrame) -> DataFrame:
    """Compute blocks of `gains` for every trunk node, and of the probabilities (`chances`) that branches back off to."""
    tree = smoothing.tree
    log_backoffs = smoothing.log_backoffs()

    def compute_gains(batches: Batches) -> Batches:
        for words, levels in _levels(tree, batches):
            counts, gain_records, prob_records = levels[0].counts, [], []
            level_stats = [
                (
                    levels[0],
                    np.log10(1 + counts / smoothing.alpha),
                    smoothing.unigram(counts),
                    smoothing.unigram(counts, 1),
                )
            ]
            estimates = zip(
                smoothing.probabilities(levels),
                smoothing.probabilities(levels, left_out=1),
            )
            for (level, probs, suffix_probs), (_, loo_probs, _) in estimates:
                level_stats.append(
                    (
                        level,
                        np.log10(probs / suffix_probs) - log_backoffs[level.nodes],
                        probs,
                        loo_probs,
                    )
                )
            for level, gains, level_probs, loo_probs in level_stats:
                keys = extend_hash(tree.hashes[level.nodes], words[level.words])
                exceeds_discount = level.counts > smoothing.discount
                bands = np.log2(level.counts) * 4
                is_unigram = level.nodes == tree.root
                gain_records.append(
                    to_records(_TRUNK_GAIN_DTYPE, keys, gains, level.nodes, bands)[
                        exceeds_discount | is_unigram
                    ]
                )
                prob_records.append(
                    to_records(PROBABILITY_DTYPE, keys, level_probs, loo_probs)[
                        exceeds_discount
                    ]
                )
            yield pa.record_batch(
                [
                    as_blocks(np.concatenate(rows))
                    for rows in (gain_records, prob_records)
                ],
                ["gains", "chances"],
            )

    return transitions.select("seen").mapInArrow(
        compute_gains, "gains binary, chances binary"
    )


def _bucket_retained_gains(
    trunk_gains: DataFrame, retained: np.ndarray, buckets: int
) -> DataFrame:
    """Bucket the `gains` of the `retained` nodes by key, along with their frequency `bands`."""

    def filter_and_bucket(batches: Batches) -> Batches:
        for batch in batches:
            records = decode_blocks(batch["gains"], _TRUNK_GAIN_DTYPE)
            retained_indices = np.flatnonzero(retained[records["node"]])
            order, bucket_ids, offsets = group_by_bucket(
                records["key"][retained_indices] % buckets
            )
            keys, gains, bands = (
                records[name][retained_indices[order]]
                for name in ("key", "gain", "band")
            )
            blocks = [
                as_blocks(to_records(GAIN_DTYPE, keys, gains), offsets),
                as_blocks(bands, offsets),
            ]
            yield pa.record_batch([bucket_ids, *blocks], ["bucket", "gains", "bands"])

    return trunk_gains.select("gains").mapInArrow(
        filter_and_bucket, "bucket bigint, gains binary, bands binary"
    )


def _select_broadcast_gains(gains: DataFrame) -> tuple[np.ndarray, int]:
    """Return up to `BROADCAST_GAINS` of the most frequent trunk gains, and the lowest band selected."""

    def count_by_band(batches: Batches) -> Batches:
        for batch in batches:
            band_sizes = np.bincount(decode_blocks(batch["bands"], np.uint8))
            yield pa.record_batch({"band": np.arange(len(band_sizes)), "n": band_sizes})

    trunk_gains, budget, min_band = (
        gains.filter(F.col("bands").isNotNull()),
        BROADCAST_GAINS,
        1 << 8,
    )
    band_sizes = (
        trunk_gains.select("bands")
        .mapInArrow(count_by_band, "band bigint, n bigint")
        .groupBy("band")
        .sum("n")
    )
    for band, size in sorted(band_sizes.collect(), reverse=True):
        if (budget := budget - size) >= 0:
            min_band = band

    def filter_frequent(batches: Batches) -> Batches:
        for batch in batches:
            is_frequent = decode_blocks(batch["bands"], np.uint8) >= min_band
            yield pa.record_batch(
                {
                    "gains": as_blocks(
                        decode_blocks(batch["gains"], GAIN_DTYPE)[is_frequent]
                    )
                }
            )

    frequent_gains = trunk_gains.select("gains", "bands").mapInArrow(
        filter_frequent, "gains binary"
    )
    return decode_blocks(frequent_gains.toArrow()["gains"], GAIN_DTYPE), min_band


def _build_bloom_filter(gains: DataFrame, min_band: int, size: int) -> np.ndarray:
    """Build a Bloom filter of the branch roots and the trunk keys below `min_band`, the lowest cached band."""

    def partition_keys(batches: Batches) -> Batches:
        for batch in batches:
            is_rare = decode_blocks(batch["bands"], np.uint8) < min_band
            keys = np.append(
                decode_blocks(batch["gains"], GAIN_DTYPE)["key"][is_rare],
                decode_blocks(batch["roots"], np.int64),
            )
            order, ranges, offsets = group_by_bucket(keys % size >> 10)
            yield pa.record_batch(
                {"range": ranges, "keys": as_blocks(keys[order], offsets)}
            )

    def set_bits(batches: Batches) -> Batches:
        cells = np.zeros(size, np.int64)
        for batch in batches:
            keys = decode_blocks(batch["keys"], np.int64)
            np.bitwise_or.at(cells, keys % size, bloom_filter_masks(keys))
        nonzero_indices = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero_indices, "bits": cells[nonzero_indices]})

    sources = gains.select(
        F.when(F.col("bands").isNotNull(), F.col("gains")).alias("gains"),
        "bands",
        "roots",
    )
    ranges = sources.mapInArrow(
        partition_keys, "range bigint, keys binary"
    ).repartition("range")
    nonzero_cells = ranges.mapInArrow(set_bits, "cell bigint, bits bigint").toArrow()
    cells = np.zeros(size, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree: the `gains` table, in blocks by `bucket`, and the `scorer` that looks up token gains."""

    gains: DataFrame
    scorer: Scorer
    train_tokens: int

    @property
    def floor(self) -> float:
        """The log10 unigram probability of an out-of-vocabulary word."""
        return self.scorer.floor

    @property
    def max_depth(self) -> int:
        """The maximum context length in tokens."""
        return self.scorer.branches.max_depth

    def _cache(self, size: int) -> GainCache:
        if size <= BROADCAST_GAINS:
            return GainCache(
                GainTable.of(
                    decode_blocks(
                        self.gains.select("gains").toArrow()["gains"], GAIN_DTYPE
                    )
                ),
                None,
            )
        frequent_gains, min_band = _select_broadcast_gains(self.gains)
        return GainCache(
            GainTable.of(frequent_gains),
            _build_bloom_filter(self.gains, min_band, min(size, FILTER_CELLS)),
        )

    def score(
        self, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of the whole text for each row.

        `score` uses the full tree and `base_score` only its root (the unigram model). `n_known` counts the
        tokens seen in training. A null or empty text is scored as just the end token. Duplicate rows and
        null ids are preserved, empty input returns no rows, and other columns are ignored. If the tree is
        too large to broadcast, scoring is eager and reads `docs` several times, so it should be persisted.
        """
        columns = [
            F.col(doc_id).cast("bigint").alias("doc_id"),
            text_or_empty(text).alias("text"),
        ]
        n_gains = (
            self.gains.agg(F.zeroifnull(F.sum(F.octet_length("gains")))).first()[0]
            // GAIN_DTYPE.itemsize
        )
        gain_cache = self._cache(n_gains)
        get_cache = cache_per_worker(self.gains.sparkSession, lambda: gain_cache)
        if gain_cache.cells is None:
            return self.scorer.from_cache(docs.select(columns), get_cache)
        n_passes = min(SCORING_PASSES, self.scorer.branches.buckets)
        shard_id = F.pmod(F.xxhash64(doc_id, text), F.lit(n_passes))
        doc_shards = (
            docs.filter(shard_id == i).select(columns) for i in range(n_passes)
        )
        # A corpus with many duplicated passages has more gains than tokens, too many to shuffle at once.
        n_gain_shards = min(
            -(-n_gains // self.train_tokens), self.scorer.branches.buckets
        )
        return union_by_name(
            self.scorer.from_buckets(texts, get_cache, self.gains, n_gain_shards)
            for texts in doc_shards
        )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 5,
    min_count: int = 2,
    min_divergence: float = 0.01,
    alpha: float = 0.1,
    discount: float = 1.0,
    text: str = "text",
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts in `docs`, which is read several times and should be persisted.

    A context of up to `max_depth` tokens is retained if it occurs at least `min_count` times and its
    leave-one-out divergence from its suffix is at least `min_divergence` bits, or if it is a suffix of a
    retained context. Leave-one-out requires two occurrences, so by default pruning depends only on
    divergence. The vocabulary is not pruned: every word gets its own probability, however rare it is.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, every token is
    out of vocabulary and has probability 1.
    """
    if not (0 < discount <= 1 and alpha > 0 and min_count >= 2 and max_depth >= 0):
        raise ValueError(
            "Discount must lie in (0, 1], alpha be positive, the count 2 or more and the depth 0 or more."
        )
    texts = docs.select(text_or_empty(text).alias("text"))
    with interim_tables(docs.sparkSession) as store:
        with interim_tables(docs.sparkSession) as store_counts:
            trunk, total_tokens = _build_trunk(
                texts, max_depth, TRUNK_SHARE, store_counts
            )
            buckets = bucket_count(total_tokens)
            transitions = store_counts(_count_transitions(texts, trunk, buckets))
            n_tokens, n_distinct_words = _sum_by_node(
                transitions,
                trunk,
                lambda levels: ((level.nodes, level.counts) for level in levels),
            )
            smoothing = Smoothing(trunk, n_tokens, n_distinct_words, alpha, discount)
            bits_saved, _ = _sum_by_node(
                transitions, trunk, partial(_divergence_terms, smoothing)
            )
            trunk_gains = store(_compute_trunk_gains(smoothing, transitions))
            top_words = (
                transitions.select(F.explode("commonest").alias("word"))
                .limit(SHORT_CODES)
                .toArrow()["word"]
            )

        branches = Branches(trunk, np.sort(top_words.to_numpy()), max_depth, buckets)
        learner = BranchLearner(branches, min_count, min_divergence, discount)
        branch_gains = learner.learn(texts, trunk_gains.select("chances"))

        retained = (n_tokens >= min_count) & (bits_saved >= min_divergence * n_tokens)
        retained[
            branch_gains.select(F.explode("states")).distinct().toArrow()[0].to_numpy()
        ] = True
        retained = trunk.with_ancestors(retained)
        gains = union_by_name(
            [
                write_and_release(
                    _bucket_retained_gains(trunk_gains, retained, buckets)
                ),
                branch_gains.drop("states"),
            ]
        )
    scorer = Scorer(
        branches,
        retained,
        smoothing.log_backoffs(),
        float(np.log10(smoothing.unigram(0))),
    )
    return SuffixTreeModel(gains, scorer, total_tokens)
