"""Score texts by summing the gains of a suffix tree.

Each slice of texts is first scored against the broadcast cache. Each token with a branch is then shuffled once
to that branch's bucket, and uncached trunk gains are requested by key. This bounds the shuffle bytes per
token regardless of tree size. The responses are then aggregated by slice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import lengths_to_offsets, slice_text_batches
from larder.llm.blocks import (
    Batches,
    as_blocks,
    block_lengths,
    partition_into_blocks,
    decode_blocks,
    map_buckets,
    to_records,
)
from larder.llm.branches import GAIN_DTYPE, Branches, Windows
from larder.llm.contexts import ROOT, Tokens, find_hashes, argsort_hashes
from larder.llm.interim import interim_tables, write_and_release
from larder.llm.words import extend_hash
from larder.runtime import union_by_name

_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
# `owner` is twice the text's index within its slice, plus one for a unigram gain.
_TEXTS_PER_SLICE = 1 << 15
_REQUEST_DTYPE = np.dtype([("key", "i8"), ("owner", "u2")])
_RESPONSE_DTYPE = np.dtype([("gain", "f8"), ("owner", "u2")])
_TEXT_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("has_id", "?"),
        ("tokens", "i8"),
        ("known", "i8"),
        ("base", "f8"),
        ("score", "f8"),
    ]
)

_REQUEST_COLUMNS = (
    "bucket",
    "slice",
    "codes",
    "hashes",
    "depths",
    "owners",
    "requests",
    "texts",
)
_RESPONSE_COLUMNS = ("slice", "answers", "texts")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _build_schema(names: tuple[str, ...]) -> str:
    return ", ".join(
        f"{name} {'bigint' if name in ('bucket', 'slice') else 'binary'}"
        for name in names
    )


def _rows(names: tuple[str, ...], **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["slice"]), pa.binary())
    return pa.record_batch({name: columns.get(name, nulls) for name in names})


def bloom_filter_masks(keys: np.ndarray) -> np.ndarray:
    """Return the bitmask that each key sets in its Bloom filter cell."""
    masks = np.zeros(len(keys), np.int64)
    for shift in _BLOOM_HASH_SHIFTS:
        masks |= 1 << ((keys >> shift) & 63)
    return masks


@dataclass(frozen=True)
class GainTable:
    """Lookup table of gains sorted by key, with a trailing 0 as the default for missing keys."""

    keys: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, gains: np.ndarray) -> GainTable:
        """Build a table from `GAIN_DTYPE` records."""
        order = argsort_hashes(gains["key"])
        return cls(gains["key"][order], np.append(gains["gain"][order], 0))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gain for each key and a mask of the keys that were found."""
        indices = find_hashes(self.keys, keys)
        return self.gains[indices], indices >= 0

    def along_branches(self, windows: Windows) -> np.ndarray:
        """Sum the backoffs and gains of each token's contexts beyond the trunk."""
        sums = np.zeros(len(windows.depths))
        rows = np.arange(len(windows.depths))
        contexts = windows.states()
        for level in range(windows.words.shape[1] - 1):
            contexts, can_extend = windows.lengthen(level, rows, contexts)
            backoffs, is_retained = self.look_up(~contexts)
            # A context without a backoff is not in the tree, and neither is any longer one.
            hits = np.flatnonzero(is_retained)
            rows, contexts = rows[hits], contexts[hits]
            sums[rows] += (
                backoffs[hits]
                + self.look_up(extend_hash(contexts, windows.words[:, -1][rows]))[0]
            )
            rows = rows[can_extend[hits]]
            contexts = contexts[can_extend[hits]]
        return sums


@dataclass(frozen=True)
class GainCache:
    """A `table` of frequent gains, plus a Bloom filter over the remaining trunk keys and the branch roots.

    The filter's `cells` are None if the table holds the whole tree.
    """

    table: GainTable
    cells: np.ndarray | None

    def may_lack(self, keys: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate keys that may be in the uncached part of the tree."""
        needs_lookup = np.zeros(len(keys), bool)
        if self.cells is not None:
            indices = np.flatnonzero(is_candidate)
            masks = bloom_filter_masks(keys := keys[indices])
            needs_lookup[indices] = self.cells[keys % len(self.cells)] & masks == masks
        return needs_lookup


@dataclass(frozen=True)
class Scorer:
    """Scores texts using the `retained` trunk nodes, their `log_backoffs`, and a `floor` score for unseen words."""

    branches: Branches
    retained: np.ndarray
    log_backoffs: np.ndarray
    floor: float

    def from_cache(
        self, texts: DataFrame, get_cache: Callable[[], GainCache]
    ) -> DataFrame:
        """Score `(doc_id, text)` rows against a fully cached tree."""

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                tokens = Tokens.of(batch["text"])
                states = self.branches.trunk.states(tokens)
                text_indices = np.arange(batch.num_rows).repeat(tokens.counts)
                totals, *_ = self._settle(
                    get_cache(), batch["doc_id"], tokens, states, text_indices
                )
                positions = np.flatnonzero(self.branches.roots(tokens, states)[1])
                gains = get_cache().table.along_branches(
                    self.branches.windows(tokens, states, positions)
                )
                totals["score"] += np.bincount(
                    text_indices[positions], gains, len(totals)
                )
                yield self._scores(totals)

        return texts.mapInArrow(score_batches, _SCORES_SCHEMA)

    def from_buckets(
        self,
        texts: DataFrame,
        get_cache: Callable[[], GainCache],
        gains: DataFrame,
        num_passes: int,
    ) -> DataFrame:
        """Score `(doc_id, text)` rows against a tree of any size.

        `gains` holds blocks keyed by `bucket` and is shuffled in `num_passes` passes.
        """
        # Sort so that slice boundaries and ids are deterministic across task retries.
        requests = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            partial(self._send, get_cache), _build_schema(_REQUEST_COLUMNS)
        )
        # Salt the requests and replicate the gains, so that a tree with few buckets still uses every core.
        num_salts = -(
            -2
            * texts.sparkSession.sparkContext.defaultParallelism
            // self.branches.buckets
        )
        requests = requests.withColumn(
            "lane", F.pmod(F.hash("slice"), F.lit(num_salts))
        )
        replicated_gains = gains.select(
            "bucket",
            "gains",
            F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("lane"),
        )

        def look_up_gains(requests_df: DataFrame, pass_index: int) -> DataFrame:
            combined = union_by_name([requests_df, replicated_gains]).filter(
                F.col("bucket") % num_passes == pass_index
            )
            return map_buckets(
                combined,
                self._answer,
                _build_schema(_RESPONSE_COLUMNS),
                ["bucket", "lane"],
                ["slice"],
            )

        with interim_tables(texts.sparkSession) as store:
            if num_passes == 1:
                responses = look_up_gains(requests, 0)
            else:
                requests = store(requests)
                responses = union_by_name(
                    store(look_up_gains(requests, pass_index))
                    for pass_index in range(num_passes)
                )
            return write_and_release(
                map_buckets(responses, self._add_up, _SCORES_SCHEMA, ["slice"])
            )

    def _settle(
        self,
        cache: GainCache,
        doc_ids: pa.Array,
        tokens: Tokens,
        states: np.ndarray,
        text_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text totals over the cached part of the trunk, the keys still to look up, and their owners."""
        trunk = self.branches.trunk
        num_texts = len(doc_ids)
        codes = tokens.codes
        keys = extend_hash(np.array([ROOT]), tokens.symbols)
        gains, is_cached = cache.table.look_up(keys)
        misses = np.flatnonzero(cache.may_lack(keys, ~is_cached)[codes])
        pending_keys = [keys[codes[misses]]]
        pending_owners = [2 * text_indices[misses] + 1]
        n_known = np.bincount(text_indices[is_cached[codes]], minlength=num_texts)
        base_score = np.bincount(text_indices, gains[codes], num_texts)

        score = base_score.copy()
        nodes = trunk.nearest_of(self.retained)[states]
        positions = np.arange(len(codes))
        while len(non_root := np.flatnonzero(nodes != trunk.root)):
            positions = positions[non_root]
            nodes = nodes[non_root]
            keys = extend_hash(trunk.hashes[nodes], tokens.symbols[codes[positions]])
            gains, is_cached = cache.table.look_up(keys)
            score += np.bincount(
                text_indices[positions], gains + self.log_backoffs[nodes], num_texts
            )
            misses = np.flatnonzero(cache.may_lack(keys, ~is_cached))
            pending_keys.append(keys[misses])
            pending_owners.append(2 * text_indices[positions[misses]])
            nodes = trunk.parents[nodes]

        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        totals = to_records(
            _TEXT_DTYPE,
            doc_ids.fill_null(0).to_numpy(),
            has_id,
            tokens.counts,
            n_known,
            base_score,
            score,
        )
        return totals, np.concatenate(pending_keys), np.concatenate(pending_owners)

    def _send(self, get_cache: Callable[[], GainCache], batches: Batches) -> Batches:
        branches = self.branches
        partition_id = TaskContext.get().partitionId()
        bounded_batches = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_TEXTS_PER_SLICE)
        )
        for slice_index, batch in enumerate(slice_text_batches(bounded_batches)):
            tokens = Tokens.of(batch["text"])
            states = branches.trunk.states(tokens)
            text_indices = np.arange(batch.num_rows).repeat(tokens.counts)
            totals, keys, key_owners = self._settle(
                get_cache(), batch["doc_id"], tokens, states, text_indices
            )
            roots, has_branch = branches.roots(tokens, states)
            positions = np.flatnonzero(get_cache().may_lack(roots, has_branch))
            for columns in (
                branches.pack(
                    tokens,
                    states,
                    roots,
                    positions,
                    owners=(2 * text_indices).astype(np.uint16),
                ),
                dict(
                    zip(
                        ["bucket", "requests"],
                        partition_into_blocks(
                            keys % branches.buckets, _REQUEST_DTYPE, keys, key_owners
                        ),
                    )
                ),
                # Pass the partial totals through an arbitrary bucket to the final aggregation.
                {
                    "bucket": [(partition_id + slice_index) % branches.buckets],
                    "texts": as_blocks(totals),
                },
            ):
                yield _rows(
                    _REQUEST_COLUMNS,
                    slice=np.full(
                        len(columns["bucket"]), partition_id << 32 | slice_index
                    ),
                    **columns,
                )

    def _answer(self, batches: Batches) -> Batches:
        """Look up the gains requested from one bucket.

        Gain rows have a null slice and sort first. Only they are held in memory; requests are streamed.
        """
        gain_blocks, table = [], None
        for batch in batches:
            gain_blocks.append(decode_blocks(batch["gains"], GAIN_DTYPE))
            request_rows = batch.slice(batch["slice"].null_count)
            if not request_rows.num_rows:
                continue
            table = table or GainTable.of(np.concatenate(gain_blocks))
            requests = decode_blocks(request_rows["requests"], _REQUEST_DTYPE)
            token_owners = decode_blocks(request_rows["owners"], np.uint16)
            for gains, owners, lengths in (
                (
                    table.look_up(requests["key"])[0],
                    requests["owner"],
                    block_lengths(request_rows["requests"], _REQUEST_DTYPE),
                ),
                (
                    table.along_branches(self.branches.unpack(request_rows)),
                    token_owners,
                    block_lengths(request_rows["owners"], np.uint16),
                ),
            ):
                hits = np.flatnonzero(gains != 0)
                offsets = np.searchsorted(hits, lengths_to_offsets(lengths))
                responses = as_blocks(
                    to_records(_RESPONSE_DTYPE, gains[hits], owners[hits]), offsets
                )
                yield _rows(
                    _RESPONSE_COLUMNS, slice=request_rows["slice"], answers=responses
                ).filter(np.diff(offsets) > 0)
            passthrough = request_rows.select(["slice", "texts"]).filter(
                request_rows["texts"].is_valid()
            )
            yield _rows(
                _RESPONSE_COLUMNS,
                slice=passthrough["slice"],
                texts=passthrough["texts"],
            )

    def _add_up(self, batches: Batches) -> Batches:
        blocks = pa.concat_batches(list(batches))
        totals = decode_blocks(blocks["texts"], _TEXT_DTYPE).copy()
        responses = decode_blocks(blocks["answers"], _RESPONSE_DTYPE)
        gain_sums = np.bincount(
            responses["owner"], responses["gain"], 2 * len(totals)
        ).reshape(-1, 2)
        totals["known"] += np.bincount(responses["owner"], minlength=2 * len(totals))[
            1::2
        ]
        totals["base"] += gain_sums[:, 1]
        totals["score"] += gain_sums.sum(axis=1)
        yield self._scores(totals)

    def _scores(self, totals: np.ndarray) -> pa.RecordBatch:
        doc_ids, has_id, n_tokens, n_known, base_score, score = (
            totals[name].copy() for name in _TEXT_DTYPE.names
        )
        columns = [
            pa.array(doc_ids, mask=~has_id),
            n_tokens,
            n_known,
            base_score + n_tokens * self.floor,
            score + n_tokens * self.floor,
        ]
        return pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )
