"""Tests for the suffix tree against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import branches, queries, suffix_tree
from larder.llm.contexts import Tokens
from tests.compare import tables_folder
from tests.disk import shuffle_bytes
from tests.llm.corpus import (
    collect_all,
    make_documents_df,
    read_fixture_rows,
    with_edge_case_rows,
    words,
)

BOUNDARY_TOKEN = ""
DEPTH, MIN_SHARE, MIN_DIVERGENCE = 3, 0.002, 0.01


def phrases(seed: int) -> str:
    """Generate synthetic text in which each word depends on up to three preceding words."""
    choices = [
        "Red fox runs far",
        "old fox runs home",
        "old hen sits",
        "É é",
        f"rare{seed % 150}",
        "and",
    ]
    return " ".join(random.Random(seed).choices(choices, k=12))


TRAINING_ROWS = [
    *enumerate(map(phrases, range(200))),
    (200, None),
    (200, None),
    (201, "once"),
]
SCORING_ROWS = with_edge_case_rows(
    [phrases(seed) + " once" for seed in range(200, 230)]
)
# A synthetic passage that occurs three times among 100,000 other tokens.
PASSAGE = "the quiet heron wades upstream"
RARE_PASSAGE_ROWS = list(
    enumerate([PASSAGE] * 3 + ["the fox runs and the hen sits " * 15] * 1000)
)


def reference_tokens(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)] + [BOUNDARY_TOKEN]


def iter_token_contexts(text: str | None, depth: int):
    """Yield each token with its preceding contexts, shortest first."""
    history = (BOUNDARY_TOKEN,)
    for token in reference_tokens(text):
        yield token, [history[start:] for start in range(len(history), -1, -1)]
        history = (*history, token)[-depth:]


MIN_COUNT = math.ceil(
    MIN_SHARE * sum(len(reference_tokens(text)) for _, text in TRAINING_ROWS)
)


class ReferenceSuffixTree:
    def __init__(
        self,
        texts: list[str | None],
        discount: float,
        min_count: int = MIN_COUNT,
        depth: int = DEPTH,
    ):
        self.after = defaultdict(Counter)
        self.discount = discount
        self.min_count = min_count
        self.depth = depth
        for token, contexts in (
            pair for text in texts for pair in iter_token_contexts(text, depth)
        ):
            for context in contexts:
                self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        selected_contexts = [
            context for context in self.after if context and self.passes(context)
        ]
        self.states = {
            (),
            *(
                context[start:]
                for context in selected_contexts
                for start in range(len(context))
            ),
        }

    def passes(self, context: tuple) -> bool:
        gain_bits = sum(
            count
            * math.log2(
                self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            )
            for token, count in self.after[context].items()
        )
        return (
            self.totals[context] >= self.min_count
            and gain_bits >= MIN_DIVERGENCE * self.totals[context]
        )

    def chance(self, token: str, context: tuple, held_out_count: int = 0) -> float:
        count = self.after[context][token] - held_out_count
        total = self.totals[context] - held_out_count
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(self.after[()]) + 1))
        backoff_prob = self.chance(token, context[1:], held_out_count)
        distinct = len(self.after[context]) - (held_out_count and not count)
        return (
            (max(count - self.discount, 0) + self.discount * distinct * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        token_states = [
            (token, max(self.states & {*contexts}, key=len))
            for token, contexts in iter_token_contexts(text, self.depth)
        ]
        return (
            len(token_states),
            sum(token in self.after[()] for token, _ in token_states),
            sum(math.log10(self.chance(token, ())) for token, _ in token_states),
            sum(math.log10(self.chance(token, state)) for token, state in token_states),
        )


@pytest.fixture(scope="module")
def found(spark):
    def fit_and_score(
        training_rows: list[tuple], scoring_rows: list[tuple], discount: float = 1.0
    ):
        options = {
            "max_depth": DEPTH,
            "min_count": MIN_COUNT,
            "min_divergence": MIN_DIVERGENCE,
            "discount": discount,
        }
        return suffix_tree.fit_suffix_tree(
            make_documents_df(spark, training_rows), **options
        ).score(make_documents_df(spark, scoring_rows))

    with pytest.MonkeyPatch.context() as monkeypatch:
        # Broadcast only some of the gains so that the rest go through the join.
        monkeypatch.setattr(suffix_tree, "BROADCAST_GAINS", 30)
        # Count some contexts in the trunk and the rest across several buckets, using both word encodings.
        monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", 0.15)
        monkeypatch.setattr(suffix_tree, "SHORT_CODES", 5)
        monkeypatch.setattr(branches, "TOKENS_PER_BUCKET", 2000)
        return collect_all(
            spark,
            whole=lambda: fit_and_score(TRAINING_ROWS, SCORING_ROWS),
            partial=lambda: fit_and_score(TRAINING_ROWS, SCORING_ROWS, discount=0.6),
            shared=lambda: queries.language_model_scores(
                spark, tables_folder("sf0.01")
            ),
            untrained=lambda: fit_and_score([], [(1, "a b")]),
            empty=lambda: fit_and_score([(1, None)], []),
        )


@pytest.mark.parametrize(("job", "discount"), [("whole", 1.0), ("partial", 0.6)])
def test_scores_match_reference_tree(found, job, discount):
    reference = ReferenceSuffixTree([text for _, text in TRAINING_ROWS], discount)
    assert ("red", "fox", "runs") in reference.states and len(reference.states) < len(
        reference.after
    ) / 10
    for state in reference.states:
        assert sum(
            reference.chance(token, state) for token in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)
    assert Counter(row.doc_id for row in found[job]) == Counter(
        doc_id for doc_id, _ in SCORING_ROWS
    )
    for doc_id, *scores in found[job]:
        assert scores == pytest.approx(
            reference.scores(dict(SCORING_ROWS)[doc_id]), rel=1e-9
        )


def test_model_beats_unigram_baseline_on_held_out_fixture_documents(found):
    tokens = {
        row["doc_id"]: reference_tokens(row["text"])
        for row in read_fixture_rows("documents")
    }
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    assert sorted(row.doc_id for row in found["shared"]) == sorted(tokens)
    for row in found["shared"]:
        token_freqs = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_freqs),
            sum(map(bool, token_freqs)),
            total,
        )
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
    assert (
        sum(row.score - row.base_score for row in found["shared"] if row.held_out) > 0
    )


def test_fixture_document_scores_match_reference_tree_without_count_threshold(found):
    texts = {row["doc_id"]: row["text"] for row in read_fixture_rows("documents")}
    reference = ReferenceSuffixTree(
        [texts[row.doc_id] for row in found["shared"] if not row.held_out],
        1.0,
        min_count=1,
        depth=5,
    )
    for row in found["shared"]:
        assert row.score == pytest.approx(
            reference.scores(texts[row.doc_id])[-1], rel=1e-9
        )


def test_learns_rare_passage_in_large_corpus(spark):
    reference = ReferenceSuffixTree(
        [text for _, text in RARE_PASSAGE_ROWS], 1.0, min_count=1, depth=5
    )
    assert ("quiet", "heron", "wades") in reference.states
    [row] = (
        suffix_tree.fit_suffix_tree(make_documents_df(spark, RARE_PASSAGE_ROWS))
        .score(make_documents_df(spark, RARE_PASSAGE_ROWS[:1]))
        .collect()
    )
    assert row[1:] == pytest.approx(reference.scores(PASSAGE), rel=1e-9)


@pytest.mark.parametrize(("share", "cached"), [(1e-9, 0), (0.01, 30), (3, 10**6)])
def test_scores_are_independent_of_trunk_cache_and_filter_sizes(
    spark, monkeypatch, share, cached
):
    monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", share)
    monkeypatch.setattr(suffix_tree, "BROADCAST_GAINS", cached)
    monkeypatch.setattr(suffix_tree, "FILTER_CELLS", 1)
    reference = ReferenceSuffixTree(
        [text for _, text in TRAINING_ROWS], 0.6, min_count=1
    )
    model = suffix_tree.fit_suffix_tree(
        make_documents_df(spark, TRAINING_ROWS), max_depth=DEPTH, discount=0.6
    )
    rows = model.score(make_documents_df(spark, SCORING_ROWS)).collect()
    assert len(rows) == len(SCORING_ROWS)
    for doc_id, *scores in rows:
        assert scores == pytest.approx(
            reference.scores(dict(SCORING_ROWS)[doc_id]), rel=1e-9
        )


def test_shuffle_bytes_per_token_are_bounded_when_tree_exceeds_cache_and_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_GAINS", 5000)
    monkeypatch.setattr(suffix_tree, "FILTER_CELLS", 1)
    monkeypatch.setattr(branches, "TOKENS_PER_BUCKET", 50_000)
    # Synthetic words in random order, with three copies of each text so that long contexts are learned.
    vocabulary = [f"w{i}" for i in range(20_000)]
    texts = [
        " ".join(random.Random(seed // 3).choices(vocabulary, k=499))
        for seed in range(600)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    with shuffle_bytes(spark) as shuffle_usage:
        rows = suffix_tree.fit_suffix_tree(docs_df).score(docs_df).collect()
    assert sorted(row.doc_id for row in rows) == list(range(600))
    assert all(row.n_known == 500 and row.score > row.base_score / 10 for row in rows)
    assert 0 < shuffle_usage.peak < 25 * 600 * 500


def test_token_codes_are_unique_and_consistent_for_any_word_length():
    vocabulary = [
        "a" * length + suffix
        for length in range(40)
        for suffix in ("a", "b", "\0", "é")
    ]
    tokens = Tokens.of(
        pa.array([" ".join(vocabulary), "", " ".join(reversed(vocabulary))])
    )
    forward_codes, _, reversed_codes = (
        part[:-1].tolist()
        for part in np.split(tokens.codes, tokens.counts.cumsum()[:-1])
    )
    assert (
        len(set(forward_codes)) == len(vocabulary)
        and forward_codes == reversed_codes[::-1]
    )


def test_empty_tables(found):
    assert list(map(tuple, found["untrained"])) == [(1, 3, 0, 0.0, 0.0)]
    assert found["empty"] == []
