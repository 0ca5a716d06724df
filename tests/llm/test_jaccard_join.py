"""Test the Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from larder.llm import jaccard_join, queries
from larder.llm.crowds import sample_bucket_members
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.minhash import Banding
from tests.compare import tables_folder
from tests.llm.corpus import (
    LONG_TEXT,
    collect_all,
    make_documents_df,
    prose,
    same_rows,
    read_fixture_rows,
    with_edge_case_rows,
    words,
)


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    tokens = words(text)
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


OVERLAPPING_TEXTS = [
    " ".join(words(prose(2, 400))[start : start + 100]) for start in range(0, 120, 8)
]
THRESHOLD_TEXTS = [
    " ".join(words(prose(3))[: num_shingles + 4]) for num_shingles in (100, 80, 63)
]
TIGHT_CLUSTER = [mutate_text(prose(4, 200), 1, seed) for seed in range(60)]
LOOSE_CLUSTER = [mutate_text(prose(5, 200), seed % 7, seed) for seed in range(70)]
OTHER_TEXTS = [
    prose(6),
    prose(6).upper().replace(" ", "\t "),
    "ONE",
    "",
    mutate_text(LONG_TEXT, 50, 0),
]
OTHER_TEXTS += map(prose, range(7, 20))
ROWS = with_edge_case_rows(
    [
        *OTHER_TEXTS,
        *OVERLAPPING_TEXTS,
        *THRESHOLD_TEXTS,
        *TIGHT_CLUSTER,
        *LOOSE_CLUSTER,
        *[TIGHT_CLUSTER[0]] * 60,
    ]
)


def reference_pairs(texts: dict[int, str | None]) -> dict[tuple[int, int], float]:
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        if tokens := words(text and text.lower()):
            shingle_sets[doc_id] = {
                hash(tuple(tokens[start : start + 5]))
                for start in range(max(len(tokens) - 4, 1))
            }
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            pairs[left_id, right_id] = intersection_size / (
                len(left_set) + len(right_set) - intersection_size
            )
    return {pair: jaccard for pair, jaccard in pairs.items() if jaccard >= 0.8}


def reference_classes(texts: dict[int, str | None]) -> list[tuple]:
    adjacency = {doc_id: [] for doc_id in texts}
    for left_id, right_id in reference_pairs(texts):
        adjacency[left_id].append(right_id)
        adjacency[right_id].append(left_id)
    classes = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root_id
                stack += adjacency[doc_id]
    return [(doc_id, classes[doc_id], len(adjacency[doc_id])) for doc_id in texts]


TEXTS = {doc_id: text for doc_id, text in ROWS if doc_id is not None}


@pytest.fixture(scope="module")
def found(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(jaccard_join, "NODES_PER_BLOCK", 8)
        join = JaccardJoin(make_documents_df(spark, ROWS))
        return collect_all(
            spark,
            large=True,
            classes=join.classes,
            deduplicated=join.deduplicated,
            pairs=join.pairs,
            representatives=join.representatives,
            shared=lambda: queries.near_duplicate_classes(
                spark, tables_folder("sf0.01")
            ),
            empty=lambda: JaccardJoin(make_documents_df(spark, [])).classes(),
        )


def test_classes_and_edge_counts_match_brute_force(found):
    assert same_rows(found["classes"], reference_classes(TEXTS))
    assert same_rows(
        found["shared"],
        reference_classes(
            {row["doc_id"]: row["text"] for row in read_fixture_rows("documents")}
        ),
    )
    assert found["empty"] == []


def test_representative_pairs_preserve_all_edges(found):
    representative_by_id = dict(found["representatives"])
    assert representative_by_id.keys() == TEXTS.keys()
    expected = {
        (*sorted(map(representative_by_id.get, pair)), jaccard)
        for pair, jaccard in reference_pairs(TEXTS).items()
    }
    assert all(
        (left_id == right_id) == (jaccard == 1)
        for left_id, right_id, jaccard in expected
    )
    assert same_rows(found["pairs"], (pair for pair in expected if pair[2] < 1))
    assert min(row.jaccard for row in found["pairs"]) == 0.8


def test_deduplication_keeps_one_complete_row_per_class(found):
    retained_ids = {None, *(class_id for _, class_id, _ in reference_classes(TEXTS))}
    assert same_rows(
        (row[:2] for row in found["deduplicated"]),
        {row for row in ROWS if row[0] in retained_ids},
    )
    assert {value for row in found["deduplicated"] for value in row[2:]} == {"theirs"}


def test_tight_cluster_is_linked_without_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "NODES_PER_BLOCK", 8)
    monkeypatch.setattr(
        jaccard_join, "_verify", lambda *args: (1 / 0 for _ in args[-1])
    )
    classes = (
        JaccardJoin(make_documents_df(spark, list(enumerate(TIGHT_CLUSTER))))
        .classes()
        .collect()
    )
    assert same_rows(classes, ((doc_id, 0, 59) for doc_id in range(60)))


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9)
    rng = np.random.default_rng(0)
    shingles = rng.integers(1 << 62, size=(2000, 100))
    shares_bucket = (
        banding.buckets(list(shingles[:, :90]))
        == banding.buckets(list(shingles[:, 10:]))
    ).any(axis=1)
    assert banding.recall(0.8) >= 0.9 and shares_bucket.mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.001, 0.9999)


def test_sample_size_for_bucket_centre_is_bounded(spark):
    def count_sampled(bucket_size: int) -> int:
        members_df = spark.range(bucket_size, numPartitions=20).selectExpr(
            "id AS node", "0L AS home", f"{bucket_size} AS crowd_size"
        )
        return sample_bucket_members(members_df).count()

    assert count_sampled(3) == 3
    assert all(
        30 < count_sampled(bucket_size) < 100 for bucket_size in (500, 1_000_000)
    )
