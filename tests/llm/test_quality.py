"""Test the quality rules and additive classifier against brute-force statistics and on held-out texts."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.additive_model import fit_additive_model
from larder.llm.decision_lists import Condition, Rule, learn_rules
from larder.llm.inputs import sample_labelled_documents
from larder.llm.quality_classifier import fit_quality_classifier
from larder.llm.quality_rules import RATIOS, QualityRules, learn_quality_rules
from tests.compare import tables_folder
from tests.llm.corpus import (
    collect_all,
    make_documents_df,
    junk,
    prose,
    same_rows,
    read_fixture_rows,
    with_edge_case_rows,
    words,
)

REPETITIVE_TEXTS = [
    "a a a a",
    "a b c\na b c\n \n \na b c\r\n#|",
    "a b c d " * 20,
    "a b c x a b c",
    "ab c d a bc d",
]
ROWS = with_edge_case_rows(
    [junk(seed) if seed % 3 == 1 else prose(seed) for seed in range(150)]
    + REPETITIVE_TEXTS
)
LABELS = [(seed, int(seed % 3 != 1)) for seed in range(100)] + [
    (0, 1),
    (120, None),
    (None, 0),
    (10**6, 0),
]


def reference_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 2 * repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


@pytest.fixture(scope="module")
def found(spark):
    docs = make_documents_df(spark, ROWS)
    labels = make_documents_df(spark, LABELS, "doc_id bigint, quality int")

    def apply_rules(rules: QualityRules):
        return docs.select("doc_id", F.inline(F.array(rules.verdict("text"))))

    return collect_all(
        spark,
        shared_verdicts=lambda: queries.quality_verdicts(
            spark, tables_folder("sf0.01")
        ),
        shared_scores=lambda: queries.quality_scores(spark, tables_folder("sf0.01")),
        verdicts=lambda: apply_rules(learn_quality_rules(docs, labels)),
        scores=lambda: fit_quality_classifier(docs, labels).score(docs),
        untaught_verdicts=lambda: apply_rules(
            learn_quality_rules(docs.limit(0), labels)
        ),
        untaught_scores=lambda: fit_quality_classifier(docs, labels.limit(0)).score(
            docs
        ),
        no_scores=lambda: fit_quality_classifier(
            docs, labels.filter("quality = 1")
        ).score(docs.limit(0)),
        sample=lambda: sample_labelled_documents(
            docs, labels, "quality", 7, "doc_id", "text"
        ),
        kept=lambda: QualityRules().keep(docs),
        none_kept=lambda: QualityRules().keep(docs.limit(0)),
    )


def test_statistics_match_brute_force(found):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    shared_rows = [
        (row["doc_id"], row["text"]) for row in read_fixture_rows("documents")
    ]
    for job, rows in (("verdicts", ROWS), ("shared_verdicts", shared_rows)):
        expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
        assert same_rows(
            ([row[column] for column in columns] for row in found[job]), expected
        )
        assert all(
            row.kept == (not row.base_failed and row.rule is None) for row in found[job]
        )


def test_rules_and_classifier_separate_held_out_junk_from_prose(found):
    expected = {seed: seed % 3 != 1 for seed in range(100, 150)}
    assert {
        row.doc_id: row.kept for row in found["verdicts"] if row.doc_id in expected
    } == expected
    assert {
        row.doc_id: row.score > 0.5 for row in found["scores"] if row.doc_id in expected
    } == expected


def test_accuracy_on_shared_documents(found):
    labels = {row["doc_id"]: row["quality"] for row in read_fixture_rows("labels")}
    eval_rows = [
        row
        for row in found["shared_verdicts"]
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.97
    scores = found["shared_scores"]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.95


def test_edge_case_rows_are_scored_and_duplicates_score_equally(found):
    assert Counter(row.doc_id for row in found["scores"]) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(0 <= row.score <= 1 for row in found["scores"])
    assert len({row.score for row in found["scores"] if row.doc_id == 0}) == 1


def test_handles_empty_labels_or_documents(found):
    assert all(row.kept != row.base_failed for row in found["untaught_verdicts"])
    assert {row.score for row in found["untaught_scores"]} == {0.5}
    assert found["no_scores"] == found["none_kept"] == []


def test_sample_is_bounded_and_filter_preserves_all_columns(found):
    assert len({row.doc_id for row in found["sample"]}) == len(found["sample"]) == 7
    assert same_rows(
        (row[:2] for row in found["kept"]),
        (row for row in ROWS if not reference_statistics(row[1])[-1]),
    )
    assert {value for row in found["kept"] for value in row[2:]} == {"theirs"}


def test_filter_matches_full_verdict_for_every_feature_and_at_repetition_threshold(
    spark,
):
    def make_repetitive_text(n_trigrams: int) -> str:
        """Build a 120-word text with `n_trigrams` trigrams occurring exactly twice, so the fast-path bound is tight."""
        repeated_phrases = [
            f"a{i} b{i} c{i} {separator}{i}"
            for i in range(n_trigrams)
            for separator in "xy"
        ]
        return " ".join(
            [*repeated_phrases, *(f"w{i}" for i in range(120 - 8 * n_trigrams))]
        )

    thresholds = {
        "word_length": 6.5,
        "line_length": 40,
        "distinct_share": 0.97,
        "n_words": 120,
    }
    rule_sets = [QualityRules()] + [
        QualityRules(
            (Rule((Condition(feature, True, thresholds.get(feature, 0.1)),), 10, 1.0),)
        )
        for feature in (*RATIOS, "n_words")
    ]
    texts = [
        *map(make_repetitive_text, (9, 10, 11)),
        prose(0) + " a" * 100,
        prose(1) + "\nmenu" * 3,
        junk(1),
        junk(2),
    ]
    results_df = make_documents_df(
        spark, with_edge_case_rows(texts + REPETITIVE_TEXTS)
    ).select(
        "text",
        F.array(*(rules.passes("text") for rules in rule_sets)).alias("quick"),
        F.array(*(rules.verdict("text")["kept"] for rules in rule_sets)).alias("full"),
    )
    rows = results_df.collect()
    assert all(
        row.quick == row.full and row.quick[0] != reference_statistics(row.text)[-1]
        for row in rows
    )
    assert [row.quick[0] for row in rows[:4]] == [True, True, False, True]
    assert all(
        any(row.quick[0] and not row.quick[i] for row in rows)
        for i in range(1, len(rule_sets))
    )


def test_rules_run_without_python_udfs_or_shuffle(spark, capsys):
    rules = QualityRules((Rule((Condition("symbol_share", True, 0.1),), 10, 1.0),))
    rules.keep(
        spark.read.parquet(f"{tables_folder('sf0.001')}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "CASE WHEN" in plan and not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow")
    )


def test_sequential_covering_learns_conjunction_and_second_rule_with_label_noise():
    rng = np.random.default_rng(0)

    def generate_dataset() -> tuple[dict, np.ndarray]:
        features = dict(zip("abcd", rng.random((4, 3000))))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.5) | (
            features["c"] > 0.9
        )

    (x_train, y_train), (x_test, y_test) = generate_dataset(), generate_dataset()
    rules = learn_rules(x_train, y_train ^ (rng.random(3000) < 0.02))
    assert sorted(
        sorted({cond.feature for cond in rule.conditions}) for rule in rules[:2]
    ) == [["a", "b"], ["c"]]
    covered = np.any(
        [
            np.all([cond.holds(x_test) for cond in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert np.mean(covered == y_test) >= 0.98


def test_additive_model_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def held_out_accuracy(pairs: int) -> float:
        model = fit_additive_model(features[:2000], labels[:2000], pairs=pairs)
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    assert held_out_accuracy(pairs=0) < 0.6 and held_out_accuracy(pairs=1) > 0.95
