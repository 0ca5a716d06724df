"""Test per-source mixing targets and balanced sampling."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm import mixing, queries
from larder.llm.cube import (
    MAX_LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    find_undecided,
)
from tests.compare import tables_folder
from tests.llm.corpus import (
    collect_all,
    make_documents_df,
    same_rows,
    read_fixture_rows,
    with_edge_case_rows,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 12 + ["Z", "Z", "𝒵", "ｚ", "ｚ", "ｚ", None]
ROWS = [
    (doc_id, "w " * random.Random(doc_id).randint(1, 200), SOURCES[doc_id % 19])
    for doc_id in range(3000)
]
ROWS += [(3000, None, "wordless")]
EDGE_CASE_ROWS = [
    (doc_id, text, "a") for doc_id, text in with_edge_case_rows(["b c"])
] + [(1, "left out", None)]


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        weights, targets = {
            source: weights[source] for source in weights.keys() - capped.keys()
        }, targets | capped


@pytest.fixture(scope="module")
def found(spark):
    def build_plan(rows: list[tuple], **options):
        return mixing.plan_mix(
            make_documents_df(spark, rows, SCHEMA),
            mixing.cycling_weights([5, 2, 1]),
            **options,
        )

    def mix_two_epochs(rows: list[tuple]):
        docs_df = make_documents_df(spark, rows, SCHEMA)
        return mixing.apply_mix(
            docs_df,
            mixing.plan_mix(
                docs_df, mixing.named_weights({"a": 1}), share=5, max_epochs=2
            ),
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(mixing, "UNITS_PER_BLOCK", 100)
        return collect_all(
            spark,
            large=True,
            plan=lambda: build_plan(ROWS),
            reordered=lambda: build_plan(ROWS[::-1]),
            reseeded=lambda: build_plan(ROWS, seed=1),
            shared=lambda: queries.source_mix(spark, tables_folder("sf0.01")),
            doubled=lambda: mix_two_epochs(EDGE_CASE_ROWS),
            empty=lambda: mix_two_epochs([]),
        )


def test_each_source_meets_word_and_document_targets(found):
    fixture_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_fixture_rows("documents")
    ]
    for job, rows in (("plan", ROWS), ("shared", fixture_rows)):
        doc_sizes = [
            (doc_id, len(words(text)), source) for doc_id, text, source in rows
        ]
        assert same_rows(
            ((row.doc_id, row.size, row.source) for row in found[job]), doc_sizes
        )
        source_sizes = {
            source: sum(
                size for _, size, doc_source in doc_sizes if doc_source == source
            )
            for source in {row[2] for row in rows}
        }
        for source, target in reference_targets(source_sizes).items():
            source_rows, epochs = [
                row for row in found[job] if row.source == source
            ], target / (source_sizes[source] or 1)
            assert {row.source_size for row in source_rows} == {source_sizes[source]}
            assert [row.target for row in source_rows] == pytest.approx(
                [target] * len(source_rows)
            )
            assert all(
                abs(row.copies - epochs) < 1 and row.copies <= 3 for row in source_rows
            )
            assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
                target, rel=0.02
            )
            assert sum(row.copies for row in source_rows) == pytest.approx(
                epochs * len(source_rows), abs=3
            )
    assert all(row.taken == row.size * row.copies for row in found["shared"])


def test_sampling_depends_on_seed_not_row_order(found):
    assert same_rows(found["plan"], found["reordered"]) and not same_rows(
        found["plan"], found["reseeded"]
    )


def test_mix_upsamples_complete_rows_up_to_max_epochs(found):
    assert same_rows((row[:3] for row in found["doubled"]), EDGE_CASE_ROWS[:-1] * 2)
    assert {value for row in found["doubled"] for value in row[3:]} == {"theirs"}
    assert found["empty"] == []


@pytest.mark.parametrize("spread", [0, 1])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(spread):
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    balancing_vars = np.column_stack(
        [rng.lognormal(5, spread, 60).round(), np.ones(60)]
    )
    flight_results = np.array(
        [run_flight_phase(probabilities, balancing_vars, rng) for _ in range(1000)]
    )
    assert flight_results @ balancing_vars == pytest.approx(
        np.tile(probabilities @ balancing_vars, (1000, 1))
    )
    assert (
        max(len(find_undecided(result)) for result in flight_results)
        <= MAX_LANDING_UNITS
    )
    assert flight_results.mean(axis=0) == pytest.approx(probabilities, abs=0.06)
    assert set(run_landing_phase(flight_results[0], balancing_vars, rng)) == {0, 1}
