"""Document quality filtering with two fixed thresholds and a learned, interpretable decision list.

Filtering a corpus is a single scan in the JVM with no shuffle. Rule learning collects only the
statistics of a bounded sample of labelled documents to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.decision_lists import Rule, first_matching_rule, learn_rules
from larder.llm.inputs import sample_labelled_documents
from larder.llm.rows import let
from larder.llm.text_statistics import (
    select_text_statistics,
    exceeds_repetition_threshold,
    text_statistics,
)
from larder.llm.words import extract_words

# Ratio features available to rules, each a (numerator, denominator) pair of text statistics.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def _build_features(
    statistics: Column, ratio_specs: Mapping[str, tuple[str, str]] = RATIOS
) -> Column:
    ratios = (
        F.zeroifnull(
            F.try_divide(statistics[numerator], statistics[denominator])
        ).alias(name)
        for name, (numerator, denominator) in ratio_specs.items()
    )
    return F.struct(*ratios, statistics["n_words"].alias("n_words"))


@dataclass(frozen=True)
class QualityRules:
    """A filter that rejects text that is too short, is too repetitive, or matches any of the `rules`."""

    rules: tuple[Rule, ...] = ()
    min_words: int = 50
    max_repeat_percent: int = 50

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the `text_statistics`, `base_failed`, the first matching learned `rule`, and `kept`.

        Empty and null texts have no words, so they fail the length check. Long texts are never truncated.
        """

        def evaluate(statistics: Column) -> Column:
            n_words = statistics["n_words"]
            n_repeat_words = statistics["n_repeat_words"]
            base_failed = (n_words < self.min_words) | (
                100 * n_repeat_words > self.max_repeat_percent * n_words
            )
            rule = let(
                _build_features(statistics),
                lambda features: first_matching_rule(self.rules, features),
            )
            result = statistics.withField("base_failed", base_failed).withField(
                "rule", rule
            )
            return result.withField("kept", ~base_failed & rule.isNull())

        return let(text_statistics(text), evaluate)

    def passes(self, text: Column | str) -> Column:
        """Return just the `kept` flag. Cheaper than `verdict`, as it computes only the statistics the rules use."""
        used_features = {
            condition.feature for rule in self.rules for condition in rule.conditions
        }
        ratio_specs = {
            name: spec for name, spec in RATIOS.items() if name in used_features
        }
        required_stats = sorted({"n_words"}.union(*ratio_specs.values()))

        def evaluate(words: Column) -> Column:
            feature_struct = let(
                select_text_statistics(text, words, required_stats),
                lambda statistics: _build_features(statistics, ratio_specs),
            )
            rule = let(
                feature_struct,
                lambda features: first_matching_rule(self.rules, features),
            )
            return (
                (F.size(words) >= self.min_words)
                & rule.isNull()
                & ~exceeds_repetition_threshold(words, self.max_repeat_percent)
            )

        return let(extract_words(text), evaluate)

    def keep(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the passing rows with all columns. Rows are evaluated independently, so duplicates are preserved."""
        return docs.filter(self.passes(text))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_labelled: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityRules:
    """Learn rules that reject documents whose `label` is 0, from at most `max_labelled` labelled documents.

    The fixed thresholds apply first, so rules are learned only from documents that pass them. See
    `sample_labelled_documents` for how nulls and duplicate ids are handled. If either class is missing,
    as with empty input, no rules are learned and only the fixed thresholds apply. Other columns are ignored.
    """
    sample = sample_labelled_documents(docs, labels, label, max_labelled, doc_id, text)
    features = let(
        QualityRules().verdict("text"),
        lambda result: F.when(result["kept"], _build_features(result)),
    )
    rows = sorted(
        row
        for row in sample.select("doc_id", "good", features.alias("features")).collect()
        if row.features
    )
    examples = {
        name: np.array([row.features[name] for row in rows], float)
        for name in (*RATIOS, "n_words")
    }
    return QualityRules(
        learn_rules(examples, np.array([not row.good for row in rows], bool))
    )
