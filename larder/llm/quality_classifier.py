"""Document quality scoring with an additive model over simple text features.

Scoring is a single scan with no shuffle. Training collects only the features of a bounded sample
of labelled documents to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.additive_model import AdditiveModel, fit_additive_model
from larder.llm.batches import (
    as_lists,
    factorize,
    list_lengths,
    count_values,
    slice_text_batches,
)
from larder.llm.inputs import sample_labelled_documents
from larder.llm.words import extend_hash, split_words, text_or_empty

FEATURES = (
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "shouted_words",
    "irregular_words",
    "marked_words",
    "sentence_ends",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_windows",
    "line_length",
    "repeated_lines",
)


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = count_values(text_idx << 32 | codes)
    return pairs >> 32, counts


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Most are per-word ratios; all are 0 for a text with no words."""
    words, n_texts = split_words(texts), len(texts)
    vocabulary = words.vocabulary
    codes = words.codes.astype(np.int64)
    text_idx = words.owners()
    n_words = np.maximum(words.counts, 1)

    def mean(per_word: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                text_idx, per_word.to_numpy(zero_copy_only=False)[codes], n_texts
            )
            / n_words
        )

    lengths = pc.utf8_length(vocabulary)
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    distinct_word_text_idx, word_counts = _count_codes_per_text(text_idx, codes)
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, distinct_word_text_idx, word_counts)
    repeats_previous = (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigram_hashes = extend_hash(extend_hash(codes[:-2], codes[1:-1]), codes[2:])[
        in_same_text
    ]
    distinct_trigram_text_idx, trigram_counts = _count_codes_per_text(
        text_idx[2:][in_same_text], factorize(trigram_hashes)[1]
    )

    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    line_text_idx = np.repeat(np.arange(n_texts), list_lengths(lines))[is_nonblank]
    distinct_line_text_idx, line_counts = _count_codes_per_text(
        line_text_idx, trimmed.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    n_lines = np.maximum(np.bincount(line_text_idx, minlength=n_texts), 1)

    features = {
        "n_words": words.counts,
        "word_length": mean(lengths),
        "short_words": mean(pc.less_equal(lengths, 3)),
        "long_words": mean(pc.greater(lengths, 20)),
        "capitalised_words": mean(pc.utf8_is_title(vocabulary)),
        "shouted_words": mean(pc.utf8_is_upper(vocabulary)),
        "irregular_words": mean(pc.invert(pc.utf8_is_alpha(stripped))),
        "marked_words": mean(
            pc.not_equal(stripped, pc.ascii_trim(vocabulary, ".,:;'\"()"))
        ),
        "sentence_ends": mean(pc.ends_with(vocabulary, ".")),
        "distinct_words": np.bincount(distinct_word_text_idx, minlength=n_texts)
        / n_words,
        "commonest_word": max_word_counts / n_words,
        "doubled_words": np.bincount(text_idx[1:][repeats_previous], minlength=n_texts)
        / n_words,
        "repeated_windows": np.bincount(
            distinct_trigram_text_idx, trigram_counts - 1, n_texts
        )
        / n_words,
        "line_length": words.counts / n_lines,
        "repeated_lines": np.bincount(distinct_line_text_idx, line_counts - 1, n_texts)
        / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier backed by an additive `model` over `FEATURES`. The number of bins determines its size."""

    model: AdditiveModel

    def score(
        self, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `score` (probability of good quality) and `weakest` term.

        `weakest` is the feature or feature pair with the most negative contribution, or null if none is
        negative. Scores depend only on the full text, so identical texts score the same; null is treated
        as empty. Duplicate rows and null ids are preserved. Empty input returns no rows, and other
        columns are ignored.
        """
        model = self.model
        term_names = pa.array(
            " & ".join(FEATURES[feature] for feature in term) for term in model.tables
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                features = extract_text_features(batch["text"])
                contributions = model.contributions(features)
                weakest = term_names.take(
                    pa.array(
                        contributions.argmin(axis=0),
                        mask=contributions.min(axis=0) >= 0,
                    )
                )
                scores = model.probabilities(features)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "weakest": weakest}
                )

        texts = docs.select(
            F.col(doc_id).cast("bigint").alias("doc_id"),
            text_or_empty(text).alias("text"),
        )
        return texts.mapInArrow(
            score_batches, "doc_id bigint, score double, weakest string"
        )


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = as_lists(
            extract_text_features(batch["text"]).ravel(),
            np.full(batch.num_rows, len(FEATURES)),
        )
        yield batch.drop_columns("text").append_column("features", features)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_labelled: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityClassifier:
    """Fit a binary classifier for `label` (1 or 0) on at most `max_labelled` labelled documents.

    See `sample_labelled_documents` for how nulls and duplicate ids are handled. With no labels every
    text scores 0.5, and with a single class every text scores close to that label.
    """
    sample = sample_labelled_documents(docs, labels, label, max_labelled, doc_id, text)
    sample = sample.select(
        F.xxhash64("doc_id").alias("place"), "good", text_or_empty("text").alias("text")
    )
    features_df = sample.mapInArrow(
        _extract_batch_features, "place bigint, good boolean, features array<double>"
    )
    examples = features_df.toArrow().sort_by("place")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityClassifier(fit_additive_model(features, examples["good"].to_numpy()))
