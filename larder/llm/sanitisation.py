"""Mask personal identifiers, protected phrases, and terms that could be used to re-identify them.

Redacting an address is not enough if a rare name that always co-occurs with it remains. Following
Sánchez and Batet (2016), the disclosure risk of a term t for a protected entity c is the fraction of the
entity's information content that the term reveals:

    PMI(c, t) / IC(c) = log(p(c | t) / p(c)) / log(1 / p(c))

Probabilities are estimated from document frequencies in the corpus. The risk is 1 if t never occurs without c.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.batches import (
    as_lists,
    preaggregate_counts,
    count_values,
    slice_text_batches,
)
from larder.llm.personal_data import (
    ProtectedEntities,
    Span,
    normalise_entity,
    find_adjacent_identifiers,
    mask,
)
from larder.llm.words import WORD_PATTERN, EncodedWords, split_words, text_or_empty
from larder.operators.joins import broadcast_if_small, lookup_join
from larder.runtime import materialize, write_and_read

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "replacement": pa.string(),
        }
    )
)
_SPANS_DDL = "array<struct<kind string, start bigint, end bigint, replacement string>>"


def _normalise_terms(words: pa.Array) -> pa.Array:
    """Convert words to terms by stripping surrounding punctuation and lowercasing."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def _distinct_terms(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    terms = _normalise_terms(words.vocabulary).dictionary_encode()
    vocab_size = max(len(terms.dictionary), 1)
    text_indices, codes = np.divmod(
        count_values(
            words.owners() * vocab_size + terms.indices.to_numpy()[words.codes]
        )[0],
        vocab_size,
    )
    is_nonempty = pc.binary_length(terms.dictionary).to_numpy()[codes] > 0
    return EncodedWords(
        terms.dictionary,
        codes[is_nonempty],
        np.bincount(text_indices[is_nonempty], minlength=len(texts)),
    )


def _text_key(text: Column) -> Column:
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    ).alias("text_key")


def _find_mentions(
    protected: ProtectedEntities, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        matches = [(text, protected.find(text)) for text in batch["text"].to_pylist()]
        entities = [
            sorted({normalise_entity(text, span) for span in spans})
            for text, spans in matches
        ]
        masked_texts = [
            mask(text, (span._replace(replacement=" ") for span in spans))
            for text, spans in matches
        ]
        terms = _distinct_terms(pa.array(masked_texts, pa.string()))
        mentions = {
            "text_key": batch["text_key"],
            "entities": pa.array(entities, pa.list_(pa.string())),
            "terms": as_lists(terms.vocabulary.take(terms.codes), terms.counts),
        }
        yield pa.record_batch(mentions).filter(
            pa.array(map(bool, entities), pa.bool_())
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        terms = _distinct_terms(batch["text"])
        counts = np.bincount(terms.codes, minlength=len(terms.vocabulary))
        yield pa.record_batch({"term": terms.vocabulary, "n": counts})


def find_revealing_terms(
    docs: DataFrame,
    *,
    phrases: Collection[str] = (),
    threshold: float = 0.9,
    min_texts: int = 3,
    text: str = "text",
) -> DataFrame:
    """Return one row per `text_key` and `term` whose `disclosure` is at least `threshold`.

    `disclosure` is the term's maximum risk over all identifiers and `phrases` in the same text. A single
    chance co-occurrence could look like full disclosure, so an entity-term pair must occur in at least
    `min_texts` distinct texts. Exact duplicates count towards the probabilities but not towards `min_texts`.
    """
    protected = ProtectedEntities(phrases)
    candidates = docs.filter(protected.may_occur(F.col(text)))
    mentions = candidates.select(
        _text_key(F.col(text)), text_or_empty(text).alias("text")
    ).mapInArrow(
        partial(_find_mentions, protected),
        "text_key struct<high bigint, low bigint>, entities array<string>, terms array<string>",
    )
    mentions = write_and_read(
        mentions.groupBy("text_key").agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )
    has_min_support = F.col("texts") >= min_texts

    # Group entities that occur in exactly the same texts, since their statistics are identical. Otherwise
    # copies of a directory page would produce the cross product of its addresses and its words.
    entity_mentions = mentions.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    entities = entity_mentions.groupBy("entity").agg(
        F.bit_xor("text_key.high").alias("secret"),
        F.sum("copies").alias("with_secret"),
        F.count("*").alias("texts"),
    )
    entities = materialize(entities.filter(has_min_support).drop("texts"))
    entity_groups = lookup_join(
        entity_mentions, entities, ["entity"], "inner", spread_by="text_key"
    ).drop("entity", "copies")
    cooccurrences = mentions.join(
        materialize(entity_groups.distinct()), "text_key"
    ).select(
        "text_key", "copies", "secret", "with_secret", F.explode("terms").alias("term")
    )
    pairs = cooccurrences.groupBy("secret", "with_secret", "term").agg(
        F.sum("copies").alias("both"), F.count("*").alias("texts")
    )
    pairs = materialize(pairs.filter(has_min_support).drop("texts"))

    # Pre-aggregate counts within each task so that frequent terms don't skew the join.
    texts = docs.select(text_or_empty(text).alias("text"))
    doc_freqs = texts.mapInArrow(
        lambda batches: preaggregate_counts(_count_terms(batches)),
        "term string, n bigint",
    )
    doc_freqs = doc_freqs.join(
        broadcast_if_small(materialize(pairs.select("term").distinct())), "term", "semi"
    )
    doc_freqs = materialize(
        doc_freqs.groupBy("term").agg(F.sum("n").alias("with_term"))
    )
    info_content = F.log(F.lit(docs.count()) / F.col("with_secret"))
    disclosure = F.try_divide(
        F.log(F.col("both") / F.col("with_term")) + info_content, info_content
    )
    risks = lookup_join(
        pairs, doc_freqs, ["term"], "inner", spread_by="secret"
    ).withColumn("disclosure", disclosure)
    risks = materialize(
        risks.filter(F.col("disclosure") >= threshold).select(
            "secret", "term", "disclosure"
        )
    )
    revealing_terms = lookup_join(
        cooccurrences, risks, ["secret", "term"], "inner", spread_by="text_key"
    )
    return revealing_terms.groupBy("text_key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _generalise_term(term: str) -> str:
    return (
        "[NUMBER]"
        if term.isdigit()
        else "[NAME]" if term[0].isupper() else "[WORD]" if term.isalpha() else "[CODE]"
    )


def _find_term_spans(
    text: str, identifiers: list[Span], disclosures: dict[str, float], remove_at: float
) -> Iterator[Span]:
    chars = list(text)
    for span in identifiers:
        chars[span.start : span.end] = " " * (span.end - span.start)
    words = list(re.finditer(WORD_PATTERN, "".join(chars)))
    for word, term in zip(
        words,
        _normalise_terms(
            pa.array([word[0] for word in words], pa.string())
        ).to_pylist(),
    ):
        if term in disclosures:
            surface_form = word[0].strip(string.punctuation)
            start = word.end() - len(word[0].lstrip(string.punctuation))
            replacement = (
                "[REMOVED]"
                if disclosures[term] >= remove_at
                else _generalise_term(surface_form)
            )
            yield Span("term", start, start + len(surface_form), replacement)


def _find_all_spans(
    text: str,
    protected: ProtectedEntities,
    disclosures: dict[str, float],
    remove_at: float,
) -> list[Span]:
    spans = protected.find(text)
    if disclosures:
        spans = [*spans, *_find_term_spans(text, spans, disclosures, remove_at)]
    return spans + find_adjacent_identifiers(text, spans)


def _sanitise_batches(
    protected: ProtectedEntities, remove_at: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, risks = batch["text"].to_pylist(), batch["disclosures"].to_pylist()
        spans = [
            _find_all_spans(text, protected, dict(risk or ()), remove_at)
            for text, risk in zip(texts, risks)
        ]
        masked_texts = pa.array(map(mask, texts, spans), pa.string())
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": masked_texts,
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )


def sanitise(
    docs: DataFrame,
    *,
    phrases: Collection[str] = (),
    generalise_at: float = 0.9,
    remove_at: float = 0.98,
    min_texts: int = 3,
    text: str = "text",
    spans: str | None = "spans",
) -> DataFrame:
    """Sanitise the `text` column of `docs` and record the replacements in the `spans` column.

    Identifiers are replaced with their kind, such as [EMAIL], and `phrases` with [PROTECTED]. In texts
    containing either, a term is replaced with its class, such as [NAME], if its disclosure risk reaches
    `generalise_at`, or with [REMOVED] if it reaches `remove_at`. Other texts are unchanged. Each span has a
    `kind`, `start` and `end` code point offsets into the original text, and a `replacement`. Identifiers come
    first, then the kinds 'phrase', 'term' and 'adjoining'. `docs` is read several times and should be persisted.

    Null and empty texts are returned unchanged with no spans. Texts are never truncated, duplicate rows
    are preserved, and empty input returns no rows. All other columns are preserved, except that an existing
    column named by `spans` is overwritten. Pass `spans=None` to omit the spans.
    """
    protected = ProtectedEntities(phrases)
    threshold = min(generalise_at, remove_at)
    terms = find_revealing_terms(
        docs, phrases=phrases, threshold=threshold, min_texts=min_texts, text=text
    )
    disclosures = F.map_from_entries(
        F.collect_list(F.struct("term", "disclosure"))
    ).alias("disclosures")
    risks = materialize(terms.groupBy("text_key").agg(disclosures))

    # Join and rewrite only the texts that may contain an entity; the rest pass through without a shuffle.
    original_text = F.col(text)
    is_candidate = protected.may_occur(F.col(text))
    candidates = docs.filter(is_candidate).select(
        F.struct("*").withField(text, F.lit("")).alias("row"),
        text_or_empty(text).alias("text"),
        _text_key(original_text),
        F.spark_partition_id().alias("task"),
    )
    with_risks = lookup_join(
        candidates, risks, ["text_key"], "left", spread_by="task"
    ).select("row", "text", "disclosures")
    schema = StructType(
        [
            candidates.schema["row"],
            *StructType.fromDDL(f"text string, spans {_SPANS_DDL}"),
        ]
    ).toNullable()
    passthrough = docs.filter(~is_candidate).select(
        F.struct("*"), original_text, F.array().cast(_SPANS_DDL)
    )
    results = with_risks.mapInArrow(
        partial(_sanitise_batches, protected, remove_at), schema
    ).union(passthrough)
    row = F.col("row").withField(text, F.col("text"))
    return results.select(
        (row.withField(spans, F.col("spans")) if spans else row).alias("row")
    ).select("row.*")
