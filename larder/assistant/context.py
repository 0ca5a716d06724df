"""Build the assistant's custom lexicon and SQL generation context from its stored entries."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.assistant.retrieval import COLUMN_SEARCH, GUIDANCE_SEARCH, retrieve_guidance
from larder.assistant.vocabulary import Lexicon, build_default_lexicon
from larder.assistant.wording import parse_phrases, normalise_text
from larder.operators.ranking import top_k_per_key
from larder.runtime import union_by_name

_DEFINITION_PATTERN = (
    r"\A(?:an? |the )?((?:\p{L}+ ){0,3}?\p{L}+) (?:is|means) (?:an? |the )?(.+)"
)


class Entry(NamedTuple):
    """A table or column description, an SQL example or an instruction."""

    entry_kind: str
    table_name: str | None
    column_name: str | None
    entry_text: str | None


def build_lexicon(entries: DataFrame) -> Lexicon:
    """Extend the default lexicon with synonyms defined in instructions, e.g. 'an aisle is a main category'."""
    lexicon = build_default_lexicon()
    clause = normalise_text(F.substring_index("entry_text", ",", -1))
    term, known_phrase = (
        F.regexp_extract(clause, _DEFINITION_PATTERN, group) for group in (1, 2)
    )
    target_phrases = [
        phrase
        for phrase, meaning in lexicon.items()
        if meaning.dimension or meaning.measure
    ]
    definitions = entries.filter(F.col("entry_kind") == "instruction").select(
        term.alias("term"), known_phrase.alias("known")
    )
    # Safe to collect: there is only one row per user-defined term.
    for synonym, phrase in sorted(
        definitions.filter(F.col("known").isin(target_phrases)).distinct().collect()
    ):
        lexicon = {synonym: lexicon[phrase], f"{synonym}s": lexicon[phrase]} | lexicon
    return lexicon


def retrieve_contexts(
    parsed_questions: DataFrame,
    questions: DataFrame,
    entries: DataFrame,
    lexicon: Lexicon,
) -> dict[str, list[Entry]]:
    """Return the most relevant entries of each kind for each `shape` in `parsed_questions`.

    Entries are ranked by how often similarity search retrieves them (if the questions have embeddings),
    then by how many of the requested dimensions and measures they mention.
    """
    mentions = parse_phrases(
        normalise_text(F.substring_index("entry_text", "\n", 1)), lexicon
    )
    mentioned_terms = F.array_union(
        F.concat("mentions.dimension", "mentions.measure"), F.array("column_name")
    )
    entry_terms = entries.withColumn("mentions", mentions).select(
        "entry_id", F.explode(mentioned_terms).alias("term")
    )
    query_terms = parsed_questions.select(
        "shape",
        F.explode(F.concat("reading.dimensions", "reading.measures")).alias("term"),
    )
    match_dfs = [
        query_terms.distinct()
        .join(entry_terms, "term")
        .withColumn("question_id", F.lit(None))
    ]
    if "embedding" in questions.columns:
        match_dfs.append(
            retrieve_guidance(questions, entries).join(parsed_questions, "question_id")
        )
    match_counts = F.count("question_id").alias("retrievals"), F.count("term").alias(
        "terms"
    )
    scored_entries = (
        union_by_name(match_dfs)
        .groupBy("shape", "entry_id")
        .agg(*match_counts)
        .join(entries, "entry_id")
    )
    order_by = [F.desc("retrievals"), F.desc("terms"), "entry_id"]
    top_entries = top_k_per_key(
        scored_entries, ["shape", "entry_kind"], order_by, COLUMN_SEARCH.k, "rank"
    )
    top_entries = top_entries.filter(
        (F.col("entry_kind") == "column") | (F.col("rank") <= GUIDANCE_SEARCH.k)
    )
    contexts = defaultdict(list)
    for row in sorted(
        top_entries.select("shape", "rank", *Entry._fields).collect(),
        key=lambda row: row[:3],
    ):
        contexts[row.shape].append(Entry(*row[2:]))
    return contexts
