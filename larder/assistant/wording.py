"""Parse natural-language questions. Every word must be accounted for, so that none is silently ignored."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.assistant.vocabulary import DIMENSIONS, MEASURES, Lexicon
from larder.plans.marts import MARTS

DEFAULT_RANKING_ROWS = 20
MAX_SUBJECT_WORDS = 6

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_MIN_PRODUCTS_PATTERN = (
    r"\b(?:from|(?:with |of )?at least) ([0-9]{1,9}) products(?: up)?\b"
)
_LIMIT_PATTERN = r"(?<=\bwhich |\bthe |\btop |\bbottom )([1-9][0-9]{0,2})\b"
_MEANING_SCHEMA = (
    "struct<dimension string, measure string, descending boolean, hint string>"
)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and keep only words, comparison operators and '%', separated by single spaces."""
    return F.concat_ws(
        " ", F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_PATTERN}|[<>=%]"), 0)
    )


def _look_up(mapping: dict, value_type: str, key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>"), key
    )


def parse_phrases(words: Column, lexicon: Lexicon) -> Column:
    """Map phrases in `normalise_text` output to their meanings by longest match. Unknown words map to null."""
    phrase_pattern = "|".join(
        sorted((phrase for phrase in lexicon if " " in phrase), key=len, reverse=True)
    )
    meanings_by_phrase = {
        phrase: meaning._asdict() for phrase, meaning in lexicon.items()
    }
    tokens = F.regexp_extract_all(words, F.lit(rf"(?:{phrase_pattern})(?!\S)|\S+"), 0)
    return F.transform(
        tokens, lambda phrase: _look_up(meanings_by_phrase, _MEANING_SCHEMA, phrase)
    )


def _subject_pattern(lexicon: Lexicon) -> str:
    """Build a regex that captures the words between 'for' and the next clause, unless they name a dimension."""
    dimension_pattern = "|".join(
        phrase for phrase, meaning in lexicon.items() if meaning.dimension
    )
    return (
        rf"\bfor (?!(?:(?:each|every|all|the|large) )*+(?:{dimension_pattern}|products|me)(?!\S))"
        rf"((?:{_WORD_PATTERN} ){{0,{MAX_SUBJECT_WORDS - 1}}}?{_WORD_PATTERN})(?: goods| products)?"
        r"(?= (?:per|by|from|with|has|have|please)(?!\S)|$)"
    )


def _build_companion_measures() -> dict[str, str]:
    """Map each mart key and ranking measure to the first companion measure available in that mart."""
    return {
        f"{mart.key} {name}": companion
        for mart in MARTS
        for name, measure in MEASURES.items()
        for companion in reversed(measure.companions)
        if companion in mart.table.columns
    }


def parse_questions(questions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each `question_id` with its parsed query in `reading`, or a rejection reason in `declined`.

    A parsed query has one or two `dimensions`, the `measures` to select, a `subject` that filters by
    product category ('' for no filter), and `min_products`. Rankings also set `order_by`, `descending`
    and `row_limit`. Like the reports, they exclude small groups unless ordered by product count.
    Other queries have no row limit.
    """
    words = F.col("words")
    meanings = F.col("meanings")
    subject_pattern = _subject_pattern(lexicon)
    remaining_words = F.regexp_replace(
        words, f"{_MIN_PRODUCTS_PATTERN}|{_LIMIT_PATTERN}|{subject_pattern}", ""
    )
    tagged = (
        questions.select("question_id", normalise_text("question_text").alias("words"))
        .withColumn("meanings", parse_phrases(remaining_words, lexicon))
        .withColumns(
            {
                field: F.array_distinct(F.array_compact(meanings[field]))
                for field in ("dimension", "measure", "descending")
            }
        )
    )
    dimensions = F.col("dimension")
    measures = F.col("measure")
    directions = F.col("descending")
    min_products, limit = (
        F.regexp_extract(words, pattern, 1).try_cast("int")
        for pattern in (_MIN_PRODUCTS_PATTERN, _LIMIT_PATTERN)
    )
    dimension = F.get(dimensions, 0)
    is_ranking = F.size(directions) > 0
    order_by = F.when(is_ranking, F.coalesce(F.get(measures, 0), F.lit("products_cnt")))
    companion = _look_up(
        _build_companion_measures(), "string", F.concat(dimension, F.lit(" "), order_by)
    )
    default_min_products = _look_up(
        {name: spec.min_products for name, spec in DIMENSIONS.items()}, "int", dimension
    )
    exclude_small_groups = F.array_contains(meanings["hint"], "large") | (
        order_by != "products_cnt"
    )
    query_fields = {
        "dimensions": dimensions,
        "measures": F.array_compact(
            F.array_union(F.array_prepend(measures, "products_cnt"), F.array(companion))
        ),
        "subject": F.regexp_extract(words, subject_pattern, 1),
        "min_products": F.coalesce(
            min_products, F.when(exclude_small_groups, default_min_products), F.lit(0)
        ),
        "order_by": order_by,
        "descending": F.get(directions, 0),
        "row_limit": F.when(is_ranking, F.coalesce(limit, F.lit(DEFAULT_RANKING_ROWS))),
    }

    has_measure = (F.size(measures) > 0) | F.array_contains(
        meanings["hint"], "products"
    ).eqNullSafe(True)
    is_unparseable = (
        F.exists(meanings, F.isnull)
        | (F.size(dimensions) > 2)
        | (
            F.greatest(
                *(
                    F.regexp_count(words, F.lit(pattern))
                    for pattern in (
                        _MIN_PRODUCTS_PATTERN,
                        _LIMIT_PATTERN,
                        subject_pattern,
                    )
                )
            )
            > 1
        )
        | F.when(
            is_ranking, F.greatest(*map(F.size, (dimensions, measures, directions))) > 1
        ).otherwise(limit.isNotNull())
    )
    decline_reason = F.when(dimension.isNull() | ~has_measure, "not_a_query").when(
        is_unparseable, "not_understood"
    )
    parsed_query = F.when(
        F.col("declined").isNull(),
        F.struct(*(value.alias(name) for name, value in query_fields.items())),
    )
    return tagged.withColumn("declined", decline_reason).select(
        "question_id", "declined", parsed_query.alias("reading")
    )
