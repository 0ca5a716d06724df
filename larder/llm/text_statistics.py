"""Text quality statistics as native Spark expressions, with no shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.rows import let
from larder.llm.words import WORD_PATTERN, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEAT_NGRAM_SIZE = 3


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _filter_to_duplicates(
    items: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Sort `items` and keep those that match an adjacent item according to `equals`."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: equals(x, F.get(sorted_items, i - 1))
            | equals(x, F.get(sorted_items, i + 1)),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]


def _ngram_starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Integers sort much faster than strings, so n-grams are prefiltered by hash, with the start index
    packed into the low bits. Only n-grams with matching hashes are compared exactly.
    """

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_ngram_at(words, start)), 32).bitwiseOR(start)

    packed_hashes = F.transform(_ngram_starts(words), pack_hash_and_start)
    candidates = _filter_to_duplicates(
        packed_hashes, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    candidate_ngrams = F.transform(
        F.transform(
            candidates,
            lambda candidate: candidate.bitwiseAND((1 << 32) - 1).cast("int"),
        ),
        lambda start: F.struct(
            F.concat_ws(" ", *_ngram_at(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    repeat_starts = _filter_to_duplicates(
        candidate_ngrams, lambda a, b: a["words"] == b["words"]
    )["start"]
    word_indices = F.transform(
        repeat_starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_NGRAM_SIZE))),
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE,
        F.size(F.array_distinct(F.flatten(word_indices))),
    ).otherwise(0)


def exceeds_repetition_threshold(words: Column, percent: int) -> Column:
    """Check whether more than `percent` percent of the words are covered by repeated n-grams.

    The number of repeated n-grams is at most twice the number whose hash occurred earlier. This upper
    bound rules out nearly all prose without sorting, so only the remaining texts need an exact count.
    """

    def exceeds_threshold(count: Column) -> Column:
        return 100 * count.cast("bigint") > percent * F.size(words).cast("bigint")

    hashes = F.transform(
        _ngram_starts(words), lambda start: F.xxhash64(*_ngram_at(words, start))
    )
    n_duplicate_hashes = (
        F.size(words).cast("bigint")
        - REPEAT_NGRAM_SIZE
        + 1
        - F.size(F.array_distinct(hashes))
    )
    upper_bound = F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, 2 * REPEAT_NGRAM_SIZE * n_duplicate_hashes
    ).otherwise(0)
    return exceeds_threshold(upper_bound) & exceeds_threshold(
        _count_words_in_repeated_ngrams(words)
    )


def select_text_statistics(
    text: Column | str, words: Column, names: Collection[str] | None = None
) -> Column:
    """Compute the `text_statistics` listed in `names` (all by default) for a text already split into `words`."""
    text = F.coalesce(text, F.lit(""))

    def compute_stats(lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
        }
        return F.struct(
            *(stats[name].cast("bigint").alias(name) for name in names or stats)
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        compute_stats,
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for a null or empty text.

    - `n_words`, `n_distinct_words`, `word_chars`: words, distinct words, and code points in words;
    - `n_symbols`, `n_capitals`: characters in `#*$%&|<>`, and uppercase letters;
    - `n_lines`, `n_dup_lines`: lines containing a word, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by repeated trigrams, including the first occurrence.
    """
    return let(extract_words(text), lambda words: select_text_statistics(text, words))
