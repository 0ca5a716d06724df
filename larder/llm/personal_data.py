"""PII detection and masking for a single text: emails, IP addresses, card and phone numbers, and protected phrases."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column


class Span(NamedTuple):
    """A half-open code point range [`start`, `end`) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Group 1 captures the identifier. If none matches at the start of a character run, none starts inside
# it either, so the second alternatives consume the run to avoid quadratic matching time.
_DETECTORS = {
    "email": (
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[ -]?[0-9])++)", _is_card_number),
    "phone": (
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)

_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]++\.|\+[0-9]|[0-9](?:\.[0-9]++\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){12})"
)


def may_contain_identifiers(text: Column) -> Column:
    """Build a cheap prefilter that is false only if the text is null or `find_identifiers` has no matches."""
    return (text.rlike("[0-9@]") & text.rlike(_PREFILTER_PATTERN)).eqNullSafe(True)


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and then start.

    A match that fails validation is discarded entirely. Matches of different kinds may overlap.
    """
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in _DETECTORS.items()
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]


class ProtectedEntities:
    """Detector for sensitive entities: all identifiers, plus `phrases` such as diagnoses or client names.

    Phrases match on word boundaries, case-insensitively, with any whitespace between words.
    """

    def __init__(self, phrases: Iterable[str] = ()) -> None:
        if isinstance(phrases, str):
            raise TypeError(
                "Give the protected phrases as a list, even if there is only one."
            )
        patterns = {
            r"\s+".join(map(re.escape, phrase.split())) for phrase in phrases
        } - {""}
        longest_first = "|".join(
            sorted(patterns, key=lambda pattern: (-len(pattern), pattern))
        )
        self._phrases = (
            re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)", re.IGNORECASE)
            if patterns
            else None
        )

    def may_occur(self, text: Column) -> Column:
        """Build a prefilter that is false only if the text is null or `find` has no matches."""
        return text.isNotNull() if self._phrases else may_contain_identifiers(text)

    def find(self, text: str) -> list[Span]:
        """Return the identifier spans in the text, followed by the protected phrase spans."""
        matches = self._phrases.finditer(text) if self._phrases else ()
        return [
            *find_identifiers(text),
            *(Span("phrase", *match.span(), "[PROTECTED]") for match in matches),
        ]


def find_adjacent_identifiers(text: str, spans: list[Span]) -> list[Span]:
    """Find identifiers that only match once `spans` are masked, such as a card number right after an IP address."""
    adjacent_spans: list[Span] = []
    while spans:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            parts += text[cursor : span.start], "*" * (
                span.end - max(cursor, span.start)
            )
            cursor = max(cursor, span.end)
        text = "".join(parts) + text[cursor:]
        spans = find_identifiers(text)
        adjacent_spans += (span._replace(kind="adjoining") for span in spans)
    return sorted(adjacent_spans)


def normalise_entity(text: str, span: Span) -> str:
    """Return the canonical form of an identifier or phrase, independent of case and formatting."""
    entity = " ".join(text[span.start : span.end].split())
    return f"{span.kind}:{_extract_digits(entity) if span.kind in ('card', 'phone') else entity.lower()}"


def mask(text: str, spans: Iterable[Span]) -> str:
    """Return the text with the spans replaced. Overlapping spans are merged and use the first one's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], span.replacement
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
