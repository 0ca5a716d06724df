"""Test PII detection and masking. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.sanitisation import find_revealing_terms, sanitise
from tests.compare import tables_folder
from tests.llm.corpus import (
    LONG_TEXT,
    collect_all,
    make_documents_df,
    same_rows,
    read_fixture_rows,
    with_edge_case_rows,
    write_table,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_FRAGMENTS = [
    *"a@b.cd @ . - + ( é 😀 10.0.0.1 256 007 4111111111111111 4111-1111".split(),
    " ",
    " ",
]
_FRAGMENTS.append("+1 (555) 010-2345")

# 'Quillfeather' always co-occurs with the email address and 'Tarnwick' almost always; other words appear throughout.
SENSITIVE_TEXTS = [
    f"Ask (Quillfeather) of Tarnwick, at Q@Mail.test, note{i}" for i in range(12)
]
BACKGROUND_TEXTS = [
    "A walk to Tarnwick",
    *(f"Ask of us at noon, note{i}" for i in range(60)),
]
MASKING_CASES = {
    "😀 Call +1 (555) 010-2345 or once@mail.test": "😀 Call [PHONE] or [EMAIL]",
    "10.0.0.1 4111 1111 1111 1111": "[IP] [CARD]",
    "1.2.3.256, 4111111111111112 and +12 345": "1.2.3.256, 4111111111111112 and +12 345",
    f"{LONG_TEXT} last@mail.test": f"{LONG_TEXT} [EMAIL]",
    "7" * 200_000 + "@": "7" * 200_000 + "@",
    **{
        text: f"Ask ([REMOVED]) of [NAME], at [EMAIL], note{i}"
        for i, text in enumerate(SENSITIVE_TEXTS)
    },
}
ROWS = with_edge_case_rows([*MASKING_CASES, *BACKGROUND_TEXTS])
# 'Zorvex' is only prescribed for the fictional illness, so mentioning it discloses the diagnosis.
CASE_NOTES = {
    "Ask at noon of Grey Ague, Zorvex": "Ask at noon of [PROTECTED], [REMOVED]",
    "Zorvex at noon (grey\n ague)": "[REMOVED] at noon ([PROTECTED])",
    "GREY AGUE: ask us of zorvex.": "[PROTECTED]: ask us of [REMOVED].",
}
CASE_ROWS = with_edge_case_rows(
    [*BACKGROUND_TEXTS, *CASE_NOTES, "A grey agueweed at noon"]
)
FUZZ_TEXTS = [
    None,
    *(
        "".join(random.Random(seed).choices(_FRAGMENTS, k=seed % 12))
        for seed in range(1500)
    ),
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in candidate[::-1] if digit.isdigit()]
    if kind == "card":
        doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[str]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    fuzz_table = pa.table({"doc_id": range(len(FUZZ_TEXTS)), "text": FUZZ_TEXTS})
    fuzz_dir = write_table(tmp_path_factory.mktemp("tangled"), "documents", fuzz_table)
    return collect_all(
        spark,
        large=True,
        sanitised=lambda: sanitise(make_documents_df(spark, ROWS)),
        case_notes=lambda: sanitise(
            make_documents_df(spark, CASE_ROWS), phrases=["grey ague", " "]
        ),
        terms=lambda: find_revealing_terms(
            make_documents_df(spark, ROWS), threshold=0.5
        ),
        shared=lambda: queries.personal_data_spans(spark, tables_folder("sf0.01")),
        tangled=lambda: queries.personal_data_spans(spark, fuzz_dir),
        tangled_masked=lambda: sanitise(spark.createDataFrame(fuzz_table), spans=None),
        empty=lambda: sanitise(make_documents_df(spark, [])),
    )


def test_detected_identifiers_match_reference_regexes(found):
    fixture_texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows("documents")
    }
    for job, texts in (("shared", fixture_texts), ("tangled", FUZZ_TEXTS)):
        assert len(found[job]) == len(texts)
        for row in found[job]:
            expected_spans = ",".join(reference_spans(texts[row.doc_id]))
            assert row[1:6] == (
                *map(expected_spans.count, PATTERNS),
                hashlib.sha256(expected_spans.encode()).hexdigest(),
            )
            assert row.spans.startswith(expected_spans)


def test_masking_removes_all_identifiers(found):
    assert not any(reference_spans(row.text) for row in found["tangled_masked"])


def test_masks_revealing_terms_and_preserves_other_content(found):
    expected = [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in ROWS]
    assert same_rows((row[:2] for row in found["sanitised"]), expected)
    assert {(row.row, row.text_key, row.task) for row in found["sanitised"]} == {
        ("theirs",) * 3
    }
    assert found["empty"] == []


def test_masks_protected_phrase_and_its_revealing_terms(found):
    expected = [(doc_id, CASE_NOTES.get(text, text)) for doc_id, text in CASE_ROWS]
    assert same_rows((row[:2] for row in found["case_notes"]), expected)


def test_span_offsets_refer_to_original_text(found):
    spans_by_text = {dict(ROWS)[row.doc_id]: row.spans for row in found["sanitised"]}
    masked_values = [
        (span.kind, SENSITIVE_TEXTS[0][span.start : span.end])
        for span in spans_by_text[SENSITIVE_TEXTS[0]]
    ]
    assert masked_values == [
        ("email", "Q@Mail.test"),
        ("term", "Quillfeather"),
        ("term", "Tarnwick"),
    ]
    assert spans_by_text[None] == spans_by_text[BACKGROUND_TEXTS[0]] == []


def test_disclosure_is_pmi_divided_by_information_content(found):
    prior = len(SENSITIVE_TEXTS) / len(ROWS)
    expected = {
        "quillfeather": 1,
        "tarnwick": math.log(12 / 13 / prior) / math.log(1 / prior),
    }
    assert {row.term: row.disclosure for row in found["terms"]} == pytest.approx(
        expected
    )
