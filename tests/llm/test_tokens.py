"""Tests for token encoding, counting and packing against the tokenizer library's output on full texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.packing import (
    Layout,
    Piece,
    assemble_sequences,
    plan_balanced_packing,
    pack_documents,
)
from larder.llm.token_counts import count_tokens
from larder.llm.tokenizer import (
    WordCachingEncoder,
    distribute_encoder,
    get_tokenizer_path,
)
from tests.compare import tables_folder
from tests.llm.corpus import (
    collect_all,
    make_documents_df,
    library_ids,
    prose,
    same_rows,
    read_fixture_rows,
    with_edge_case_rows,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SMALL_LAYOUT = Layout(capacity=64)

# Synthetic fragments that could break chunk splitting or word-by-word encoding.
_FRAGMENTS = [
    *"Word word's 'll DON'T ÉTÉ ß ÿ İ ΣΑΣ é ́ 한 ᄒ ᅡ 😀 日本語 2024 3.5% ... !? ' <| |> </w> <s> ▁ 𝒵".split(),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        " ",
        " ",
        "\x1c",
        "\x85",
        "\x00",
        "\n\n",
        "\t",
    ),
    *[" "] * 12,
]


def make_fuzz_text(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(_FRAGMENTS, k=length))


HARD_TO_ALIGN = [
    f"{prose(1)} {pattern * 900} {prose(2)}" for pattern in ("ab", " ", "!", "7")
]
ROWS = with_edge_case_rows(
    [make_fuzz_text(seed, 20 * seed + 300) for seed in range(20)] + HARD_TO_ALIGN
)


def read_fixture_texts() -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_fixture_rows("documents")]


@pytest.fixture(scope="module")
def found(spark):
    def run_token_count(rows: list[tuple], tokenizer_name: str = queries.TOKENIZER):
        return count_tokens(
            make_documents_df(spark, rows),
            get_tokenizer_path(tokenizer_name),
            chunk_chars=400,
            overlap_chars=128,
        )

    def run_packing(rows: list[tuple]):
        return pack_documents(
            make_documents_df(spark, rows),
            get_tokenizer_path(queries.TOKENIZER),
            SMALL_LAYOUT,
            pool_bytes=60_000,
        )

    return collect_all(
        spark,
        large=True,
        word_counts=lambda: run_token_count(ROWS),
        byte_counts=lambda: run_token_count(ROWS, BYTE_TOKENIZER),
        piece_counts=lambda: run_token_count(ROWS, PIECE_TOKENIZER),
        shared_counts=lambda: queries.token_counts(spark, tables_folder("sf0.01")),
        shared_pieces=lambda: queries.packed_pieces(spark, tables_folder("sf0.01")),
        pieces=lambda: run_packing(ROWS),
        sequences=lambda: assemble_sequences(run_packing(ROWS)),
        no_counts=lambda: run_token_count([]),
        no_pieces=lambda: run_packing([]),
    )


def test_word_caching_encoder_matches_library(spark):
    encoder = distribute_encoder(spark, get_tokenizer_path(queries.TOKENIZER))()
    assert isinstance(encoder, WordCachingEncoder)
    for first_seed in (0, 500):
        texts = [
            make_fuzz_text(seed, seed % 30)
            for seed in range(first_seed, first_seed + 1000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


def test_tokens_before_boundary_are_independent_of_suffix(spark):
    encoder = distribute_encoder(spark, get_tokenizer_path(PIECE_TOKENIZER))()
    for seed in range(100):
        text = make_fuzz_text(seed, 30)
        tokens, pre_tokens = encoder.locate(text)
        for index in pre_tokens[1:]:
            modified_text = text[: tokens[index, 0] + 1] + make_fuzz_text(seed + 1, 3)
            assert (
                library_ids(modified_text, PIECE_TOKENIZER)[:index]
                == tokens[:index, 2].tolist()
            )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("word_counts", queries.TOKENIZER),
        ("byte_counts", BYTE_TOKENIZER),
        ("piece_counts", PIECE_TOKENIZER),
    ],
)
def test_chunked_counts_match_full_text_counts(found, job, name):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, name)))
        for doc_id, text in ROWS
    ]
    assert same_rows((row[:3] for row in found[job]), expected)
    assert max(row.n_chunks for row in found[job]) > 50


def test_chunk_overlaps_widen_only_when_needed(found):
    chunk_counts = {
        dict(ROWS)[row.doc_id]: row.n_chunks for row in found["word_counts"]
    }
    assert max(chunk_counts.values()) > 500
    assert chunk_counts["x" * 5000] == chunk_counts["one"] == 1


def test_counts_tokens_in_fixture_documents(found):
    counts = (
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in read_fixture_texts()
    )
    assert same_rows(
        (row[:4] for row in found["shared_counts"]),
        ((*row, row[2] > 2048) for row in counts),
    )


def count_tokens_per_sequence(pieces: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


def test_every_row_can_be_reconstructed_from_packed_sequences(found):
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in found["sequences"]
    }
    assert {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    } == count_tokens_per_sequence(found["pieces"])
    assert max(map(len, sequences.values())) == SMALL_LAYOUT.capacity
    restored = defaultdict(list)
    for piece in sorted(found["pieces"], key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id, piece.row_id])
        restored[piece.doc_id, piece.row_id] += sequences[piece.sequence_id][
            piece.offset :
        ][: piece.length]
    expected = (
        (doc_id, *library_ids(text), SMALL_LAYOUT.end_id) for doc_id, text in ROWS
    )
    assert same_rows(
        ((doc_id, *ids) for (doc_id, _), ids in restored.items()), expected
    )


def test_packs_fixture_documents(found):
    ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in read_fixture_texts()
    }
    for piece in found["shared_pieces"]:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = count_tokens_per_sequence(found["shared_pieces"]).values()
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids.values()))
        > 2048 * (len(sequence_lengths) - 1)
        and max(sequence_lengths) == 2048
    )


def test_empty_tables(found):
    assert found["no_counts"] == found["no_pieces"] == []


def test_packing_prefers_lowest_cost_sequence_over_least_full():
    pieces = plan_balanced_packing(
        [3, 5, 3, 2], Layout(capacity=10, attention_weight=1.0)
    )
    assert pieces == [
        Piece(1, 0, 5, 0, 0),
        Piece(0, 0, 3, 1, 0),
        Piece(2, 0, 3, 1, 3),
        Piece(3, 0, 2, 1, 6),
    ]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    layout = Layout()
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 3000).astype(int) + 1
    _, _, piece_lengths, sequence_ids, _ = np.array(
        plan_balanced_packing(lengths.tolist(), layout)
    ).T
    split_points = np.union1d(
        lengths.cumsum(), np.arange(0, lengths.sum(), layout.capacity)
    )
    sequential_costs = np.bincount(
        split_points[:-1] // layout.capacity, layout.cost(np.diff(split_points))
    )[:-1]
    assert (
        np.bincount(sequence_ids, layout.cost(piece_lengths)).std()
        < sequential_costs.std()
    )
    assert len(piece_lengths) < len(split_points)
