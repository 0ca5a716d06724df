"""Batch tokenization that produces the same token ids as the `tokenizers` or `sentencepiece` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from larder.llm.batches import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    cache_per_worker,
    find_run_starts,
)
from larder.llm.words import split_words

MAX_CACHED_WORDS = 1_500_000

# Pipeline of a lowercasing BPE with end-of-word markers. These steps drop whitespace and never cross it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters: the steps above only lowercase them and never split a run of them.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return as_lists(
        lists.flatten(),
        np.diff(
            lengths_to_offsets(list_lengths(lists))[lengths_to_offsets(group_sizes)]
        ),
    )


class TokenSpans(NamedTuple):
    """A text's `tokens` as (start, end, id) rows, and the index of the first token of each pre-token.

    A pre-token is a span of text whose boundaries the tokenizer never merges across.
    """

    tokens: np.ndarray
    pre_tokens: np.ndarray

    @classmethod
    def of(
        cls,
        offsets: list[tuple[int, int]],
        ids: list[int],
        pre_tokens: np.ndarray | list[int],
    ) -> TokenSpans:
        """Build spans from token ids and their code point offsets."""
        tokens = np.column_stack(
            [np.array(offsets, np.int64).reshape(-1, 2), np.array(ids, np.int64)]
        )
        return cls(tokens, np.asarray(pre_tokens, np.int64))


class TextEncoder(Protocol):
    """Encodes texts without added special tokens, truncation or padding."""

    longest_special: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""

    def locate(self, text: str) -> TokenSpans:
        """Return the tokens of a single text with their offsets."""


class SentencePieceEncoder:
    """Encoder for a `sentencepiece` model. The model has no pre-tokenizer, but it only merges characters
    that are adjacent in one of its pieces, so any other character pair marks a pre-token boundary.
    """

    longest_special = 0

    def __init__(self, model_proto: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            self._model.is_byte,
            self._model.is_control,
            self._model.is_unknown,
        )
        self._spellings = [
            (
                ""
                if any(check(token_id) for check in special_checks)
                else self._model.id_to_piece(token_id)
            )
            for token_id in range(self._model.vocab_size())
        ]
        self._joinable = {
            left + right for piece in self._spellings for left, right in pairwise(piece)
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(
            [
                np.array(self._model.encode(text), np.int32)
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )

    def locate(self, text: str) -> TokenSpans:
        """Return the tokens of a single text with their offsets."""
        encoding = self._model.encode_as_offset_mapping(text)
        offsets = encoding["offsets"]
        ids = encoding["ids"]
        piece_pairs = pairwise(self._spellings[token_id] for token_id in ids)
        # When a character falls back to byte tokens, only the last one has a non-empty span.
        boundaries = [
            index
            for index, ((start, end), (left, right)) in enumerate(
                zip(offsets, piece_pairs), 1
            )
            if start < end and left[-1:] + right[:1] not in self._joinable
        ]
        return TokenSpans.of(offsets, ids, [0, *boundaries] if ids else [])


class JsonEncoder:
    """Encoder for a `tokenizers` JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        ids = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(text_ids, np.int32) for text_ids in ids], _TOKEN_IDS_TYPE
        )

    def locate(self, text: str) -> TokenSpans:
        """Return the tokens of a single text with their offsets."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return TokenSpans.of(
            encoding.offsets, encoding.ids, find_run_starts(np.array(encoding.word_ids))
        )


class WordCachingEncoder(JsonEncoder):
    """Encoder that caches token ids per word, for tokenizers that encode each word independently.

    Words repeat often enough that this is several times faster. Cache eviction does not affect results.
    """

    def __init__(self, tokenizer_json: str) -> None:
        JsonEncoder.__init__(self, tokenizer_json)
        pre_tokenizers = tokenizers.pre_tokenizers
        self._merges_only = tokenizers.Tokenizer(self.tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = split_words(texts)
        vocabulary = words.vocabulary
        # Encode 'Word,' as 'word' followed by ',', which needs far fewer cache entries.
        stems = pc.ascii_rtrim(vocabulary, string.punctuation)
        suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
        can_split = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(vocabulary),
        )
        parts = [
            pc.if_else(can_split, pc.utf8_lower(stems), vocabulary),
            pc.if_else(can_split, suffixes, ""),
        ]
        encoded_parts = pa.concat_arrays(parts).dictionary_encode()
        slots = self._remember(encoded_parts.dictionary)[
            encoded_parts.indices.to_numpy()
        ]
        ids_per_word = _concat_lists(
            self._ids.take(slots.reshape(2, -1).T.ravel()), np.full(len(vocabulary), 2)
        )
        return _concat_lists(ids_per_word.take(words.codes), words.counts)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > MAX_CACHED_WORDS:
            # Frequent words are cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: MAX_CACHED_WORDS // 2],
                self._ids[: MAX_CACHED_WORDS // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        letters_only = pc.and_(
            pc.equal(pc.utf8_ltrim(words, _LETTERS), ""), pc.not_equal(words, "")
        )
        is_alpha = letters_only.to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((slots < 0) & is_alpha)
        other_misses = np.flatnonzero((slots < 0) & ~is_alpha)
        misses = np.concatenate([alpha_misses, other_misses])
        new_ids = [
            self._encode_letters(words.take(alpha_misses)),
            JsonEncoder.encode(self, words.take(other_misses)),
        ]
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return slots

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode lowercase alphabetic words, which need no normalization and have one end-of-word token each."""
        lines = [" ".join(batch) for batch in batched(words.to_pylist(), 200)]
        encodings = self._merges_only.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return as_lists(ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1))


def build_encoder(tokenizer_json: str) -> TextEncoder:
    """Build the fastest encoder that exactly reproduces the given tokenizer's output."""
    config = json.loads(tokenizer_json)
    can_cache_words = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix") == "</w>"
        and not config["model"].get("dropout")
        and all(
            token["content"] in ("<|startoftext|>", "<|endoftext|>")
            for token in config["added_tokens"]
        )
    )
    return (
        WordCachingEncoder(tokenizer_json)
        if can_cache_words
        else JsonEncoder(tokenizer_json)
    )


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return a per-worker encoder getter for a `.json` or `.model` file. Only the driver needs the file."""
    if path.endswith(".model"):
        return cache_per_worker(
            spark, partial(SentencePieceEncoder, Path(path).read_bytes())
        )
    return cache_per_worker(
        spark, partial(build_encoder, Path(path).read_text(encoding="utf-8"))
    )
