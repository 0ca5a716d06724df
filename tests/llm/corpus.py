"""Small test corpora. All texts, addresses and numbers are synthetic, including the low-quality samples."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm.queries import TOKENIZER
from larder.llm.tokenizer import get_tokenizer_path
from larder.runtime import run_concurrently
from larder.sources.inputs import input_path
from tests.builders import make_df, lower_size_limits
from tests.compare import tables_folder

_VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go hu ké la mo ne pö ra si".split(), repeat=3)
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row rows size copies score spans kept rule n_words n_tokens text_hash text_key task place node pool unit chance "
    "digest key class_id id vector buckets rank pattern action level _salt"
).split()


def prose(seed: int, length: int = 120) -> str:
    """Generate text from synthetic words, with three sentences per line."""
    words = random.Random(seed).choices(_VOCABULARY, k=length)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, length, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by appending symbols to each word or uppercasing it."""
    return " ".join(
        f"{word}###" if seed % 2 else word.upper() for word in prose(seed).split()
    )


LONG_TEXT = prose(1001, 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c\x1cd\x00e 😀 İΣ é",
    "x" * 5000,
    LONG_TEXT,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_reference_encoder(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def library_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return _load_reference_encoder(name)(text or "")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number the texts and edge cases from 0, then append a null-ID row and duplicates of the first row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, (None, prose(1002)), *rows[:1] * 14]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in _CONFLICTING_COLUMNS})


def make_documents_df(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame with a few partitions and extra columns that collide with internal column names."""
    return with_conflicting_columns(make_df(spark, schema, rows))


def read_fixture_rows(table: str) -> list[dict]:
    return pq.read_table(input_path(tables_folder("sf0.01"), table)).to_pylist()


def write_table(input_dir: Path, table: str, arrow_table: pa.Table) -> str:
    pq.write_table(arrow_table, input_path(str(input_dir), table))
    return str(input_dir)


def same_rows(actual, expected) -> bool:
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def collect_all(spark, large: bool = False, **jobs: Callable) -> dict[str, list]:
    """Run jobs concurrently and return their rows by name. `large` forces the code paths for large, skewed data."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        if large:
            lower_size_limits(monkeypatch)
        return dict(
            zip(
                jobs,
                run_concurrently(
                    spark, [lambda job=job: job().collect() for job in jobs.values()]
                ),
            )
        )
