"""Vectorized reassembly of TSV records whose quoted fields span multiple lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A quote that is still open after this many bytes is treated as unterminated.
MAX_QUOTED_BYTES = 256 << 20

_QUOTED = '(?:[^"]|"")*'
_FIELDS = rf'(?:(?:"{_QUOTED}")?(?:[^"\t][^\t]*)?\t)*'
_OPENS_QUOTE_PATTERN = rf'\A{_FIELDS}"{_QUOTED}\z'
# The next two patterns apply to lines that start inside a quoted field.
_CONTINUES_QUOTE_PATTERN = rf'\A{_QUOTED}(?:"\t{_FIELDS}"{_QUOTED})?\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED}"(?:\t|\r?\z)'


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _find_record_starts(
    lines: pa.Array, opens_quote: np.ndarray, more_follow: bool
) -> np.ndarray:
    """Return a mask of the lines that start a record, truncated where more input is needed to decide."""
    is_start = np.ones(len(lines), bool)
    open_indices = np.flatnonzero(opens_quote).tolist()
    if open_indices:
        end_indices = np.flatnonzero(~_matches(lines, _CONTINUES_QUOTE_PATTERN))
        closes_quote = _matches(lines.take(end_indices), _CLOSES_QUOTE_PATTERN)
        for open_index, end_pos in zip(
            open_indices, np.searchsorted(end_indices, open_indices, "right")
        ):
            if not is_start[open_index]:
                continue
            if end_pos < len(end_indices):
                is_start[open_index + 1 : end_indices[end_pos] + 1] = not closes_quote[
                    end_pos
                ]
            elif more_follow and lines[open_index:].nbytes <= MAX_QUOTED_BYTES:
                return is_start[:open_index]
    return is_start


def join_quoted_lines(chunks: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield `(record_bytes, open_quote)` batches from consecutive, non-empty chunks of one file's lines.

    An opening quote is treated as unterminated unless the next unescaped quote ends a field. Its line is
    then emitted as a separate record flagged `open_quote`, so subsequent records are not merged into it.
    """
    buffered_lines = empty_chunk = pa.array([], pa.binary())
    for chunk in chain(chunks, [empty_chunk]):
        lines = (
            pa.concat_arrays([buffered_lines, chunk]) if len(buffered_lines) else chunk
        )
        opens_quote = _matches(lines, _OPENS_QUOTE_PATTERN)
        is_start = _find_record_starts(lines, opens_quote, more_follow=len(chunk) > 0)
        offsets = np.append(np.flatnonzero(is_start), len(is_start))
        buffered_lines = lines[len(is_start) :]
        if len(is_start):
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets.astype(np.int32), lines),
                pa.scalar(b"\n"),
            )
            yield pa.record_batch(
                {
                    "record_bytes": records,
                    "open_quote": opens_quote[offsets[:-1]] & (np.diff(offsets) == 1),
                }
            )
