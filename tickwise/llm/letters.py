"""Runs of letters of many texts at once, as Arrow arrays.

The functions work on the bytes of an Arrow text column, so no text and no occurrence of a
word becomes a Python string.  Only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 8 << 20
MERGE_ROWS = 400_000

_ASCII = np.zeros(256, dtype=bool)
_ASCII[65:91] = _ASCII[97:123] = True
_BEYOND_ASCII = _ASCII.copy()
_BEYOND_ASCII[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF


class Runs(NamedTuple):
    """The runs of the texts ``first .. first + len(bounds) - 2`` of a column."""

    first: int
    data: np.ndarray    # bytes of these texts
    bounds: np.ndarray  # byte offset at which each text starts, and the end
    words: pa.DictionaryArray
    start: np.ndarray   # byte offset of each run
    text: np.ndarray    # index of the text that each run is in


def letter_runs(texts: pa.Array, latin: bool) -> Iterator[Runs]:
    """Maximal runs of letters, in blocks of whole texts.  Letters are A-Z, a-z and U+00C0 to
    U+00FF with ``latin``, else A-Z, a-z and all beyond ASCII.  A null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(first + 1, last), len(texts))
        yield _runs_of(first, everything[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], latin)
        first = last


def _runs_of(first: int, data: np.ndarray, bounds: np.ndarray, latin: bool) -> Runs:
    if latin:
        lead = data == _LATIN_LEAD
        solid = _ASCII[data] | lead
        solid[1:] |= lead[:-1]
    else:
        solid = _BEYOND_ASCII[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = solid[inner]
    letters = _LOWER[data[solid]]
    at = np.append(np.flatnonzero(begins[solid]), len(letters))
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters))
    start = np.flatnonzero(begins)
    count = np.diff(np.searchsorted(start, bounds))
    return Runs(first, data, bounds, words.dictionary_encode(), start, np.repeat(np.arange(len(count)), count))


def summed(tables: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The other columns of all tables summed by ``keys``, with bounded memory: a sum that
    grows too large is handed on, so a key may come more than once."""
    def total(parts: list[pa.Table]) -> pa.Table:
        names = [n for n in parts[0].column_names if n not in keys]
        found = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([(n, "sum") for n in names])
        return found.select([*keys, *[f"{n}_sum" for n in names]]).rename_columns([*keys, *names])

    held: list[pa.Table] = []
    for part in tables:
        held.append(part)
        if sum(t.num_rows for t in held) > 2 * MERGE_ROWS:
            held = [total(held)]
            if held[0].num_rows > MERGE_ROWS:
                yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from total(held).to_batches(max_chunksize=50_000)
