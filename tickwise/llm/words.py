"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``),
with A-Z lower-cased on request.  The functions work on the buffers of an Arrow
text column, so no text becomes a Python string.  Words and windows are known
by 64-bit hashes: two different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of the texts ``first .. first + texts - 1`` of a column."""

    first: int
    texts: int
    data: np.ndarray    # bytes of all texts
    bounds: np.ndarray  # byte offset at which each text starts, and the end
    hash: np.ndarray    # one hash per word
    start: np.ndarray   # byte offset of each word
    end: np.ndarray
    count: np.ndarray   # words per text
    offset: np.ndarray  # index of each text's first word, and the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def words(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column, in blocks of whole texts of about ``block_bytes``.

    A null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts))
        data = everything[offsets[first]:offsets[last]]
        yield _words_of(first, data, offsets[first:last + 1] - offsets[first], lower)
        first = last


def _words_of(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = solid[inner]
    letters = data[solid]
    if lower:
        letters = _LOWER[letters]
    start = np.flatnonzero(begins)
    at = np.flatnonzero(begins[solid])  # where each word begins among the letters
    length = np.diff(np.append(at, len(letters)))
    if len(start):
        place = np.arange(len(letters)) - np.repeat(at, length)
        hashed = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * _powers(int(length.max()))[place], at)
        hashed = mix(hashed)
    else:
        hashed = np.zeros(0, np.uint64)
    offset = np.searchsorted(start, bounds)
    return Words(first, len(bounds) - 1, data, bounds, hashed, start, start + length, np.diff(offset), offset)


def window_hashes(hashed: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, in order; the last ``width - 1``
    entries of the input start no window."""
    n = max(0, len(hashed) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashed[k:k + n]
    return mix(out)


def shingle_sets(block: Words, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``width``-word shingles, as sorted hashes.  A text
    with fewer words has its whole word sequence as one; one without words, none."""
    windows = window_hashes(block.hash, width)
    for i in range(block.texts):
        lo, n = int(block.offset[i]), int(block.count[i])
        if n >= width:
            yield np.unique(windows[lo:lo + n - width + 1])
        elif n:
            yield window_hashes(block.hash[lo:lo + n], n)
        else:
            yield windows[:0]
