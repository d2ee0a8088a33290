"""Words of a text column as numpy arrays, with rolling hashes over them.

A word is a run of bytes other than the blank and the control characters tab
to carriage return, unless the caller names other bytes. Texts are never joined: no word and no window of words
crosses from one text into the next. All hashes are polynomials modulo 2^64
with an odd base (Rabin-Karp), so the hash of any stretch comes from two prefix
sums, followed by a finalizer that spreads them over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
SLICE_BYTES = 1 << 20
_codes = np.arange(256)
#: Bytes that belong to a word: all but blanks, or only letters and digits
#: (every byte of a character beyond ASCII counts as a letter).
VISIBLE = (_codes != 32) & ((_codes < 9) | (_codes > 13))
ALPHANUMERIC = (_codes >= 128) | np.isin(_codes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: byte positions, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array) -> pa.Array:
    """The column as 64-bit strings; NULL becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield low, high
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text begins."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, belongs: np.ndarray = VISIBLE) -> Words:
    """Find the words of every text of a slice."""
    data, offsets = text_bytes(texts)
    solid = belongs[data]
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def runs_of(sorted_values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the end of the last."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    changes = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.concatenate([[0], changes, [len(sorted_values)]])


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:length]


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, independent of its place."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, len(values)), dtype=np.uint64, out=sums[1:])
    shift = _power_table(pow(BASE, -1, 1 << 64), len(values) + 1)
    return spread((sums[end] - sums[start]) * shift[start])


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes."""
    return stretch_hashes(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end)


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width`` consecutive words within one text, and the index
    of each text's first window (one more entry than there are texts)."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[0], first[-1])
    start = np.flatnonzero(left >= width)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))])
    return stretch_hashes(hashes, start, start + width), bounds
