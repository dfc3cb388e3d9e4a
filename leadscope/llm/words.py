"""Words of whole Arrow text columns as numpy arrays: bounds, document numbers and 64-bit hashes, without a loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. These are
single bytes in UTF-8, so the bounds are found on the bytes of a whole column at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LINE_END = np.arange(256) == 0x0A
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20


def byte_values(seed: int) -> np.ndarray:
    """A random odd 64-bit value for each byte value."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of consecutive texts: byte bounds, and where each text's words begin (`first`, n + 1 entries)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes, worked out for about a million bytes at a time."""
        lengths = self.ends - self.starts
        out = np.zeros(len(lengths), np.uint64)
        if not len(lengths):
            return out
        values, base = byte_values(seed), powers(0xD6E8FEB86659FD93 + 2 * seed, int(lengths.max()))
        upto = np.cumsum(lengths)
        at = 0
        while at < len(lengths):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _CHUNK, "right")))
            size = lengths[at:to]
            begins = np.cumsum(size) - size
            place = np.arange(int(size.sum())) - np.repeat(begins, size)
            terms = values[self.data[np.repeat(self.starts[at:to], size) + place]] * base[place]
            out[at:to] = mix(np.add.reduceat(terms, begins) + size.astype(np.uint64) * _MULTIPLIER)
            at = to
        return out


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Find the words of every text; `lower` folds A-Z first, `breaks` marks the bytes between words."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    letter = ~breaks[data]
    before = np.zeros(len(data), bool)
    before[1:] = letter[:-1]
    inner = offsets[offsets < len(data)]
    before[inner] = False
    starts = np.flatnonzero(letter & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = letter[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(letter & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """A hash of every `size` consecutive word hashes, in order; windows may span texts (see `inside`)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    base = np.uint64(0xA0761D6478BD642F + 2 * seed)
    for k in range(size):
        out *= base
        out += words[k : k + n]
    return mix(out)


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of `size` words that stay within one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begins = np.cumsum(counts) - counts
    return np.repeat(first[:-1] - begins, counts) + np.arange(int(counts.sum()))


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked positions each text has."""
    upto = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=upto[1:])
    return np.diff(upto[offsets])


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    return split_words(column).counts
