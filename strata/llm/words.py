"""Words and word shingles of Arrow text columns as 64-bit hashes.

The functions work on the column's UTF-8 bytes with numpy, so no Python string is made per word.
Words are maximal runs of the bytes a 256-entry table marks; A-Z count as a-z. Separators are
always ASCII, so a run never splits a multi-byte character. Two different words share a hash with
probability about 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time: keeps the working arrays in the processor's cache.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)

#: Separated by space, tab, line feed, vertical tab, form feed or carriage return.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and every non-ASCII character; ASCII punctuation separates.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Word hashes of a batch of texts; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text, in order."""
    data, offsets = text_buffers(column)
    data = _LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    tails = offsets[1:][offsets[1:] > 0] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
        if ends[j - 1] - starts[i] > BLOCK:
            hashes[i] = _long_word(data[starts[i] : ends[i]])
        else:
            base = starts[i]
            sums = np.zeros(ends[j - 1] - base + 1, dtype=np.uint64)
            np.cumsum((data[base : ends[j - 1]].astype(np.uint64) + np.uint64(1)) * _UP[: len(sums) - 1], out=sums[1:])
            hashes[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * _DOWN[starts[i:j] - base]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def _long_word(data: np.ndarray) -> np.uint64:
    """The same polynomial over a word longer than a block."""
    total, scale = 0, 1
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK].astype(np.uint64) + np.uint64(1)
        total += int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, BLOCK, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words; a shorter text is one shingle."""
    h, first = words
    rolled = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += h[k : k + len(rolled)] * _UP[k + 1]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            out.append(mix((h[a:b] * _UP[1 : b - a + 1]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(rolled[:0])
    return out
