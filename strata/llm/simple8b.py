"""Simple-8b coding of integers into 64-bit words, vectorised over blocks.

A word holds a four-bit selector and as many of the next integers as fit in 60 bits at one width.
Blocks of 1,024 integers are coded side by side, one word of each at a time; offsets say where each
block's words begin. Integers of more than 60 bits are escapes: their word points into a side list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Integers in a word and their width in bits, by selector; the last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14
_SPAN = BLOCK + 60


class Packed(NamedTuple):
    """Coded integers: ``words``, where each block begins in them, the escaped integers, how many."""

    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray
    size: int


def _padded(values: np.ndarray) -> np.ndarray:
    """One row for each block, with zeros after it."""
    rows = -(-len(values) // BLOCK)
    out = np.zeros((rows, _SPAN), dtype=values.dtype)
    whole = len(values) // BLOCK
    out[:whole, :BLOCK] = values[: whole * BLOCK].reshape(whole, BLOCK)
    if rows > whole:
        out[whole, : len(values) - whole * BLOCK] = values[whole * BLOCK :]
    return out


def _choices(values: np.ndarray) -> np.ndarray:
    """At each position the selector that packs the most integers from there on."""
    widest = {1: np.frexp(values.astype(np.float64))[1].astype(np.uint8)}
    best = np.where(widest[1] > 60, ESCAPE, ESCAPE - 1).astype(np.uint8)
    for selector in range(ESCAPE - 2, -1, -1):
        count, width = int(COUNTS[selector]), WIDTHS[selector]
        half = 1 << (count.bit_length() - 1)
        if half not in widest:
            last = widest[half // 2]
            widest[half] = np.maximum(last, np.pad(last[:, half // 2 :], ((0, 0), (0, half // 2))))
        near = widest[half]
        if count > half:
            near = np.maximum(near, np.pad(near[:, count - half :], ((0, 0), (0, count - half))))
        fits = near <= width
        if not fits[:, :BLOCK].any():
            break
        best[fits] = selector
    return best


def encode(values: np.ndarray) -> Packed:
    """Code unsigned integers of up to 64 bits; none give no words."""
    size = len(values)
    rows = _padded(np.asarray(values, dtype=np.uint64))
    best = _choices(rows).ravel()
    rows = rows.ravel()
    at = np.arange(0, len(rows), _SPAN)
    ends = at + np.minimum(BLOCK, size - np.arange(len(at)) * BLOCK)
    steps = []
    while (open_ := at < ends).any():
        steps.append(np.where(open_, at, -1))
        at = np.where(open_, at + COUNTS[best[np.minimum(at, len(best) - 1)]], at)
    starts = np.stack(steps, axis=1) if steps else np.zeros((0, 0), dtype=np.int64)
    blocks = np.concatenate([[0], np.cumsum((starts >= 0).sum(axis=1))]).astype(np.int32)
    starts = starts[starts >= 0]
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen != ESCAPE]):
        mine = np.flatnonzero(chosen == selector)
        packed = np.zeros(len(mine), dtype=np.uint64)
        for k in range(COUNTS[selector]):
            packed |= rows[starts[mine] + k] << np.uint64(k * WIDTHS[selector])
        words[mine] |= packed
    large = np.flatnonzero(chosen == ESCAPE)
    words[large] |= np.arange(len(large), dtype=np.uint64)
    return Packed(words, blocks, rows[starts[large]], size)


def decode(packed: Packed) -> np.ndarray:
    """The integers again."""
    words, blocks, escaped, size = packed
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(blocks))
    at = before - before[blocks[:-1]][block] + block * _SPAN if len(words) else before
    out = np.zeros((len(blocks) - 1) * _SPAN, dtype=np.uint64)
    for selector in np.unique(selectors):
        mine, width = np.flatnonzero(selectors == selector), int(WIDTHS[selector])
        held = words[mine]
        if selector == ESCAPE:
            out[at[mine]] = escaped[held & np.uint64((1 << 60) - 1)]
            continue
        for k in range(COUNTS[selector]):
            out[at[mine] + k] = (held >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out.reshape(-1, _SPAN)[:, :BLOCK].ravel()[:size]
