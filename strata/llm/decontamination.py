"""Find benchmark passages in documents by a prefix-filtered set join.

A passage (window) is a run of consecutive words of a benchmark item. For a document to contain it
whole, it must contain its rarest word, so that word alone is the prefix to join on. Its position in
the window fixes where the passage would begin in the document; length and position must fit, and
then all words are compared. Rarity is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import slices, with_columns
from strata.llm.words import LETTERS_AND_DIGITS, hash_words

#: Bytes of benchmark text looked for in one go; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
_AT_ONCE = 1 << 18


class Lookup:
    """Positions of known 64-bit keys in an array, with a small table that drops most others first."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.near = np.zeros(1 << 20, dtype=bool)
        self.near[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` a key stands, and which."""
        at = np.flatnonzero(self.near[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        which = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[which] == hashes[at]
        return at[found], which[found]


class Windows(NamedTuple):
    """Item windows: the words (0 after the end), how many, and the item each belongs to."""

    words: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


def item_windows(texts: pa.Array, size: int) -> Windows:
    """All windows of ``size`` words; an item of fewer, but not none, is one window."""
    hashes, first = hash_words(texts, LETTERS_AND_DIGITS)
    hashes = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    counts = np.diff(first)
    each = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
    items = np.repeat(np.arange(len(counts)), each)
    starts = first[:-1][items] + np.arange(len(items)) - (np.cumsum(each) - each)[items]
    sizes = np.minimum(size, counts[items])
    words = hashes[starts[:, None] + np.arange(size)]
    words[np.arange(size) >= sizes[:, None]] = 0
    return Windows(words, sizes, items)


def word_counts(df: DataFrame, text: str, words: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``words`` occurs in all texts."""
    shared = df.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value)
        total = np.zeros(len(lookup.keys), dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(lookup.find(hash_words(batch.column(0), LETTERS_AND_DIGITS).hashes)[1], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["word", "n"])

    counted = df.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words), dtype=np.int64)
    for row in counted.toLocalIterator():  # a row for each benchmark word at most
        out[row.word] = row.n
    return out


class Prefixes:
    """Windows indexed by their rarest word."""

    def __init__(self, windows: Windows, words: np.ndarray, counts: np.ndarray):
        self.windows = windows
        width = windows.words.shape[1]
        known = np.minimum(np.searchsorted(words, windows.words), len(words) - 1)
        rarity = np.where(np.arange(width) < windows.sizes[:, None], counts[known], np.iinfo(np.int64).max)
        self.offset = rarity.argmin(axis=1)
        rarest = windows.words[np.arange(len(self.offset)), self.offset]
        self.lookup = Lookup(rarest)
        which = np.searchsorted(self.lookup.keys, rarest)
        self.order = np.argsort(which, kind="stable")
        self.first = np.searchsorted(which[self.order], np.arange(len(self.lookup.keys) + 1))

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows that occur in the documents, and where they begin."""
        at, which = self.lookup.find(hashes)
        many = np.diff(self.first)[which]
        steps = np.cumsum(many)
        lo = 0
        while lo < len(at):
            hi = max(lo + 1, int(np.searchsorted(steps, (steps[lo - 1] if lo else 0) + _AT_ONCE, side="right")))
            n = many[lo:hi]
            rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.order[np.repeat(self.first[which[lo:hi]], n) + rank]
            place = np.repeat(at[lo:hi], n)
            doc = np.searchsorted(first, place, side="right") - 1
            start = place - self.offset[window]
            sizes = self.windows.sizes[window]
            fits = (start >= first[doc]) & (start + sizes <= first[doc + 1])
            window, start, sizes = window[fits], start[fits], sizes[fits]
            same = np.ones(len(window), dtype=bool)
            for k in range(self.windows.words.shape[1]):
                inside = same & (k < sizes)
                same[inside] = hashes[start[inside] + k] == self.windows.words[window[inside], k]
            yield window[same], start[same]
            lo = hi


def _union(spans: list[int], more: np.ndarray) -> list[int]:
    """Sorted, disjoint spans, each as its start and end, of all given ones."""
    out: list[int] = []
    for a, b in sorted([*zip(spans[::2], spans[1::2]), *map(tuple, more.tolist())]):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


_ADDED = T.StructType().add("n_words", T.LongType()).add("hit_spans", T.ArrayType(T.LongType())).add("hit_items", T.ArrayType(T.LongType()))


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", size: int = 13) -> DataFrame:
    """``df`` with n_words, hit_spans (word positions covered by benchmark windows: start, end, start,
    end ...) and hit_items (ids of the items whose windows occur, null ids left out).

    Null and empty texts have no words. Items without words, and an empty benchmark, hit nothing;
    repeated items are listed once. Columns of ``df`` with the new names are replaced."""
    spark = df.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    out = df.drop(*_ADDED.names)
    schema = T.StructType([*out.schema, *_ADDED])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = item_windows(part.column("text"), size)
        words = np.unique(windows.words)
        prefixes = Prefixes(windows, words, word_counts(df, text, words)) if len(words) else None
        shared = spark.sparkContext.broadcast((prefixes, part.column("item").to_pylist()))

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            prefixes, ids = shared.value
            for batch in slices(batches):
                yield _marked(batch, text, prefixes, ids)

        out = out.mapInArrow(mark, schema)
    return out


def _marked(batch: pa.RecordBatch, text: str, prefixes: Prefixes | None, ids: list[int | None]) -> pa.RecordBatch:
    hashes, first = hash_words(batch.column(text), LETTERS_AND_DIGITS)
    known = "hit_spans" in batch.schema.names
    spans = batch.column("hit_spans").to_pylist() if known else [[] for _ in range(batch.num_rows)]
    items = batch.column("hit_items").to_pylist() if known else [[] for _ in range(batch.num_rows)]
    for window, start in prefixes.occurrences(hashes, first) if prefixes else ():
        doc = np.searchsorted(first, start, side="right") - 1
        begin = start - first[doc]
        for d in np.unique(doc).tolist():
            mine = doc == d
            spans[d] = _union(spans[d], np.unique(np.stack([begin[mine], begin[mine] + prefixes.windows.sizes[window[mine]]], axis=1), axis=0))
            found = {ids[i] for i in np.unique(prefixes.windows.items[window[mine]]).tolist()} - {None}
            items[d] = sorted(found.union(items[d]))
    longs = pa.list_(pa.int64())
    return with_columns(batch, {"n_words": pa.array(np.diff(first), pa.int64()), "hit_spans": pa.array(spans, longs), "hit_items": pa.array(items, longs)})


def n_hit(spans: str = "hit_spans"):
    """Words within the spans, as a column."""
    return F.expr(f"aggregate(transform({spans}, (x, i) -> if(i % 2 = 0, -x, x)), 0L, (a, x) -> a + x)")


def contaminated(share: int = 20):
    """Whether benchmark passages cover at least one word in ``share``, as a column."""
    return (n_hit() > 0) & (n_hit() * share >= F.col("n_words"))
