"""Pack token ids of documents into training sequences of a fixed window.

Documents longer than the window give full windows first; what is left of each document has one of few
lengths. Combinations of such lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the histogram of lengths. Repeats
are rounded to what is there. What remains is laid end to end and cut at the windows' borders, so only
these documents are cut more than their length demands.

The driver sees the histogram, at most one row for each length. Which document goes where follows from
its number among those of its length, so placing needs no group of documents in one task.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bpe import BYTE_CHARS, WHITE_SPACE
from strata.llm.storage import slices, stored

#: Combinations for each longest length, repeats of it in one, and sweeps of the least-squares solver.
COMBINATIONS, DEEPEST, SWEEPS = 12, 24, 20
#: Characters of words remembered in each Python worker.
REMEMBERED = 10_000_000
# A text is cut at white space, and where letters of the Latin script or ASCII signs end and the
# tokenizer would cut too. Apostrophes stay with what follows them. U+0130 becomes two characters in
# lower case, so it doesn't count as a letter here.
_LATIN, _SIGNS = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"!-&(-@\[-`{-~"
_WORD = re.compile(f"[{_LATIN}]+")
_WORDS = re.compile(rf"[{_LATIN}]+(?=['{WHITE_SPACE}{_SIGNS}]|\Z)|[{_SIGNS}]+(?=[{WHITE_SPACE}{_LATIN}]|\Z)|[^{WHITE_SPACE}]+")
_ANY_WORDS = re.compile(f"[^{WHITE_SPACE}]+")


def read_word_tokenizer(path: str) -> str:
    """The definition of a tokenizer that drops white space, so that words can be encoded one by one."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    cut = json.loads(definition)["pre_tokenizer"] or {}
    cut = cut.get("pretokenizers", [cut])[0]
    if cut.get("type") != "Split" or cut["behavior"] != "Removed" or not cut["invert"] or r"[^\s" not in cut["pattern"]["Regex"]:
        raise ValueError(f"{path} is not a tokenizer that drops white space")
    return definition


class WordTokenizer(dict):
    """An encoder of texts; as a dictionary, the ids of the words met so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"\b\B")
        self.characters = 0

    def __missing__(self, word: str) -> bytes:
        if _WORD.fullmatch(word):  # lower case and bytes are all that the library would change
            ids = [t.id for t in self.model.tokenize(word.lower().encode().decode("latin-1").translate(BYTE_CHARS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self.characters += len(word)
        if self.characters > REMEMBERED:
            self.clear()
            self.characters = len(word)
        coded = self[word] = np.array(ids, dtype="<u4").tobytes()
        return coded

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each, as the tokenizers library gives them; strings of special
        tokens become those tokens."""
        words = _ANY_WORDS if self.special.search(text) else _WORDS
        return b"".join(map(self.__getitem__, words.findall(text)))


@functools.lru_cache(maxsize=1)
def _loaded(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def cut_documents(df: DataFrame, definition: str, window: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Every document's ids and ``end_id`` in pieces: full windows and what is left. A piece's ``nth`` is
    its number among the pieces of its length from the same task, the ``part``."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _loaded(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in slices(batches):
            coded = [tokenizer.encode(x or "") + end for x in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in coded], dtype=np.int64)
            many = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), many)
            start = window * (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many))
            length = np.minimum(window, sizes[doc] - start)
            order = np.argsort(length, kind="stable")
            nth = np.empty_like(length)
            nth[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=window + 1)
            ids = [coded[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(sizes[doc]), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                 pa.array(np.full(len(doc), part)), pa.array(nth)],
                names=["doc_id", "doc_tokens", "start", "length", "token_ids", "part", "nth"])

    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, doc_tokens long, start long, length long, token_ids binary, part long, nth long")


def combinations(histogram: np.ndarray) -> list[dict[int, int]]:
    """Length combinations that fill the window, as how often each length occurs: the longest and a
    second one, both repeated, and a third. For each longest length a few are taken from all over the
    range, so that every length has some.

    ``histogram`` holds a count for each length up to the window."""
    window = len(histogram) - 1
    have = np.flatnonzero(histogram[:window])
    out = []
    for k, a in enumerate(have.tolist()):
        found = []
        most = min(DEEPEST, window // a, int(histogram[a]))
        for i in range(most, max(0, most - 3), -1):
            rest = window - i * a
            if rest == 0:
                out.append({a: i})
                continue
            for j in range(1, 4):
                b = have[np.searchsorted(have, max(1, (rest - a + j) // j)) : k]
                b = b[(b * j <= rest) & (histogram[b] >= j)]
                if not len(b):
                    continue
                c = rest - b * j
                fits = (c < a) & (c != b) & ((c == 0) | (histogram[c] > 0))
                found.append(np.stack([np.full(fits.sum(), i), b[fits], np.full(fits.sum(), j), c[fits]], axis=1))
        found = np.concatenate(found or [np.zeros((0, 4), dtype=np.int64)])
        for i, b, j, c in found[np.unique(np.linspace(0, len(found) - 1, min(COMBINATIONS, len(found))).astype(int))].tolist():
            out.append({a: i, b: j} | ({c: 1} if c else {}))
    return out


def solve_repeats(combos: list[dict[int, int]], histogram: np.ndarray) -> list[float]:
    """How often to repeat each combination: the non-negative numbers for which the lengths used differ
    least from the histogram, by squares. Solved for one combination at a time, in sweeps."""
    left = histogram.astype(np.float64).tolist()
    columns = [(tuple(c.items()), sum(n * n for n in c.values())) for c in combos]
    repeats = [0.0] * len(combos)
    for _ in range(SWEEPS):
        for k, (parts, norm) in enumerate(columns):
            step = max(-repeats[k], sum(n * left[length] for length, n in parts) / norm)
            if step:
                repeats[k] += step
                for length, n in parts:
                    left[length] -= n * step
    return repeats


class Places(NamedTuple):
    """Where pieces go. Row i holds for pieces of ``length[i]`` from number ``first[i]`` on, in
    consecutive sequences from ``sequence[i]``, at ``offset[i]``. Pieces with a sequence of -1 lie end to
    end from position ``offset[i]`` of the remainder, whose sequences begin at ``borders``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    #: Sequences before the remainder, positions in it up to which all windows are full, and the borders after.
    before: int
    full: int
    borders: np.ndarray


def plan_packing(histogram: np.ndarray) -> Places:
    """Places for all pieces, given how many there are of each length up to the window.

    The last tokens of the remainder form sequences whose lengths are powers of two."""
    window = len(histogram) - 1
    combos = combinations(histogram)
    repeats = solve_repeats(combos, histogram)
    left = histogram.astype(np.int64).copy()
    left[window] = 0
    rows, sequence = [(window, 0, 0, 0)], int(histogram[window])
    for whole in (True, False):  # as solved, rounded down; then whatever still fits
        for k in sorted(range(len(combos)), key=lambda k: -repeats[k]):
            most = min(int(left[length]) // n for length, n in combos[k].items())
            times = min(most, int(repeats[k])) if whole else most
            if not times:
                continue
            offset = 0
            for length, n in combos[k].items():
                for _ in range(n):
                    rows.append((length, int(histogram[length] - left[length]), sequence, offset))
                    left[length] -= times
                    offset += length
            sequence += times
    position = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        rows.append((length, int(histogram[length] - left[length]), -1, position))
        position += length * int(left[length])
    full, tail = position // window * window, position % window
    powers = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
    table = np.array(sorted(rows), dtype=np.int64)
    return Places(*table.T, before=sequence, full=full, borders=full + np.cumsum([0, *powers]))


def _cut_remainder(places: Places, window: int, position: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """A piece of the remainder as start and length within it, its sequence and the offset there."""
    at, end = position, position + length
    while at < end:
        if at < places.full:
            begin, until, sequence = at // window * window, at // window * window + window, at // window
        else:
            k = int(np.searchsorted(places.borders, at, side="right")) - 1
            begin, until, sequence = int(places.borders[k]), int(places.borders[k + 1]), places.full // window + k
        stop = min(end, until)
        yield at - position, stop - at, places.before + sequence, at - begin
        at = stop


def pack_sequences(df: DataFrame, definition: str, end_id: int, window: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of all documents, each followed by ``end_id``, packed into sequences of ``window`` ids.

    Per piece of a document: doc_id, start (the document's ids before it), length, token_ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset (its place there). Every
    id is in exactly one piece. All sequences are full but at most one for each power of two below the
    window. Null and empty texts have the end id alone; ids may be null or repeated, each row is a
    document. Other columns are not used; an empty table gives an empty result."""
    pieces = stored(cut_documents(df, definition, window, end_id, doc_id, text))
    parts = pieces.groupBy("length", "part").agg((F.max("nth") + 1).alias("n"))
    # A row for each task and length: the sizes of these tables decide how they meet the pieces.
    before = stored(parts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")))
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in before.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most a row for each length
        histogram[row.length] = row.n
    shared = df.sparkSession.sparkContext.broadcast(plan_packing(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        wide = 1 << 44  # more pieces than a corpus has
        keys = places.length * wide + places.first
        for batch in slices(batches, 4000):
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.searchsorted(keys, length * wide + number, side="right") - 1
            nth = number - places.first[row]
            loose = places.sequence[row] < 0
            source, start = np.flatnonzero(~loose), np.zeros(int((~loose).sum()), dtype=np.int64)
            fixed = np.stack([source, start, length[source], (places.sequence[row] + nth)[source], places.offset[row][source]], axis=1)
            cut = [(i, *piece) for i in np.flatnonzero(loose).tolist()
                   for piece in _cut_remainder(places, window, int(places.offset[row[i]] + nth[i] * length[i]), int(length[i]))]
            source, start, size, sequence, offset = np.concatenate([fixed, np.array(cut, dtype=np.int64).reshape(-1, 5)]).T
            ids = batch.column("token_ids").to_pylist()
            taken = batch.take(pa.array(source))
            yield pa.RecordBatch.from_arrays(
                [taken.column("doc_id"), pa.array(taken.column("start").to_numpy() + start), pa.array(size),
                 pa.array([ids[i][4 * a : 4 * (a + n)] for i, a, n in zip(source.tolist(), start.tolist(), size.tolist())], pa.binary()),
                 taken.column("doc_tokens"), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    numbered = pieces.join(before, ["length", "part"]).select("doc_id", "doc_tokens", "start", "length", "token_ids", (F.col("before") + F.col("nth")).alias("number"))
    placed = numbered.mapInArrow(place, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    return placed.withColumnRenamed("doc_id", doc_id)
