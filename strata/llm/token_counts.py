"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where no token can cross, and the segments' characters and
tokens are summed up in a binary tree. An edit finds its segments from the top of the tree; only those
are encoded again, with a neighbour where the edit touches the cut, and the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.bpe import ByteBPE, loaded
from strata.llm.storage import slices, with_columns

#: Characters in a segment, at least, unless the text has no place to cut.
SEGMENT = 256
#: A space between two other characters always begins a pre-token.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Characters beside a cut that an edit must leave alone for the cut to hold.
_BEFORE, _AFTER = 1, 2


class CountTree:
    """Characters (column 0) and tokens (column 1): the root in row 1, the children of i in 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def of(cls, text: str, bpe: ByteBPE) -> CountTree:
        cuts, at = [0], SEGMENT
        while at < len(text) and (cut := _CUT.search(text, at)):
            cuts.append(cut.start())
            at = cut.start() + SEGMENT
        cuts.append(len(text))
        leaves = 1 << max(0, (len(cuts) - 2).bit_length())
        tree = cls(np.zeros((2 * leaves, 2), dtype=np.int64))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            tree.sums[leaves + i] = b - a, len(bpe.encode(text[a:b])) // 4
        for i in range(leaves - 1, 0, -1):
            tree.sums[i] = tree.sums[2 * i] + tree.sums[2 * i + 1]
        return tree

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def segment(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` and where it begins."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if at >= start + self.sums[i, 0] and self.sums[i + 1, 0]:
                start += int(self.sums[i, 0])
                i += 1
        return i - self.leaves, start

    def set(self, segment: int, characters: int, tokens: int) -> None:
        """Change a segment and the sums above it."""
        i = self.leaves + segment
        change = np.array([characters, tokens]) - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def edit(self, text: str, start: int, end: int, new: str, bpe: ByteBPE) -> tuple[str, int]:
        """Replace characters start to end of the tree's text; the new text, and how many characters
        were encoded for it."""
        first, begin = self.segment(max(0, start - _AFTER))
        last, final = self.segment(min(len(text), end + _BEFORE))
        stop = final + int(self.sums[self.leaves + last, 0])
        region = text[begin:start] + new + text[end:stop]
        self.set(first, len(region), len(bpe.encode(region)) // 4)
        for other in range(first + 1, last + 1):
            self.set(other, 0, 0)
        return text[:start] + new + text[end:], len(region)


def count_tokens(df: DataFrame, definition: str, text: str = "text", tree: str = "count_tree") -> DataFrame:
    """``df`` with n_tokens of every whole text and the tree behind it, as a binary column. Null and
    empty texts have no tokens. New columns replace those of the same name."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            trees = [CountTree.of(x or "", bpe) for x in batch.column(text).to_pylist()]
            yield with_columns(batch, {"n_tokens": pa.array([t.tokens for t in trees], pa.int64()),
                                       tree: pa.array([t.sums.tobytes() for t in trees], pa.binary())})

    schema = T.StructType([f for f in df.schema if f.name not in ("n_tokens", tree)])
    return df.mapInArrow(count, schema.add("n_tokens", T.LongType()).add(tree, T.BinaryType()))


def apply_edits(df: DataFrame, definition: str, text: str = "text", edits: str = "edits", tree: str = "count_tree") -> DataFrame:
    """``df`` with its edits applied to the text and tree, and with n_tokens and n_encoded (characters
    encoded again) after them.

    ``edits`` is an array of structs with start, end (code points of the text as it was) and text,
    ordered and not overlapping; null or none leave the row as it is."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            new = {text: [], tree: [], "n_tokens": [], "n_encoded": []}
            for body, changes, sums in zip(*(batch.column(c).to_pylist() for c in (text, edits, tree))):
                counts, encoded = CountTree(np.frombuffer(sums, dtype=np.int64).reshape(-1, 2).copy()), 0
                for change in reversed(changes or []):  # from the end, so that earlier positions hold
                    body, n = counts.edit(body or "", change["start"], change["end"], change["text"] or "", bpe)
                    encoded += n
                for column, value in zip(new.values(), (body, counts.sums.tobytes(), counts.tokens, encoded)):
                    column.append(value)
            types = (pa.string(), pa.binary(), pa.int64(), pa.int64())
            yield with_columns(batch, {name: pa.array(values, kind) for (name, values), kind in zip(new.items(), types)})

    schema = T.StructType([f for f in df.schema if f.name not in (text, tree, "n_tokens", "n_encoded")])
    return df.mapInArrow(apply, schema.add(text, T.StringType()).add(tree, T.BinaryType()).add("n_tokens", T.LongType()).add("n_encoded", T.LongType()))
