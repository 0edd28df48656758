"""Byte-level BPE encoding and decoding with the tokenizers library.

The library's model works on characters that stand for bytes. A text is cut into pre-tokens, each is
mapped byte by byte to those characters and merged by the library, and the result is remembered, as
most pre-tokens repeat. Ids travel as little-endian unsigned 32-bit integers in binary columns.
"""

from __future__ import annotations

import base64
import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.storage import slices, with_columns

#: How the vocabularies' authors cut texts before merging.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's White_Space characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pre-tokens remembered in each Python worker, and the longest of them.
REMEMBERED, LONGEST = 300_000, 48

# Printable Latin-1 characters stand for their own byte, the others for 256 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = dict(zip(_PRINTABLE, map(chr, _PRINTABLE))) | {
    b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}


def read_json(path: str, added_tokens: bool = False) -> str:
    """The definition of a byte-level BPE tokenizer file, checked to cut texts as this module does. With
    ``added_tokens``, strings of the file's added tokens have ids of their own wherever a text holds them,
    which is the library's default; else they are ordinary text."""
    with open(path, encoding="utf-8") as f:
        definition = json.load(f)
    cut = definition["pre_tokenizer"] or {}
    if definition["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or definition["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokens = definition.get("added_tokens") or [] if added_tokens else []
    added = {t["content"]: t["id"] for t in tokens}
    if any(t[option] for t in tokens for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    model = definition["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return json.dumps({"vocab": model["vocab"], "merges": merges, "whole": bool(model.get("ignore_merges")), "added": added})


def read_ranks(path: str) -> str:
    """The same from a file of base64 tokens and ranks. A token's merge is the last one that merging
    its own bytes by rank takes."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    chars = lambda token: "".join(map(BYTE_CHARS.__getitem__, token))
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, i = min((ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
            if best >= rank:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append([chars(parts[0]), chars(parts[1])])
    return json.dumps({"vocab": {chars(t): r for t, r in ranks.items()}, "merges": merges, "whole": True, "added": {}})


@functools.cache
def _pretokens() -> re.Pattern:
    """PRETOKEN for texts without characters beyond U+FFFF, where the built-in module is faster."""
    def ranges(kind: str) -> str:
        marks = np.array([False, *(unicodedata.category(chr(c))[0] == kind for c in range(0x10000)), False])
        edges = np.flatnonzero(marks[1:] != marks[:-1]).reshape(-1, 2).tolist()
        return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges)

    letters, numbers = ranges("L"), ranges("N")
    pattern = PRETOKEN.replace(r"[^\s\p{L}\p{N}]", f"[^{WHITE_SPACE}{letters}{numbers}]")
    pattern = pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return re.compile(pattern.replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]"))


_ANY_PRETOKENS = regex.compile(PRETOKEN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]"))


def pretokens(text: str) -> list[str]:
    """The pieces of a text within which merges happen."""
    simple = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return (_pretokens() if simple else _ANY_PRETOKENS).findall(text)


class ByteBPE(dict):
    """An encoder and decoder; as a dictionary, the ids of the pre-tokens met so far."""

    def __init__(self, definition: str):
        from tokenizers import models

        super().__init__()
        own = json.loads(definition)
        self.model = models.BPE(own["vocab"], [tuple(m) for m in own["merges"]], ignore_merges=own["whole"])
        self.added = {text: np.array([i], dtype="<u4").tobytes() for text, i in own["added"].items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.tokens = [b""] * (max([*own["vocab"].values(), *own["added"].values()]) + 1)
        for token, i in own["vocab"].items():
            self.tokens[i] = bytes(CHAR_BYTES.get(c, 0) for c in token)
        for text, i in own["added"].items():
            self.tokens[i] = text.encode()
        self.sizes = np.array([len(t) for t in self.tokens])

    def __missing__(self, piece: str) -> bytes:
        mapped = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = np.array([t.id for t in self.model.tokenize(mapped)], dtype="<u4").tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each. Strings of added tokens, if it has any, are one token each."""
        if self.cut and self.cut.search(text):
            return b"".join(self.added.get(part) or b"".join(map(self.__getitem__, pretokens(part))) for part in self.cut.split(text))
        return b"".join(map(self.__getitem__, pretokens(text)))

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes; a character split over several tokens comes back whole."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> np.ndarray:
        """For each token the code point in which it begins."""
        sizes = self.sizes[np.frombuffer(ids, dtype="<u4")]
        leads = np.cumsum((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)
        return leads[np.cumsum(sizes) - sizes] - 1


@functools.lru_cache(maxsize=2)
def loaded(definition: str) -> ByteBPE:
    """One encoder for each vocabulary and Python worker."""
    return ByteBPE(definition)


def encode_texts(df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
                 offsets: str | None = None) -> DataFrame:
    """``df`` with the ids of every whole text as a binary column, and with ``offsets`` the code
    point in which each token begins. Null and empty texts have no tokens. New columns replace
    those of the same name."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            texts = [x or "" for x in batch.column(text).to_pylist()]
            coded = [bpe.encode(x) for x in texts]
            new = {ids: pa.array(coded, pa.binary())}
            if offsets:
                new[offsets] = pa.array([bpe.offsets(x, i) for x, i in zip(texts, coded)], pa.list_(pa.int64()))
            yield with_columns(batch, new)

    schema = T.StructType([f for f in df.schema if f.name not in (ids, offsets)]).add(ids, T.BinaryType())
    return df.mapInArrow(encode, schema.add(offsets, T.ArrayType(T.LongType())) if offsets else schema)


def decode_ids(df: DataFrame, definition: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for as a binary column; null ids give no bytes and
    an id outside the vocabulary fails the job."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            yield with_columns(batch, {decoded: pa.array([bpe.decode(x or b"") for x in batch.column(ids).to_pylist()], pa.binary())})

    return df.mapInArrow(decode, T.StructType([f for f in df.schema if f.name != decoded]).add(decoded, T.BinaryType()))
