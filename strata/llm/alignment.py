"""Align the tokens of two tokenizers, and count which tokens correspond across a corpus.

Both tokenizers cut the same bytes. Where a token of each ends, a group ends; tokens of a group are
linked. Most groups are one token against one, so the byte ends of both are compared in stretches at the
current shift between their positions: probes double while all ends agree, and halve to find where they
part. The irregular group there is resolved token by token, and gives the next shift.

Documents are aligned in chunks. Spark counts in how many documents each pair of ids is linked; a chunk
then meets the counts of its own pairs only, so no table of all pairs is held anywhere.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.storage import slices, stored

#: Bytes of text in a chunk, unless one document has more.
CHUNK = 2_000_000
#: Bytes of ends compared first where a stretch may begin: eight tokens.
PROBE = 64
_NONE = np.zeros(0, dtype=np.int64)


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a sentencepiece model that puts a space before a text (b)."""

    def __init__(self, definition: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        own = json.loads(definition)
        merged = [x + y for x, y in own["merges"]]
        ids = [own["vocab"][token] for token in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of merged tokens are not in the order of their merges")
        as_bytes = lambda token: bytes(map(bpe.CHAR_BYTES.__getitem__, token))
        ranks = {as_bytes(token): own["vocab"][token] for token in [*bpe.CHAR_BYTES, *merged]}
        self.a = tiktoken.Encoding("own", pat_str=bpe.PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(t) for t in self.b_tokens])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text with a space before it on both sides. Null and empty texts, and those that
        b's ids don't stand for exactly, have none."""
        ids = self.b.encode(text) if text else []
        if ids and b"".join(map(self.b_tokens.__getitem__, ids)) == (" " + text).encode():
            return np.array(self.a.encode_ordinary(" " + text)), np.array(ids)
        return _NONE, _NONE


@functools.lru_cache(maxsize=1)
def _loaded(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each group has on either side, given where the tokens end, as 64-bit integers.
    The last ends must be equal."""
    a_raw, b_raw, a_ends, b_ends = a.tobytes(), b.tobytes(), memoryview(a), memoryview(b)
    i = j = 0  # in bytes, eight for each token
    inner_a: list[int] = []  # tokens that don't end a group
    inner_b: list[int] = []
    while i < len(a_raw):
        size = PROBE
        while a_raw[i : i + size] == b_raw[j : j + size] and i < len(a_raw):
            i, j, size = i + size, j + size, 2 * size
        while size > 8:
            size //= 2
            if a_raw[i : i + size] == b_raw[j : j + size]:
                i, j = i + size, j + size
        if i >= len(a_raw):
            break
        i, j = i // 8, j // 8
        x, y = a_ends[i], b_ends[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = a_ends[i]
            else:
                inner_b.append(j)
                j += 1
                y = b_ends[j]
        i, j = 8 * i + 8, 8 * j + 8
    return _sizes(len(a), inner_a), _sizes(len(b), inner_b)


def _sizes(tokens: int, inner: list[int]) -> np.ndarray:
    last = np.ones(tokens, dtype=bool)
    last[inner] = False
    return np.diff(np.flatnonzero(last), prepend=-1)


class Chunk(NamedTuple):
    """Aligned documents: how many tokens and groups each has, and their groups one after another, as
    places in a list of the different groups. Of those, the sizes and ids follow one another too."""

    doc_ids: list[int | None]
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    groups: np.ndarray
    places: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray


_BINARY = [f for f in Chunk._fields if f != "doc_ids"]
_CHUNKS = "chunk long, doc_ids array<long>, " + ", ".join(f"{f} binary" for f in _BINARY)


def _chunk(row: dict) -> Chunk:
    """A chunk from its stored row."""
    return Chunk(row["doc_ids"], *(_wide(row[f]) for f in _BINARY))


def _narrow(x: np.ndarray) -> bytes:
    """Numbers in as few bytes each as all of them fit in, compressed, after that size and their length."""
    width = np.min_scalar_type(int(x.max(initial=0))).itemsize
    raw = x.astype(f"<u{width}").tobytes()
    return bytes([width]) + len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _wide(packed: bytes) -> np.ndarray:
    raw = pa.decompress(packed[9:], int.from_bytes(packed[1:9], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(raw, dtype=f"<u{packed[0]}").astype(np.int64)


def align_chunk(ids: list, texts: list[str | None], tokenizers: TokenizerPair) -> Chunk:
    """Encode and align texts."""
    known: dict[tuple[bytes, bytes], int] = {}
    sizes, places = [], []
    for text in texts:
        a, b = tokenizers.encode(text)
        a_sizes, b_sizes = align_ends(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
        sizes.append((len(a), len(b), len(a_sizes)))
        a_raw, b_raw, i, j = a.tobytes(), b.tobytes(), 0, 0
        for k, m in zip((8 * np.cumsum(a_sizes)).tolist(), (8 * np.cumsum(b_sizes)).tolist()):
            places.append(known.setdefault((a_raw[i:k], b_raw[j:m]), len(known)))
            i, j = k, m
    sides = [[np.frombuffer(group[side], dtype=np.int64) for group in known] for side in (0, 1)]
    return Chunk(ids, *np.array(sizes, dtype=np.int64).reshape(-1, 3).T, np.array(places, dtype=np.int64),
                 *(np.array([len(x) for x in side], dtype=np.int64) for side in sides), *(np.concatenate([_NONE, *side]) for side in sides))


def align_texts(df: DataFrame, definition: str, model: bytes, doc_id: str, text: str) -> DataFrame:
    """All documents aligned, as rows of chunks. ``definition`` is that of a byte-level BPE tokenizer,
    ``model`` a sentencepiece model that puts a space before a text."""
    shared = df.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, 2000):
            before = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(before // CHUNK)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                part = batch.slice(lo, hi - lo)
                chunk = align_chunk(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), tokenizers)
                row = {"chunk": number, "doc_ids": chunk.doc_ids} | {f: _narrow(getattr(chunk, f)) for f in _BINARY}
                yield pa.RecordBatch.from_arrays([pa.array([row[c]], t) for c, t in _chunk_types()], names=[c for c, _ in _chunk_types()])
                number += 1

    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(align, _CHUNKS)


def _chunk_types() -> list[tuple[str, pa.DataType]]:
    return [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((f, pa.binary()) for f in _BINARY)]


class Links(NamedTuple):
    """Linked ids of a chunk's different groups: the group, the pair as one number, and how often."""

    group: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def group_links(chunk: Chunk) -> Links:
    """All links, by group. Repeated ids of a group are counted, not written out."""
    sides = []
    for ids, sizes in ((chunk.a_ids, chunk.a_sizes), (chunk.b_ids, chunk.b_sizes)):
        keys, times = np.unique((np.repeat(np.arange(len(sizes)), sizes) << 32) | ids, return_counts=True)
        sides.append((keys >> 32, keys & 0xFFFFFFFF, times))
    (group, a_ids, a_times), (b_group, b_ids, b_times) = sides
    first = np.searchsorted(b_group, group)
    many = np.searchsorted(b_group, group, side="right") - first
    left = np.repeat(np.arange(len(group)), many)
    right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many - first, many)
    return Links(group[left], (a_ids[left] << 32) | b_ids[right], a_times[left] * b_times[right])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk the documents that hold each pair."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _chunk(row)
            links = group_links(chunk)
            # The groups of each document once, then the pairs of each document once.
            n = max(1, len(chunk.a_sizes))
            held = pc.unique(pa.array(np.repeat(np.arange(len(chunk.groups)), chunk.groups) * n + chunk.places)).to_numpy()
            doc, group = held // n, held % n
            first = np.searchsorted(links.group, group)
            many = np.searchsorted(links.group, group, side="right") - first
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first, many)
            pairs, which = np.unique(links.pair, return_inverse=True)
            once = pc.unique(pa.array(np.repeat(doc, many) * max(1, len(pairs)) + which[at])).to_numpy()
            docs = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), row["chunk"])), pa.array(pairs), pa.array(docs)], names=["chunk", "pair", "docs"])


def spell_groups(chunk: Chunk) -> list[str]:
    """Each of the different groups as ``a1,a2|b1``: ids of both sides in order."""
    sides = []
    for ids, sizes in ((chunk.a_ids, chunk.a_sizes), (chunk.b_ids, chunk.b_sizes)):
        ids, ends = list(map(str, ids.tolist())), np.cumsum(sizes).tolist()
        sides.append([",".join(ids[i:k]) for i, k in zip([0, *ends], ends)])
    return list(map("|".join, zip(*sides)))


_RATED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _rate(chunks: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of one chunk with the counts of their links."""
    chunk = _chunk(chunks.to_pylist()[0])
    links = group_links(chunk)
    docs, best = (counts.column(c).to_numpy() for c in ("count", "best"))
    at = pc.index_in(pa.array(links.pair), counts.column("pair").combine_chunks()).to_numpy()
    ends = np.concatenate([[0], np.cumsum(chunk.groups)])

    def added(values: np.ndarray) -> np.ndarray:
        """Values of links added up by group and then by document."""
        by_link = np.concatenate([[0], np.cumsum(values)])
        of_group = np.diff(by_link[np.searchsorted(links.group, np.arange(len(chunk.a_sizes) + 1))])
        return np.diff(np.concatenate([[0], np.cumsum(of_group[chunk.places])])[ends])

    texts, places = spell_groups(chunk), chunk.places.tolist()
    spelled = [";".join(map(texts.__getitem__, places[i:k])) for i, k in zip(ends.tolist(), ends[1:].tolist())]
    return pa.table({"doc_id": pa.array(chunk.doc_ids, pa.int64()), "n_a": chunk.a_tokens, "n_b": chunk.b_tokens, "n_groups": chunk.groups,
                     "n_links": added(links.times), "n_best": added(links.times * (docs[at] == best[at])), "count_sum": added(links.times * docs[at]),
                     "groups": pa.array(spelled, pa.string())})


def align_tokenizers(df: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (a) and a sentencepiece model (b) correspond in each
    document, and how usual that is in all of them.

    Per document: its id; n_a and n_b (tokens); n_groups; n_links (linked pairs of tokens); n_best (links
    whose pair is in as many documents as any pair of its a id); count_sum (documents that hold the
    pair, added up over links); and groups (ids as ``a1,a2|b1;a3|b2``). Texts are encoded with a space
    before them, strings of special tokens as ordinary text. Null and empty texts, and texts with
    characters that the model changes, have no tokens. Ids may be null or repeated; each row is a
    document. Other columns are not used; an empty table gives an empty result."""
    chunks = stored(align_texts(df, definition, model, doc_id, text))
    pairs = stored(chunks.mapInArrow(_count_pairs, "chunk long, pair long, docs long"))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    # An a id has at most as many pairs as the model has pieces.
    best = counts.withColumn("best", F.max("count").over(Window.partitionBy(F.shiftright("pair", 32))))
    known = pairs.select("chunk", "pair").join(best, "pair")
    rated = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_rate, _RATED)
    return rated.withColumnRenamed("doc_id", doc_id)
