"""Ranked lexical search: the best documents for each item by their shared terms.

A document's vector keeps only terms that some item has, the most frequent first, so vectors that
begin alike share a path of a tree. Every subtree knows the highest count of each of its terms and the
smallest length measure of its documents; together they bound the score of anything below. An item
walks the tree depth first, the most promising branch first, and leaves out branches that can't reach
its best documents so far.

Each task searches its own documents and passes on a few for each item. Scores are integers, so they
don't depend on the order of additions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.decontamination import Lookup
from strata.llm.storage import slices, stored
from strata.llm.words import LETTERS_AND_DIGITS, hash_words

#: Bytes of item text searched for in one go; more items take more passes over the vectors.
BLOCK_BYTES = 4_000_000
#: Documents scored together at the end of a path, and vector entries in one tree.
LEAF, TREE = 64, 2_000_000
#: Stands for a null id while ids are compared; such documents come last among equal ones.
_NO_ID = np.iinfo(np.int64).max


class Items(NamedTuple):
    """Items as their terms' places in the vocabulary, with the repeats of each."""

    words: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def item_terms(texts: pa.Array) -> Items:
    """The vocabulary of the items as sorted word hashes, and each item's terms."""
    hashes, first = hash_words(texts, LETTERS_AND_DIGITS)
    words, places = np.unique(hashes, return_inverse=True)
    counted = [np.unique(places[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    return Items(words, [t for t, _ in counted], [n for _, n in counted])


def term_vectors(df: DataFrame, words: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """Per document: id, n_terms (all its terms with repeats), and those among ``words`` with their counts."""
    shared = df.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value)
        for batch in slices(batches):
            hashes, first = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            at, which = lookup.find(hashes)
            doc = np.searchsorted(first, at, side="right") - 1
            pairs, counts = np.unique(doc * len(words) + which, return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(words)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % max(1, len(words)), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first), pa.int64()), *lists], names=["id", "n_terms", "terms", "counts"])

    texts = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(count, "id long, n_terms long, terms array<int>, counts array<int>")


def gain(count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight: more for a higher count and
    for a lower length measure."""
    return 1_000_000_000 * count // (1000 * count + 8 * measure)


class Vectors(NamedTuple):
    """Documents' terms and counts; document i has those from first[i] to first[i + 1]."""

    first: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    measures: np.ndarray
    ids: np.ndarray

    def rows(self, order: np.ndarray) -> Vectors:
        """The documents in another order."""
        sizes = np.diff(self.first)[order]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1][order] - first[:-1], sizes)
        return Vectors(first, self.terms[at], self.counts[at], self.measures[order], self.ids[order])


class Node(NamedTuple):
    """A subtree. Its parts are documents at the end of a path, else the subtrees below. For those,
    counts are the highest and measures the lowest within, so that their scores are upper bounds."""

    parts: Vectors
    gains: np.ndarray
    below: list[Node]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.parts.terms] * self.gains, self.parts.first[:-1])


def _node(parts: Vectors, below: list[Node]) -> Node:
    return Node(parts, gain(parts.counts, np.repeat(parts.measures, np.diff(parts.first))), below)


def _bounds(nodes: list[Node]) -> Vectors:
    """Each subtree as one row: its terms with their highest counts, and its lowest measure."""
    terms, counts = [], []
    for node in nodes:
        order = np.argsort(node.parts.terms, kind="stable")
        ordered = node.parts.terms[order]
        heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        terms.append(ordered[heads])
        counts.append(np.maximum.reduceat(node.parts.counts[order], heads))
    first = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
    return Vectors(first, np.concatenate(terms), np.concatenate(counts), np.array([n.parts.measures.min() for n in nodes]), np.arange(len(nodes)))


def build_tree(docs: Vectors) -> Node:
    """The tree of one or more documents, each with terms in ascending order."""
    spelled = docs.terms.astype(">u4").tobytes()
    paths = [spelled[4 * a : 4 * b] for a, b in zip(docs.first[:-1].tolist(), docs.first[1:].tolist())]
    docs = docs.rows(np.array(sorted(range(len(paths)), key=paths.__getitem__)))
    # Terms that a document shares with the one before it, counted from the first term.
    sizes = np.diff(docs.first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(doc)) - docs.first[doc]
    before = np.maximum(doc - 1, 0)
    same = (doc > 0) & (depth < sizes[before]) & (docs.terms[np.minimum(docs.first[before] + depth, len(doc) - 1)] == docs.terms)
    shared = np.minimum.reduceat(np.where(same, sizes[doc], depth), docs.first[:-1])

    # Subtrees are opened from the root down and then put together from the leaves up.
    spans, inner = [(0, len(sizes))], []
    for lo, hi in spans:
        cuts = []
        if hi - lo > LEAF:
            inside = shared[lo + 1 : hi]
            branches = [lo, *(np.flatnonzero(inside == inside.min()) + lo + 1).tolist(), hi]
            cuts = [lo]
            for a, b in zip(branches, branches[1:]):  # small branches next to each other go together
                if b - cuts[-1] > LEAF and a > cuts[-1]:
                    cuts.append(a)
            cuts.append(hi)
        inner.append(range(len(spans), len(spans) + max(0, len(cuts) - 1)))
        spans += zip(cuts, cuts[1:])
    nodes: list[Node | None] = [None] * len(spans)
    for i in range(len(spans) - 1, -1, -1):
        below = [nodes[k] for k in inner[i]]
        nodes[i] = _node(_bounds(below) if below else docs.rows(np.arange(*spans[i])), below)
    return nodes[0]


class Best(NamedTuple):
    """The highest-scoring documents so far, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def least(self, k: int) -> int:
        """The score that a further document needs."""
        return max(1, int(self.scores[k - 1])) if len(self.scores) >= k else 1

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])


def search_tree(root: Node, weights: np.ndarray, best: Best, k: int) -> Best:
    """``best`` with better documents of the tree, by the terms' weights."""
    open_ = [(_NO_ID, root)]
    while open_:
        bound, node = open_.pop()
        if bound < best.least(k):
            continue
        scores = node.scores(weights)
        good = np.flatnonzero(scores >= best.least(k))
        if node.below:
            open_ += [(int(scores[i]), node.below[i]) for i in good[np.argsort(scores[good], kind="stable")]]
        elif len(good):
            best = best.with_more(scores[good], node.parts.ids[good], k)
    return best


def _trees(batches: Iterator[pa.RecordBatch], place: np.ndarray, n_docs: int, n_all: int) -> Iterator[Node]:
    """Trees of about TREE vector entries over all documents that have terms of the items."""
    held, entries = [], 0
    for batch in slices(batches):
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= TREE:
            yield from _tree(held, place, n_docs, n_all)
            held, entries = [], 0
    yield from _tree(held, place, n_docs, n_all)


def _tree(held: list[pa.RecordBatch], place: np.ndarray, n_docs: int, n_all: int) -> Iterator[Node]:
    table = pa.Table.from_batches(held).combine_chunks() if held else None
    if not table or not table.num_rows:
        return
    sizes = table.column("terms").combine_chunks().value_lengths().to_numpy()
    terms = place[table.column("terms").combine_chunks().flatten().to_numpy()]
    counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
    order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
    measures = 25 + 75 * table.column("n_terms").to_numpy() * n_docs // n_all
    first = np.concatenate([[0], np.cumsum(sizes)])
    docs = Vectors(first, terms[order], counts[order], measures, table.column("id").fill_null(_NO_ID).to_numpy())
    some = np.flatnonzero(sizes)
    if len(some):
        yield build_tree(docs.rows(some))


def best_documents(df: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item its ``k`` highest-scoring documents (fewer, if fewer share a term with it), as
    item_id, rank from 1, doc_id and score; equal scores by ascending id.

    Terms are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z. A term
    counts more the fewer documents have it, the more often a document has it, and the shorter that
    document is. Null and empty texts have no terms. Different texts of one item_id are one item. Other
    columns are not used. An empty table on either side gives an empty result."""
    spark = df.sparkSession
    texts = items.where(F.col(item_text).isNotNull()).groupBy(F.col(item_id).alias("item"))
    texts = stored(texts.agg(F.array_join(F.array_sort(F.collect_set(item_text)), " ").alias("text")))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    schema = T.StructType([T.StructField(item_id, items.schema[item_id].dataType), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    parts = []
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        wanted = item_terms(part.column("text"))
        if len(wanted.words):
            parts.append(stored(_search(df, part.column("item").combine_chunks(), wanted, schema, k, doc_id, text)))
    found = functools.reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)
    order = Window.partitionBy(item_id).orderBy(F.desc("score"), F.col("doc_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(item_id, "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias(doc_id), "score")


def _search(df: DataFrame, ids: pa.Array, wanted: Items, schema: T.StructType, k: int, doc_id: str, text: str) -> DataFrame:
    """The best documents of each task for one block of items."""
    vectors = stored(term_vectors(df, wanted.words, doc_id, text))
    n_docs, n_all = vectors.where("n_terms > 0").agg(F.count("*"), F.greatest(F.sum("n_terms"), F.lit(1))).first()
    held_by = np.zeros(len(wanted.words), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # a row for each of the block's terms at most
        held_by[row.term] = row["count"]
    frequent_first = np.argsort(-held_by, kind="stable")
    place = np.empty(len(held_by), dtype=np.int64)
    place[frequent_first] = np.arange(len(held_by))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], dtype=np.int64)
    queries = [(place[t], weights[t] * n) for t, n in zip(wanted.terms, wanted.repeats)]
    shared = df.sparkSession.sparkContext.broadcast((place, queries, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries, ids = shared.value
        best = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        weights = np.zeros(len(place), dtype=np.int64)
        for tree in _trees(batches, place, n_docs, n_all):
            for i, (terms, each) in enumerate(queries):
                weights[terms] = each
                best[i] = search_tree(tree, weights, best[i], k)
                weights[terms] = 0
        item = ids.take(pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])))
        yield pa.RecordBatch.from_arrays([item, *(pa.array(np.concatenate([b[c] for b in best]), pa.int64()) for c in (1, 0))], names=schema.names)

    return vectors.select("id", "n_terms", "terms", "counts").mapInArrow(search, schema)
