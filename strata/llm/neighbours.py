"""Approximate nearest neighbours by counting collisions in single-projection windows.

Each vector is projected on random lines, and an index block keeps the places of its rows on every
line. A query opens a window around its own place on each line and widens all windows step by step;
a row that falls into most windows is a candidate, and once enough rows are, their inner products are
computed exactly. Largest inner product becomes smallest distance by one added coordinate that gives
all vectors the same length.

The index is cut into blocks of rows and the queries into blocks too; each pair of blocks is one small
task, so no task or driver holds the whole of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Lines projected on, and the share of windows a row must fall into.
LINES, SHARE = 64, 0.75
#: Windows first hold this share of unrelated rows, then widen by this factor until at least this share of a block's rows are candidates.
FIRST, WIDER, CANDIDATES = 0.65, 1.06, 0.25
#: Rows in a block of the index and of the queries, on average.
INDEX_BLOCK, QUERY_BLOCK = 8192, 4096
_PACKED = "block int, ids binary, vectors binary"


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(id, vector) of rows whose vector has finite components, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _pack(rows: DataFrame, blocks: int) -> DataFrame:
    """One row for each block of vectors."""
    def pack(table: pa.Table) -> pa.Table:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()),
                         "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([flat.tobytes()], pa.binary())})

    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(pack, _PACKED)


class Index:
    """Projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.ids, self.vectors, self.length = ids, vectors, length
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
        added = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
        places = vectors @ self.lines[:-1] + np.outer(added, self.lines[-1])
        half = len(ids) // 2
        apart = np.abs(places[:half] - places[half : 2 * half])
        #: Wide enough for most rows that have nothing to do with a query.
        self.width = float(np.quantile(apart, FIRST)) if half else length
        self.places = np.ascontiguousarray(places.T, dtype=np.float32)
        # Reused by every query, as new arrays of this size cost more than filling them.
        self.apart, self.inside = np.empty_like(self.places), np.empty(self.places.shape, dtype=bool)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows that collide with the query in most windows: ``least`` of them or more, if there are."""
        centres = (query * (self.length / np.linalg.norm(query))) @ self.lines[:-1]
        wanted, width = min(least, len(self.ids)), max(self.width, 1e-9 * self.length)
        np.subtract(self.places, centres.astype(np.float32)[:, None], out=self.apart)
        np.abs(self.apart, out=self.apart)
        while True:
            np.less_equal(self.apart, np.float32(width), out=self.inside)
            found = np.flatnonzero(np.add.reduce(self.inside.view(np.uint8), axis=0, dtype=np.uint8) >= np.uint8(SHARE * LINES))
            if len(found) >= wanted:
                return found
            width *= WIDER

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best candidates but the query itself."""
        rows = self.candidates(query, int(CANDIDATES * len(self.ids)) + k + 1)
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        if len(rows) > k:
            high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[high], scores[high]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` by largest inner product, in double
    precision: query_id, rank from 1, vec_id, score; ties go to the smaller id.

    A row with the query's own id is no neighbour. Rows whose vector is null, zero, or holds null or
    non-finite components take no part; an empty side gives an empty result. All vectors must have the
    same number of components."""
    rows, asked = usable(vectors, vec_id, embedding), usable(queries, vec_id, embedding)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, length = rows.agg(F.count("*"), F.max(norm)).first()
    index_blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((count, INDEX_BLOCK), (asked.count(), QUERY_BLOCK)))
    packed = _pack(asked, query_blocks).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                arrays = {c: np.frombuffer(batch.column(c)[i].as_buffer(), np.int64 if "ids" in c else np.float64) for c in ("ids", "vectors", "query_ids", "query_vectors")}
                index = Index(arrays["ids"], arrays["vectors"].reshape(len(arrays["ids"]), -1), length)
                for query_id, query in zip(arrays["query_ids"].tolist(), arrays["query_vectors"].reshape(len(arrays["query_ids"]), -1)):
                    ids, scores = index.nearest(query_id, query, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    # Both sides are dealt by the pair of blocks, so that few query blocks don't mean few tasks.
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pair, tasks = ["block", "query_block"], index_blocks * query_blocks
    meetings = stored(_pack(rows, index_blocks)).withColumn("query_block", every(query_blocks)).repartition(tasks, *pair)
    packed = stored(packed).withColumn("block", every(index_blocks)).repartition(tasks, *pair)
    found = meetings.join(packed.hint("merge"), pair).drop(*pair).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
