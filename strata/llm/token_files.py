"""Token ids of a corpus as binary files in document order.

A file holds chunks: consecutive documents with their sizes and their ids in Simple-8b words, with
the offset of every block of words, so that a reader decodes whole arrays. Spark writes the files,
so a lost executor leaves no half-written one, and any file system that Spark knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import simple8b
from strata.llm.bpe import encode_texts

#: Ids in a chunk, unless one document has more.
CHUNK = 1 << 20
CHUNK_SCHEMA = ("part int, start long, doc_ids array<long>, sizes array<long>, "
                "words binary, blocks binary, escaped binary")


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of documents of about CHUNK ids."""
    first, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > CHUNK:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield first, len(sizes)


def write_token_files(df: DataFrame, definition: str, path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in ascending order of
    ``doc_id``. Null and empty texts have the end id alone; an empty table gives no chunks.
    Other columns are not written."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            coded = [x + end for x in batch.column("ids").to_pylist()]
            sizes = np.array([len(x) // 4 for x in coded], dtype=np.int64)
            rows = []
            for a, b in _chunks(sizes):
                packed = simple8b.encode(np.frombuffer(b"".join(coded[a:b]), dtype="<u4"))
                rows.append({"part": part, "start": start, "doc_ids": batch.column("doc_id")[a:b].to_pylist(), "sizes": sizes[a:b],
                             "words": packed.words.tobytes(), "blocks": packed.blocks.tobytes(), "escaped": packed.escaped.tobytes()})
                start += int(sizes[a:b].sum())
            for row in rows:
                yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = encode_texts(ordered, definition, ids="ids").select("doc_id", "ids")
    ids.mapInArrow(pack, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("sizes", longs),
                      ("words", pa.binary()), ("blocks", pa.binary()), ("escaped", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it) and token_ids (little-endian
    unsigned 32-bit integers, the end id included)."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], dtype=np.int64)
                packed = simple8b.Packed(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.int32),
                                         np.frombuffer(row["escaped"], np.uint64), int(sizes.sum()))
                ids = simple8b.decode(packed).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes, pa.int64()),
                     pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    names=["doc_id", "start", "token_ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    parts = chunks.groupBy("part").agg(F.max(F.col("start") + F.expr("aggregate(sizes, 0L, (a, n) -> a + n)")).alias("ids"))
    # One row for each written partition.
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    placed = chunks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("part", "before").mapInArrow(unpack, "doc_id long, start long, token_ids binary")
