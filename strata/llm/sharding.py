"""Assign documents to shards by vector bin packing.

Bytes, tokens and rows are balanced together: groups are placed one after another, largest first, in
the shard with the highest dot product of the group's sizes and what the shard still lacks.

Documents with equal texts form a group and share a shard. Placing is a loop on the driver, so what it
sees is bounded: groups of less than a set share of the corpus are bundled by hash, and only those of
more than a quarter of a shard are cut into pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Bundles for each shard. A group that weighs as much as one is placed on its own, and counted in
#: cells of that weight.
BUNDLES = 100
#: Pieces of a shard's size that a group is cut into beyond one.
LARGEST = 4


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of sizes, with one column for each thing to balance."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1e-300)
    left = np.full((shards, sizes.shape[1]), 1.0 / shards)
    out = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = int((left @ share[i]).argmax())
        left[out[i]] -= share[i]
    return out


def assign_shards(df: DataFrame, shards: int, sizes: dict[str, Column], group: Column, balanced: tuple[str, ...],
                  doc_id: str = "doc_id") -> DataFrame:
    """Each document's id, its ``sizes``, its shard, and its slot: the position in the shard, without
    gaps from 0. Of the sizes, shards have nearly equal sums of the ``balanced`` ones. Documents of equal ``group`` share a shard unless they exceed a quarter of one.

    Ids must be unique; sizes count null as 0. An empty table gives an empty result."""
    names, kept = list(balanced), list(sizes)
    rows = stored(df.select(F.col(doc_id).alias("id"), F.xxhash64(group).alias("group"), *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in sizes.items())))
    totals = rows.agg(*(F.sum(n).alias(n) for n in names)).first()
    # A group's or cell's size as a multiple of the least that is placed on its own.
    weight = F.greatest(*(F.col(n) * (shards * BUNDLES / (totals[n] or 1)) for n in names), F.lit(0.0))
    sums = rows.groupBy("group").agg(*(F.sum(n).alias(n) for n in names))
    # At most a hundred groups for each shard and size weigh that much.
    large = F.broadcast(sums.where(weight >= 1).select("group", F.ceil(weight * LARGEST / BUNDLES).alias("pieces"), F.ceil(weight).alias("cells")))
    cell = F.pmod(F.xxhash64("id"), F.col("cells"))
    unit = F.when(F.col("cells").isNull(), F.xxhash64(F.lit("bundle"), F.pmod("group", F.lit(shards * BUNDLES)))).otherwise(
        F.xxhash64(F.lit("piece"), "group", F.pmod(cell, F.col("pieces"))))
    rows = stored(rows.join(large, "group", "left").select("id", *kept, unit.alias("unit"), F.coalesce(cell, F.lit(0)).alias("cell")))
    cells = rows.groupBy("unit", "cell").agg(F.count("*").alias("held"), *(F.sum(n).alias(n) for n in names)).orderBy("unit", "cell").toPandas()
    units = cells.groupby("unit")[names].sum()
    cells["shard"] = cells["unit"].map(dict(zip(units.index, place(units.to_numpy(dtype=np.float64), shards))))
    cells["first"] = cells.groupby("shard")["held"].cumsum() - cells["held"]
    placed = df.sparkSession.createDataFrame(cells[["unit", "cell", "shard", "first"]].astype("int64").values.tolist(), "unit long, cell long, shard long, first long")
    position = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("id")) - 1
    return rows.join(F.broadcast(placed), ["unit", "cell"]).select(
        F.col("id").alias(doc_id), *kept, F.col("shard").cast("int").alias("shard"), (F.col("first") + position).alias("slot"))


def write_shards(df: DataFrame, shards: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write the documents to a folder for each shard, several files wide so that no task holds a shard."""
    placed = df.join(shards.select(doc_id, "shard", "slot"), doc_id)
    placed.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
