"""Near-duplicate documents by b-bit MinHash.

Each distinct shingle set gets 512 minima. Bands of five minima propose pairs; four low bits of every
minimum, packed into 32 longs, estimate a pair's similarity by bit counts, corrected for chance
collisions; what may reach the limit is confirmed on the full sets.

Groups of copies can be huge, so pairs within a band are never all written out. Equal sets are one
class from the start. In two rounds each member of a band meets only one other, the hub, and what is
linked becomes one component. Only pairs of different components are then compared, inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import slices, stored
from strata.llm.words import SPACE_SEPARATED, hash_words, mix, shingle_sets

#: A pair at a similarity of 0.75 shares none of the bands with a probability of about 1 in 20,000.
MINIMA, BANDS, ROWS, BITS = 512, 40, 5, 4
#: Estimates stray from the similarity by 0.02 (one standard deviation); more than four are allowed for.
SLACK = 0.088

_RANDOM = np.random.default_rng(20240601)
_FACTORS = _RANDOM.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PICKS = np.stack([_RANDOM.permutation(MINIMA)[:ROWS] for _ in range(BANDS)])
_WEIGHTS = _RANDOM.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(x), 4096):
        np.minimum(least, np.multiply.outer(_FACTORS, x[i : i + 4096]).min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(hash_words(batch.column("text"), SPACE_SEPARATED), size)
        minima = np.stack([_minima(s) for s in sets])
        bands = mix((minima[:, _PICKS].astype(np.uint64) * _WEIGHTS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
        bits = np.ascontiguousarray(low[:, ::2] | (low[:, 1::2] << 4)).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
            pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
            pa.array([list(b) if len(s) else [] for b, s in zip(bands.view(np.int64), sets)], pa.list_(pa.int64())),
            pa.array(list(bits), pa.list_(pa.int64())),
        ], names=["id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two packed signatures allow for the similarity: unequal groups of four bits are counted,
    and the share of equal ones is freed from the 1 in 16 that agree by chance."""
    unequal = F.lit(0)
    for i in range(MINIMA * BITS // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftright(x, shift))
        unequal = unequal + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return (1 - unequal / MINIMA - 2.0**-BITS) / (1 - 2.0**-BITS) >= percent / 100 - SLACK


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the limit."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.join(full("a"), "a").join(full("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(similar, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in the links (a, b) the smallest id it reaches, as (id, component).

    Every id follows its smallest neighbour twice, links move to where their ends went, and so on
    until none is left; each round at least halves the ids that still have links."""
    edges = stored(links.select("a", "b").where("a <> b").distinct())
    places = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("near"))
        near = stored(least)
        moves = stored(near.join(near.select(F.col("id").alias("near"), F.col("near").alias("far")), "near").select("id", F.col("far").alias("to")))
        to = lambda side: moves.select(F.col("id").alias(side), F.col("to").alias(f"to_{side}"))
        if places is None:
            places = moves.select("id", F.col("to").alias("component"))
        else:
            then = moves.select(F.col("id").alias("component"), "to")
            places = stored(places.join(then, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
        edges = stored(edges.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return places if places is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: its id, n_shingles, component_id (the smallest id it reaches over links of at
    least ``percent`` per cent similarity) and kept (whether it is that one).

    Ids must be unique. Null, empty and blank texts have no shingles and no links. Texts of fewer than
    ``size`` words are one shingle. Other columns of ``df`` are not used."""
    texts = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(lambda batches: _sign(batches, size), _SIGNED))
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("class_id"))
    members = stored(signed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b", "n_shingles"], "left")
                     .select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id")))
    components = _class_components(texts, signed, members.where("id = class_id and n_shingles > 0").select("id"), size, percent)
    component = F.coalesce("component", "class_id")
    return members.join(components.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _class_components(texts: DataFrame, signed: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component) of the distinct sets that have links."""
    # Both reads of the keys use the one shuffle by key.
    keys = signed.select("id", "bands").join(classes, "id", "left_semi").select("id", F.explode("bands").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    buckets = stored(keys.join(shared, "key").join(signed.select("id", "bits"), "id"))
    candidates = stored(buckets.select("id").distinct())

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(hash_words(batch.column("text"), SPACE_SEPARATED), size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"])

    sets = stored(texts.join(candidates, "id", "left_semi").mapInArrow(full, "id long, shingles binary"))

    links, components = None, None
    for hub in (F.struct("id"), F.struct(F.xxhash64("id", "key"), "id")):
        placed = _placed(buckets, components)
        hubs = placed.groupBy("key").agg(F.min_by(F.struct("id", "component", "bits"), hub).alias("hub")).select("key", *(F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("id", "component", "bits")))
        near = (placed["key"] == hubs["key"]) & (F.col("component") != F.col("hub_component")) & _may_link("bits", "hub_bits", percent)
        pairs = placed.join(hubs, near).select(F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b"))
        found = stored(_confirmed(pairs.distinct(), sets, percent))
        links = found if links is None else links.union(found)
        components = connected_components(links)

    placed = _placed(buckets, components)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_ = stored(placed.join(mixed, "key").join(signed.select("id", "bands"), "id"))
    a, b = (open_.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "bits", "bands"))) for side in "ab")
    near = (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & _may_link("bits_a", "bits_b", percent)
    # A pair that shares several bands comes from the first of them.
    once = a["key"] == F.array_min(F.array_intersect("bands_a", "bands_b"))
    pairs = a.join(b, (a["key"] == b["key"]) & near & once).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return connected_components(links.union(stored(_confirmed(pairs, sets, percent))))


def _placed(buckets: DataFrame, components: DataFrame | None) -> DataFrame:
    """The buckets with each id's component so far."""
    if components is None:
        return buckets.withColumn("component", F.col("id"))
    return buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
