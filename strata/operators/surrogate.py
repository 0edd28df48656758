"""Gapless surrogate keys 1..N in a total order, computed without a global window.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task, which
does not survive a large dimension. Instead each row gets a *bucket* that is a
non-decreasing function of its sort key (quantile boundaries of a numeric
proxy of the leading sort columns). Rows are numbered inside their bucket with
``row_number`` (one task per bucket, spread by the shuffle), the bucket sizes
are counted with a partial aggregate, and a running total over that small
table gives each bucket its offset.

The resulting key equals the row's position in the total order whatever the
boundaries are; boundaries only balance the work. The offsets table has one
row per bucket, so its size is bounded by ``num_buckets`` and broadcasting it
is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_POS = "__pos"
_OFFSET = "__offset"

# Bytes of a string folded into its numeric proxy (5 bytes = 40 bits).
_PROXY_BYTES = 5


def string_proxy(col: Column) -> Column:
    """A long that never decreases as the string increases in byte order.

    Uses the first five UTF-8 bytes; longer common prefixes map to one value,
    which only makes buckets coarser. NULL maps to NULL.
    """
    head = F.substring(F.encode(col, "UTF-8"), 1, _PROXY_BYTES)
    hexed = F.rpad(F.hex(head), 2 * _PROXY_BYTES, "0")
    return F.conv(hexed, 16, 10).cast("long")


def date_string_proxy(date_col: Column, string_col: Column) -> Column:
    """Proxy for the order (date, string): days since epoch, then string bytes."""
    days = F.unix_date(date_col).cast("long")
    return days * F.lit(1 << (8 * _PROXY_BYTES)) + F.coalesce(string_proxy(string_col), F.lit(0).cast("long"))


def quantile_bounds(sample_source: DataFrame, proxy: Column, num_buckets: int, accuracy: int = 10000) -> list[int]:
    """Distinct approximate quantiles of ``proxy``: at most ``num_buckets - 1`` numbers.

    One distributed aggregate with mergeable sketches; only the boundary list
    comes back to the driver.
    """
    if num_buckets <= 1:
        return []
    probs = [i / num_buckets for i in range(1, num_buckets)]
    row = sample_source.select(F.percentile_approx(proxy, probs, accuracy).alias("q")).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return sorted({int(v) for v in values if v is not None})


def bucket_of(proxy: Column, bounds: Sequence[int]) -> Column:
    """Index of the half-open range of ``bounds`` holding ``proxy``; NULL sorts first.

    Built as a balanced tree of comparisons, so each row costs log2(buckets).
    """

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(proxy < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(proxy.isNull(), F.lit(-1)).otherwise(tree(0, len(bounds)))


def with_gapless_key(
    df: DataFrame,
    name: str,
    order: Sequence[Column],
    proxy: Column,
    bounds: Sequence[int],
    checkpoint: bool = False,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order of the rows
    (rows equal in every ordering column are interchangeable).

    ``proxy`` must never decrease along ``order``; ``bounds`` come from
    :func:`quantile_bounds` and may be empty (one bucket).

    Without ``checkpoint`` the bucket sizes are counted on a second
    evaluation of ``df``. With it, the numbered rows are written once to the
    session's checkpoint folder and both the sizes and the result read them,
    so an expensive ``df`` (joins, deduplication) runs once. ``weights``, a
    frame of (``__proxy``, ``__rows``) giving how many rows of ``df`` carry
    each proxy value, lets the sizes come from that cheaper frame instead.
    """
    bucketed = df.withColumn(_BUCKET, bucket_of(proxy, list(bounds)))
    numbered = bucketed.withColumn(_POS, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)))
    if weights is not None:
        sizes = (weights.select(bucket_of(F.col("__proxy"), list(bounds)).alias(_BUCKET), "__rows")
                 .groupBy(_BUCKET).agg(F.sum("__rows").alias("__n")))
    elif checkpoint:
        numbered = numbered.checkpoint(eager=True)
        sizes = numbered.groupBy(_BUCKET).agg(F.max(_POS).alias("__n"))
    else:
        sizes = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: the running total is a window over a bounded table.
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    return (
        numbered.join(F.broadcast(offsets), _BUCKET)
        .withColumn(name, (F.col(_OFFSET) + F.col(_POS)).cast("long"))
        .drop(_BUCKET, _POS, _OFFSET)
    )


_ROW_ID = "__row_id"
_SLOT = "__slot"
_PART = "__part"
# Positions within a partition occupy the low 33 bits of a monotonically increasing id.
_POSITION_BITS = 33


def with_gapless_key_sorted(df: DataFrame, name: str, order: Sequence[Column], num_partitions: int) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` by a range-partitioned sort; needs a checkpoint folder.

    Rows first get a unique id that is frozen with a reliable checkpoint; the
    sort key is ``order`` plus that id, so Spark's range partitioner can split
    any hot group, even exact copies, across partitions. Each row's position
    inside its sorted partition is taken from the monotonically increasing id
    and frozen with a second checkpoint, after which partition sizes and
    offsets (one row per partition, broadcast) are exact whatever happens to
    executors. Costs two writes of ``df``, so it suits dimension builds.
    """
    frozen = df.withColumn(_ROW_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    total = [*order, F.col(_ROW_ID).asc()]
    placed = (frozen.repartitionByRange(num_partitions, *total).sortWithinPartitions(*total)
              .withColumn(_SLOT, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_SLOT), _POSITION_BITS))
              .checkpoint(eager=True))
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    position = F.col(_SLOT).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + position + 1).cast("long"))
        .drop(_ROW_ID, _SLOT, _PART, _OFFSET)
    )
