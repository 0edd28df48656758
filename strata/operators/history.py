"""Record-history operators: latest record per key and version validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: str, newest: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a NULL key and keep, per key, the row with the newest ``newest``.

    A NULL ``newest`` loses to any value. ``tiebreak`` columns make the choice
    among equally new rows deterministic. Spark plans this as a
    ``WindowGroupLimit`` on both sides of the shuffle, so only one row per key
    crosses the network per map partition, which also bounds a hot key.
    """
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def next_start_minus_day(key: Column | str, start: Column | str, tiebreak: Sequence[str] = ()) -> Column:
    """End of a version: one day before the next version's start date, NULL for the last.

    Versions are ordered per ``key`` by the start timestamp; ``tiebreak``
    orders versions sharing a start.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    start_col = F.col(start) if isinstance(start, str) else start
    w = Window.partitionBy(key_col).orderBy(start_col.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    return F.date_sub(F.lead(start_col).over(w).cast("date"), 1)


def newest_first_rank(key: Column | str, start: Column | str, tiebreak: Sequence[str] = ()) -> Column:
    """1, 2, ... per key, newest start first."""
    key_col = F.col(key) if isinstance(key, str) else key
    start_col = F.col(start) if isinstance(start, str) else start
    w = Window.partitionBy(key_col).orderBy(start_col.desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tiebreak])
    return F.row_number().over(w)
