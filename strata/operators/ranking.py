"""Top-k and ranked top-k over an aggregated measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, measure: str, k: int, ascending: bool = False,
          tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly ``k`` rows (fewer if fewer exist) with the highest (or lowest) measure.

    NULL measures rank lowest in both directions of the report: last when
    descending, first when ascending. Spark plans this as a
    ``TakeOrderedAndProject``: each task keeps only its k best rows.
    """
    m = F.col(measure)
    first = m.asc_nulls_first() if ascending else m.desc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)


def top_ranked(df: DataFrame, measure: str, k: int, ascending: bool = False,
               rank_name: str = "rank") -> DataFrame:
    """Every row whose rank (ties share a rank, gaps follow) is at most ``k``.

    Spark inserts a ``WindowGroupLimit`` before the single ordering task, so
    only the best rows of each partition reach it.
    """
    m = F.col(measure)
    order = m.asc_nulls_first() if ascending else m.desc_nulls_last()
    return (
        df.withColumn(rank_name, F.rank().over(Window.orderBy(order)).cast("long"))
        .filter(F.col(rank_name) <= k)
        .orderBy(rank_name)
    )
