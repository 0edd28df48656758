"""Relational operators: orphan detection, fan-out detection and key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
            null_aware: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key (repeats kept).

    Default: rows with a NULL child key are not reported and NULL parent keys
    match nothing, so one NULL in the parent cannot hide every orphan. The
    parent is reduced to its distinct keys first; Spark then picks a broadcast
    or a shuffled anti join from the runtime size of that key set.

    ``null_aware=True`` follows SQL ``NOT IN``: nothing is reported when the
    parent holds a NULL key.
    """
    keys = parent.select(parent_key.alias("__pk")).filter(F.col("__pk").isNotNull()).distinct()
    tagged = child.withColumn("__ck", child_key)
    result = (
        tagged.filter(F.col("__ck").isNotNull())
        .join(keys, F.col("__ck") == F.col("__pk"), "left_anti")
        .drop("__ck")
    )
    if null_aware:
        # NOT IN over an empty set holds for every row, NULL keys included; one
        # NULL parent key makes every test unknown, so nothing is reported.
        if parent.select(parent_key).limit(1).count() == 0:
            return child
        if parent.filter(parent_key.isNull()).limit(1).count() > 0:
            return result.limit(0)
    return result


def fanout(joined: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Keys that occur on more than one row, with their row counts."""
    return (
        joined.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def key_violations(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Groups of ``key`` (NULL is a group) that are NULL or hold several rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(key).isNull() | (F.col(count_name) > 1))
    )
