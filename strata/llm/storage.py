"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession


#: Bytes in a row group of an intermediate table. Tasks hold whole row groups, so this bounds their memory.
ROW_GROUP = 8 << 20


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, or under the warehouse folder where that is unset.

    Tables stored there stay until the cluster's clean-up: a result that is still lazy reads them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps don't compute it again, an executor's
    loss doesn't lose it, and the planner knows its size."""
    path = shared_folder(df.sparkSession)
    df.write.options(**{"parquet.block.size": str(ROW_GROUP)} | options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(batch, new: dict):
    """A record batch with the given columns in place of those of the same name, after the others."""
    import pyarrow as pa

    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in new]
    kept += new.items()
    return pa.RecordBatch.from_arrays([c for _, c in kept], names=[n for n, _ in kept])


def slices(batches: Iterable, rows: int = 1000) -> Iterator:
    """The record batches in parts of so many rows, which bounds what a task holds at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
