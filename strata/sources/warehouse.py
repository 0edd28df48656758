"""Layered warehouse storage: bronze, silver and gold databases over Parquet.

Every table load writes a new, never-overwritten version directory and only
then points the catalog table at it (``ALTER TABLE ... SET LOCATION``, a
metadata swap). A load that fails part way leaves the previous version
visible and no half-written files behind the table name, and rerunning a
load replaces, never appends. Older version directories are left in place
for the operator's retention policy to remove.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")


@dataclass
class LoadResult:
    layer: str
    table_name: str
    status: str
    rows_loaded: int | None
    seconds: float
    error_class: str | None = None
    error_message: str | None = None


class Warehouse:
    """A warehouse rooted at ``root`` (a folder every executor can reach).

    Layers are databases of the session's catalog. ``prefix`` goes before their names, so that
    several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def ensure_layers(self, layers=LAYERS) -> None:
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION '{self.layer_path(layer)}'")

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, table))

    def is_view(self, layer: str, table: str) -> bool:
        return self.exists(layer, table) and self.spark.catalog.getTable(self.qualified(layer, table)).tableType == "VIEW"

    def new_version(self, layer: str, table: str) -> str:
        """A folder for files of ``layer.table`` that nothing has used before."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.layer_path(layer)}/{table}/v_{stamp}_{uuid.uuid4().hex[:8]}"

    def point(self, layer: str, table: str, location: str, partitioned: bool = False) -> None:
        """Make ``layer.table`` read ``location``.

        With the same columns only the location is swapped. A table whose columns or partitions
        changed is declared anew; its files stay, as the catalog doesn't own them. So is a view. A stop
        between dropping and declaring leaves no table until the next load.
        """
        name = self.qualified(layer, table)
        if self.is_view(layer, table):
            self.spark.sql(f"DROP VIEW {name}")
        elif self.exists(layer, table):
            columns = self.spark.catalog.listColumns(name)
            same = self.spark.table(name).schema.simpleString() == self.spark.read.parquet(location).schema.simpleString()
            if same and not partitioned and not any(c.isPartition for c in columns):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=location, source="parquet")
        if partitioned:
            self.spark.catalog.recoverPartitions(name)

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the new contents of ``layer.table``; returns rows written.

        Rows are counted by an observation during the write, not by a
        second pass over the data. Zstandard keeps the files about 30 %
        smaller than Spark's default compression.
        """
        self.ensure_layers((layer,))
        location = self.new_version(layer, table)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        self.point(layer, table, location, bool(partition_by))
        return int(obs.get["rows"])

    def create_empty(self, layer: str, table: str, schema: StructType) -> None:
        """(Re)create ``layer.table`` empty with ``schema``, replacing any earlier definition."""
        self.replace(layer, table, self.spark.createDataFrame([], schema))

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Expose a query over stored tables as the persistent view ``layer.name``."""
        self.ensure_layers((layer,))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")


def timed_load(layer: str, table: str, load) -> LoadResult:
    """Run ``load() -> rows`` and record status, rows and wall-clock seconds."""
    start = time.perf_counter()
    try:
        rows = load()
    except Exception as exc:  # recorded in the audit, then re-raised by the caller
        error_class, message = describe_error(exc)
        return LoadResult(layer, table, "failed", None, time.perf_counter() - start, error_class, message)
    return LoadResult(layer, table, "ok", rows, time.perf_counter() - start)


def describe_error(exc: BaseException) -> tuple[str, str]:
    """An error class, from Spark's error condition when present, and the messages of the error and
    of everything that caused it, uncut and each once."""
    condition = getattr(exc, "getCondition", None)
    if callable(condition) and condition():
        cls = condition()
    else:
        java = getattr(exc, "java_exception", None)
        cls = java.getClass().getSimpleName() if java is not None else type(exc).__name__
    return str(cls), "\ncaused by: ".join(dict.fromkeys(_messages(exc)))


def _messages(exc: BaseException) -> Iterator[str]:
    """The error's message and those of its causes, in Python and in the JVM."""
    yield str(exc)
    java = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    while java is not None:
        if java.getMessage():
            yield java.getMessage()
        java = java.getCause()
    if exc.__cause__ is not None:
        yield from _messages(exc.__cause__)


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared folder for checkpoints and staged tables, if the session names one."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
