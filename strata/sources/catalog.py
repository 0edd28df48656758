"""Catalog queries over the warehouse layers, answered from Spark's catalog.

Only metadata (table and column names) reaches the driver; the answer is
returned as a small DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.warehouse import LAYERS

TABLES_SCHEMA = "table_schema string, table_name string, table_type string"
COLUMNS_SCHEMA = ("table_schema string, table_name string, column_name string, ordinal_position int, "
                  "data_type string, is_nullable string")


def _layers_present(spark: SparkSession, layers) -> list[str]:
    present = {d.name for d in spark.catalog.listDatabases()}
    return [layer for layer in layers if layer in present]


def list_tables(spark: SparkSession, layers=LAYERS) -> DataFrame:
    """(table_schema, table_name, table_type) of every table and view in the layers."""
    rows = []
    for layer in _layers_present(spark, layers):
        for t in spark.catalog.listTables(layer):
            if t.isTemporary:
                continue
            kind = "VIEW" if t.tableType == "VIEW" else "BASE TABLE"
            rows.append((layer, t.name, kind))
    return spark.createDataFrame(rows, TABLES_SCHEMA)


def list_columns(spark: SparkSession, table_name: str, layers=LAYERS) -> DataFrame:
    """Columns of ``table_name`` in every layer holding it, with position, type and nullability."""
    rows = []
    for layer in _layers_present(spark, layers):
        if not spark.catalog.tableExists(f"{layer}.{table_name}"):
            continue
        for pos, c in enumerate(spark.catalog.listColumns(f"{layer}.{table_name}"), start=1):
            rows.append((layer, table_name, c.name, pos, c.dataType, "YES" if c.nullable else "NO"))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def filled_columns(spark: SparkSession, layer: str, tables: Iterable[str]) -> DataFrame:
    """Columns of the tables as the catalog declares them, with how many rows hold a value in each."""
    rows = []
    for table in tables:
        name = f"{layer}.{table}"
        columns = spark.catalog.listColumns(name)
        filled = spark.table(name).agg(*(F.count(F.col(f"`{c.name}`")) for c in columns)).first()
        rows += [(table, c.name, pos, c.dataType, n) for pos, (c, n) in enumerate(zip(columns, filled), start=1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal_position int, data_type string, filled_values bigint")
