"""Bring deliveries into a loaded warehouse without rewriting its tables.

A table that takes deliveries is stored as a partitioned table of the ``deliveries`` layer: the files it
had are one partition, and every delivery adds one. The layer's own name becomes a view over it, so
readers see the same rows as after a full load. A partition appears in one step, once its files are
complete, and its name records the delivery: one that was applied already, or stopped part way, is
recognised, and running it again changes nothing. A later full load replaces the view with a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import silver as S
from strata.plans.jobs import build_gold
from strata.sources.schemas import LOAD_TIME_COLUMN
from strata.sources.warehouse import Warehouse

DELIVERIES = "deliveries"
#: The partition of the rows that were there before any delivery.
LOADED = "loaded"
CUSTOMERS, SALES = "crm_cust_info", "crm_sales_details"


def _stored(layer: str, table: str) -> str:
    return f"{layer}_{table}"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def accept_deliveries(warehouse: Warehouse, layer: str, table: str, newest: tuple[str, str] | None = None) -> None:
    """Let ``layer.table`` take deliveries; one that already does stays as it is.

    With ``newest`` = (key, date) readers see one row for each key, that of the latest date. No file is
    rewritten. While the table changes into a view, the name is missing for a moment; a stop just then is
    made good by the next call."""
    spark = warehouse.spark
    stored, name = warehouse.qualified(DELIVERIES, _stored(layer, table)), warehouse.qualified(layer, table)
    if warehouse.exists(layer, table) and not warehouse.is_view(layer, table):
        warehouse.ensure_layers((DELIVERIES,))
        schema = spark.table(name).schema
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
        spark.sql(f"DROP TABLE IF EXISTS {stored}")
        spark.sql(f"CREATE TABLE {stored} ({schema.toDDL()}, delivery STRING) USING parquet PARTITIONED BY (delivery) "
                  f"LOCATION {_literal(f'{warehouse.layer_path(DELIVERIES)}/{_stored(layer, table)}')}")
        spark.sql(f"ALTER TABLE {stored} ADD PARTITION (delivery = '{LOADED}') LOCATION {_literal(location)}")
        spark.sql(f"DROP TABLE {name}")
    if not warehouse.exists(layer, table):
        columns = ", ".join(f"`{c}`" for c in spark.table(stored).columns if c != "delivery")
        rows = f"SELECT {columns} FROM {stored}"
        if newest:
            key, date = newest
            rows = (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {date} DESC NULLS LAST) AS newest "
                    f"FROM {stored}) WHERE newest = 1")
        warehouse.publish_view(layer, table, rows)


def applied(warehouse: Warehouse, layer: str, table: str) -> set[str]:
    """Names of the deliveries that ``layer.table`` holds."""
    parts = warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.qualified(DELIVERIES, _stored(layer, table))}")
    return {row.partition.removeprefix("delivery=") for row in parts.collect()} - {LOADED}


def other_deliveries(warehouse: Warehouse, layer: str, table: str, delivery: str) -> DataFrame:
    """The rows of ``layer.table``, which takes deliveries, that ``delivery`` did not bring."""
    return warehouse.table(DELIVERIES, _stored(layer, table)).where(F.col("delivery") != delivery).drop("delivery")


def add_delivery(warehouse: Warehouse, layer: str, table: str, delivery: str, rows: DataFrame) -> bool:
    """Add the rows of a delivery to ``layer.table``, which takes deliveries, unless it holds that one
    already. ``delivery`` names it: letters, digits, ``_``, ``-`` and ``.``. Returns whether rows were
    written."""
    if not delivery or delivery == LOADED or not all(c.isalnum() or c in "_-." for c in delivery):
        raise ValueError(f"{delivery!r} cannot name a delivery")
    if delivery in applied(warehouse, layer, table):
        return False
    name = _stored(layer, table)
    location = warehouse.new_version(DELIVERIES, name)
    rows = rows.to(warehouse.table(layer, table).schema)
    rows.write.mode("errorifexists").parquet(location)
    stored = warehouse.qualified(DELIVERIES, name)
    warehouse.spark.sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS PARTITION (delivery = '{delivery}') LOCATION {_literal(location)}")
    warehouse.spark.catalog.refreshTable(warehouse.qualified(layer, table))
    return True


def merge_customers(warehouse: Warehouse, delivery: str, records: DataFrame, loaded_at: dt.datetime | None = None) -> bool:
    """Merge raw customer records into the silver customers: per id the latest record wins.

    Only records that change a customer are stored: new ids, and records dated after the stored one or
    replacing an undated one. Returns whether the delivery was new."""
    accept_deliveries(warehouse, "silver", CUSTOMERS, newest=("cst_id", "cst_create_date"))
    if delivery in applied(warehouse, "silver", CUSTOMERS):
        return False
    cleaned = S.clean_customers(records, loaded_at)
    stored = warehouse.table("silver", CUSTOMERS).join(cleaned.select("cst_id"), "cst_id", "left_semi")
    stored = stored.select("cst_id", F.col("cst_create_date").alias("stored_date"), F.lit(True).alias("known"))
    newer = F.col("known").isNull() | (F.col("cst_create_date") > F.col("stored_date")) | (F.col("stored_date").isNull() & F.col("cst_create_date").isNotNull())
    return add_delivery(warehouse, "silver", CUSTOMERS, delivery, cleaned.join(stored, "cst_id", "left").where(newer).select(cleaned.columns))


def incremental_refresh(warehouse: Warehouse, delivery: str, customers: DataFrame, sales: DataFrame,
                        loaded_at: dt.datetime | None = None) -> bool:
    """Add a delivery of raw customer records and order lines to a loaded warehouse.

    Bronze gets the rows as they are, silver merges the customers and adds the cleaned order lines, and
    gold is built again from silver, as new customers shift its keys. The result is that of a full refresh
    over everything. A delivery that was applied before changes nothing; one that stopped part way goes on
    where it stopped. Returns whether anything was done."""
    stamp = loaded_at or dt.datetime.now().replace(microsecond=0)
    done = _finished(warehouse)
    if delivery in done:
        return False
    new = [("bronze", CUSTOMERS, customers.withColumn(LOAD_TIME_COLUMN, S.load_time(stamp))), ("bronze", SALES, sales),
           ("silver", SALES, S.clean_sales(sales, stamp))]
    for layer, table, rows in new:
        accept_deliveries(warehouse, layer, table)
        add_delivery(warehouse, layer, table, delivery, rows)
    merge_customers(warehouse, delivery, customers, stamp)
    build_gold(warehouse.spark, warehouse)
    names = warehouse.spark.createDataFrame([(name,) for name in sorted({*done, delivery})], "delivery string")
    warehouse.replace("audit", "applied_deliveries", names.coalesce(1))
    return True


def _finished(warehouse: Warehouse) -> set[str]:
    """Deliveries that reached gold since the last full load, after which silver holds a table again."""
    if not warehouse.is_view("silver", SALES) or not warehouse.exists("audit", "applied_deliveries"):
        return set()
    return {row.delivery for row in warehouse.table("audit", "applied_deliveries").collect()}  # a name for each delivery
