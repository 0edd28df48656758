"""Deliveries into a loaded warehouse, on a given delivery split in two."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries, jobs
from strata.sources.extracts import Extracts
from strata.sources.schemas import SILVER_SOURCES, SOURCE_TABLES
from strata.sources.warehouse import Warehouse
from tests.conftest import sf_dir

AS_OF = dt.date(2025, 1, 1)
STORED = [("silver", name) for name in SILVER_SOURCES.values()] + [("gold", name) for name in ("dim_customers", "dim_products", "fact_sales")]


def contents(warehouse: Warehouse) -> dict:
    return {name: sorted(map(repr, map(tuple, warehouse.table(*name).drop("dwh_create_date").collect()))) for name in STORED}


def load(spark, raw: dict, prefix: str) -> Warehouse:
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="strata-deliveries-"), prefix=prefix)
    for name in SOURCE_TABLES:
        rows = raw[name].withColumn("dwh_create_date", F.localtimestamp()) if name == "crm_cust_info" else raw[name]
        warehouse.replace("bronze", name, rows)
    jobs.load_silver(spark, warehouse, AS_OF)
    jobs.build_gold(spark, warehouse)
    return warehouse


def test_deliveries_end_as_a_full_refresh(spark, monkeypatch):
    extracts = Extracts(spark, sf_dir("sf0.001"))
    raw = {name: extracts[name] for name in SOURCE_TABLES}
    # Ties for the newest record may end either way, so they are left out here.
    tied = raw["crm_cust_info"].groupBy("cst_id", "cst_create_date").count().where("count > 1 AND cst_id IS NOT NULL").select("cst_id")
    raw["crm_cust_info"] = raw["crm_cust_info"].join(tied, "cst_id", "left_anti").select(raw["crm_cust_info"].columns)
    old = {"crm_cust_info": "coalesce(cst_create_date < DATE'2023-01-01', false)", "crm_sales_details": "coalesce(sls_order_dt < 20230101, false)"}
    expected = contents(load(spark, raw, "full_"))
    warehouse = load(spark, raw | {name: raw[name].where(rule) for name, rule in old.items()}, "grown_")
    assert contents(warehouse) != expected
    later = [raw[name].where(f"NOT {rule}") for name, rule in old.items()]

    # The first run stops before the customers are merged.
    with monkeypatch.context() as stopped:
        stopped.setattr(deliveries, "merge_customers", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.incremental_refresh(warehouse, "2023", *later)
    assert deliveries.incremental_refresh(warehouse, "2023", *later)
    assert contents(warehouse) == expected
    assert not deliveries.incremental_refresh(warehouse, "2023", *later)
    assert contents(warehouse) == expected

    # Silver can be built again from bronze, and then takes deliveries anew.
    jobs.load_silver(spark, warehouse, AS_OF)
    assert contents(warehouse) == expected
    assert deliveries.incremental_refresh(warehouse, "empty", *(df.limit(0) for df in later))
    assert contents(warehouse) == expected


def test_names_of_deliveries(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="strata-deliveries-"), prefix="named_")
    warehouse.replace("bronze", "crm_sales_details", spark.range(2))
    deliveries.accept_deliveries(warehouse, "bronze", "crm_sales_details")
    for name in ("", "loaded", "a/b", "it's"):
        with pytest.raises(ValueError):
            deliveries.add_delivery(warehouse, "bronze", "crm_sales_details", name, spark.range(1))
    assert deliveries.add_delivery(warehouse, "bronze", "crm_sales_details", "2024-01.a", spark.range(1))
    assert warehouse.table("bronze", "crm_sales_details").count() == 3
