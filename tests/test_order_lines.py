"""Margins, quarantine and the small dimensions on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from strata.plans import gold, jobs, order_lines
from strata.sources.catalog import filled_columns
from strata.sources.schemas import SOURCE_TABLES, source_schema
from strata.sources.warehouse import Warehouse

D = dt.date
SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
         "sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price bigint")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_margin_uses_the_cost_of_the_day(spark):
    versions = spark.createDataFrame([
        (1, "AB-CD-P1", "Kit", 4, None, dt.datetime(2020, 1, 1), None),
        (2, "XX-YY-P1", "Kit", 6, None, dt.datetime(2020, 6, 1, 9), None),
        (3, "AB-CD-P1", "Kit", None, None, dt.datetime(2020, 6, 1, 10), None),
        (4, "AB-CD-P1", "Kit", 9, None, None, None),
        (5, "AB-CD-P2", "Cap", -1, None, dt.datetime(2020, 1, 1), None),
        (6, "AB-CD-P2", "Cap", 2, None, dt.datetime(2020, 1, 1), None),
    ], source_schema("crm_prd_info"))
    line = lambda number, product, day: (number, product, 1, day, None, None, 20, 2, 10)
    repeated = line("S2", "P1", D(2020, 5, 31))
    sales = spark.createDataFrame([
        line("S1", "P1", D(2019, 12, 31)), repeated, repeated, line("S3", "P1", D(2020, 6, 1)),
        line("S4", "P1", None), line("S5", "P2", D(2024, 1, 1)), line("S6", "P9", D(2024, 1, 1)), line("S7", None, D(2024, 1, 1)),
    ], SALES)
    got = order_lines.sales_margin(sales, versions).select("order_number", "product_id", "unit_cost", "gross_margin")
    assert rows(got) == [("S1", None, None, None), ("S2", 1, 4, 12), ("S2", 1, 4, 12), ("S3", 3, 0, 20),
                         ("S4", None, None, None), ("S5", 6, 2, 16), ("S6", None, None, None), ("S7", None, None, None)]


def test_quarantine_splits_every_line_once_and_reruns(spark):
    a, b, c = D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3)
    good = ("S1", "P1", 1, a, a, a, 20, 2, 10)
    sales = spark.createDataFrame([
        good, good,
        ("S2", "P1", 1, None, c, b, 20, 2, 10),
        ("S3", "P1", None, b, a, c, 21, 2, 10),
        ("S4", "P9", 9, a, b, c, 0, 0, 0),
        ("S5", None, 1, a, b, c, None, 2, 10),
    ], SALES)
    silver = {"silver_sales": sales,
              "silver_products": spark.createDataFrame([("P1",), ("P1",), (None,)], "prd_key string"),
              "silver_customers": spark.createDataFrame([(1,), (2,)], "cst_id bigint")}
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="strata-lines-"))
    for _ in range(2):
        got = jobs.quarantine_sales(warehouse, silver)
    assert {r.sls_ord_num: r.reasons for r in got.collect()} == {
        "S2": ["missing date", "date order"],
        "S3": ["date order", "measures", "unknown customer"],
        "S4": ["measures", "unknown product", "unknown customer"],
        "S5": ["measures", "unknown product"],
    }
    assert got.count() == 4
    assert rows(warehouse.table(jobs.TRUSTED, "sales")) == [good, good]


def test_small_dimensions_are_numbered_in_code_point_order(spark):
    places = spark.createDataFrame([("1", "n/a"), ("2", "France"), ("3", None), ("4", "Éire"), ("5", "France"), ("6", "france")], "cid string, cntry string")
    assert rows(gold.dim_location(places)) == [(1, "France"), (2, "france"), (3, "n/a"), (4, "Éire")]
    assert rows(gold.dim_location(places.limit(0))) == []
    kinds = spark.createDataFrame([("B_2", "Bikes", "Road", None), ("B_10", "Bikes", "City", "Yes")], "id string, cat string, subcat string, maintenance string")
    assert rows(gold.dim_category(kinds)) == [(1, "B_10", "Bikes", "City", "Yes"), (2, "B_2", "Bikes", "Road", None)]


def test_layer_tables_replace_an_older_layout(spark):
    warehouse = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="strata-layers-"), "wh"))
    warehouse.replace("silver", "crm_prd_info", spark.createDataFrame([(1, "AB-CD-P1")], "prd_id int, prd_key string"))
    jobs.create_layer_tables(spark, warehouse)
    assert all(warehouse.table(layer, name).isEmpty() for layer in ("bronze", "silver") for name in SOURCE_TABLES)
    columns = filled_columns(spark, "silver", ["crm_prd_info"]).collect()
    assert [(c.column_name, c.data_type, c.filled_values) for c in columns][:3] == [("prd_id", "bigint", 0), ("cat_id", "string", 0), ("prd_key", "string", 0)]
    assert {c.column_name: c.data_type for c in columns}["prd_end_dt"] == "date"
