"""Customer versions and repaired dates on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import customer_versions, order_dates, queries
from strata.plans.silver import clean_sales
from strata.sources.schemas import source_schema
from tests.compare import multiset_diff
from tests.conftest import duck_for, sf_dir
from tests.test_order_lines import SALES, rows

D = dt.date


def test_each_line_meets_the_customer_of_its_day(spark):
    record = lambda i, last, day, status="M": (i, f"CM{i}", " Ann ", last, status, "F", day)
    customers = spark.createDataFrame([
        record(1, "Lee", D(2020, 1, 10)), record(1, "Lee ", D(2020, 3, 1), "m"),  # the same once cleaned
        record(1, "Ray", D(2020, 5, 1)), record(1, None, D(2020, 6, 1)), record(1, "Lee", D(2020, 7, 1)), record(1, "Old", None),
        record(1, "Lee", D(2020, 7, 1)),
        record(2, "Undated", None), record(2, "Undated", None), record(None, "Nobody", D(2020, 1, 1)), record(3, "Idle", D(2021, 1, 1)),
    ], source_schema("crm_cust_info"))
    line = lambda customer, day, amount: ("S", "P", customer, day, None, None, amount, 1, amount)
    sales = spark.createDataFrame([
        line(1, D(2019, 1, 1), 1), line(1, D(2020, 4, 30), 2), line(1, D(2020, 5, 1), 4), line(1, D(2020, 5, 1), 4), line(1, D(2020, 6, 30), None),
        line(1, D(2024, 1, 1), 8), line(1, None, 100), line(1, D(2060, 1, 1), 100), line(2, D(2001, 1, 1), 5), line(9, D(2020, 1, 1), 100), line(None, D(2020, 1, 1), 100),
    ], SALES)
    found = customer_versions.customer_history(customers, sales).select("customer_id", "last_name", "valid_from", "valid_to", "order_lines", "total_revenue")
    assert rows(found) == sorted([
        (1, "Lee", D(2020, 1, 10), D(2020, 4, 30), 2, 3), (1, "Ray", D(2020, 5, 1), D(2020, 5, 31), 2, 8), (1, None, D(2020, 6, 1), D(2020, 6, 30), 1, None),
        (1, "Lee", D(2020, 7, 1), None, 1, 8), (2, "Undated", None, None, 1, 5), (3, "Idle", D(2021, 1, 1), None, 0, None)], key=repr)


def test_every_dated_line_of_a_known_customer_counts_once(spark):
    star = queries.star_schema(spark, sf_dir("odd"))
    history = queries.customer_history(spark, sf_dir("odd"))
    assert history.count() == history.select("customer_id", "valid_from").distinct().count()
    lines = star.sales.where("sls_order_dt <= DATE'2050-01-01'").join(star.customers, star.sales.sls_cust_id == star.customers.cst_id, "left_semi")
    assert history.selectExpr("sum(order_lines)", "sum(total_revenue)").first() == lines.selectExpr("count(*)", "sum(sls_sales)").first()


def test_dates_come_from_the_same_order(spark):
    a, b, c, d = (D(2020, 1, i) for i in (1, 2, 3, 4))
    line = lambda order, *dates: (order, "P", 1, *dates, 1, 1, 1)
    sales = spark.createDataFrame([
        line("S1", b, c, d), line("S1", b, c, d), line("S1", None, a, D(2060, 1, 1)), line("S1", a, a, None),
        line("S2", None, b, None), line("S2", None, None, None), line("S3", c, a, b), line(None, None, a, a),
    ], SALES)
    found = order_dates.repair_dates(sales).drop("product_number", "customer_id")
    assert rows(found) == sorted([
        ("S1", b, "own", c, "own", d, "own"), ("S1", b, "own", c, "own", d, "own"), ("S1", b, "order", c, "order", d, "order"), ("S1", a, "own", a, "own", d, "order"),
        ("S2", None, None, b, "own", None, None), ("S2", None, None, b, "order", None, None), ("S3", c, "own", None, None, None, None),
        (None, None, None, a, "own", a, "own")], key=repr)


def test_filters_on_repaired_dates_use_derived_dates(spark):
    sales = clean_sales(spark.createDataFrame([("S", "P", 1, 20200101, 20200102, 20200103, 1, 1, 1)], source_schema("crm_sales_details")))
    plan = order_dates.repair_dates(sales)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "make_date" in line]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_dates_match_the_reference_sql(spark, folder):
    got = queries.repair_sales_dates(spark, sf_dir(folder)).toPandas()
    want = duck_for(sf_dir(folder)).execute(order_dates.REPAIRED_DATES_SQL).df()
    assert multiset_diff(got, want, want.columns) == ([], [])
