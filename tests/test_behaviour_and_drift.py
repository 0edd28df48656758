"""Subtotals, buying phases, costs, stored summaries and late lines on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from strata.plans import active_customers, buying_phases, delivery_profiles, product_costs
from strata.sources.schemas import source_schema
from strata.sources.warehouse import Warehouse
from strata.streaming import daily_revenue
from tests.test_order_lines import SALES, rows

D = dt.date


def line(order, customer, day, amount):
    return (order, "P", customer, day, None, None, amount, 1, amount)


def test_phases_split_at_long_pauses(spark):
    sales = spark.createDataFrame([
        line("S1", 1, D(2020, 1, 1), 5), line("S1", 1, D(2020, 1, 1), 5), line("S2", 1, D(2020, 1, 1), None),
        line("S3", 1, D(2020, 3, 31), 1), line("S1", 1, D(2020, 3, 31), 1),  # 90 days later
        line("S1", 1, D(2020, 6, 30), 7),  # 91 days later
        line("S4", 1, None, 100), line("S5", 1, D(2060, 1, 1), 100), line("S6", None, D(2020, 1, 1), 100), line("S7", 2, D(2020, 2, 1), None),
    ], SALES)
    assert rows(buying_phases.buying_phases(sales)) == [
        (1, 1, D(2020, 1, 1), D(2020, 3, 31), None, 3, 12), (1, 2, D(2020, 6, 30), D(2020, 6, 30), 91, 1, 7),
        (2, 1, D(2020, 2, 1), D(2020, 2, 1), None, 1, None)]


def test_costs_come_from_the_nearest_version(spark):
    version = lambda i, key, cost, day: (i, key, "name", cost, "M", day and dt.datetime(2020, 1, day), None)
    products = spark.createDataFrame([
        version(1, "AA-BB-X", None, None), version(2, "AA-BB-X", -3, 2), version(3, "AA-BB-X", None, 3), version(4, "AA-BB-X", 0, 4),
        version(5, "AA-BB-X", None, 4), version(6, "AA-CC-X", None, 1), version(7, "AA-CC-X", None, 2)], source_schema("crm_prd_info"))
    found = {r.product_id: (r.cost, r.cost_source) for r in product_costs.repair_costs(products).collect()}
    assert found == {1: (3, "version"), 2: (3, "sign"), 3: (3, "version"), 4: (0, "own"), 5: (0, "version"), 6: (0, "default"), 7: (0, "default")}


def test_any_range_of_days_from_stored_summaries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="summaries_")
    first = [line("S", c, D(2020, 1, 1 + c % 20), 1) for c in range(60)] + [line("S", None, D(2020, 1, 1), 1), line("S", 99, None, 1), line("S", 98, D(2060, 1, 1), 1)]
    second = [line("S", c, D(2020, 12, 31), 1) for c in range(50, 80)] + [line("S", 1, D(2021, 1, 5), 1)]
    for batch in (first, second, second):  # a batch that arrives twice changes nothing
        days = active_customers.store_daily_customers(warehouse, spark.createDataFrame(batch, SALES))
    between = lambda a, b: active_customers.customers_between(days, a, b).first()[0]
    assert (between(D(2020, 1, 1), D(2020, 1, 2)), between(D(2020, 1, 1), D(2021, 12, 31)), between(D(2019, 1, 1), D(2019, 2, 1))) == (6, 80, 0)
    assert rows(active_customers.rolling_active_customers(days)) == [(D(2020, 1, 1), 60), (D(2020, 12, 1), 80), (D(2021, 1, 1), 31)]


def test_drift_is_the_largest_difference_of_shares(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="profiles_")
    schema = "delivery_date date, sls_sales int, sls_quantity int, sls_price int"
    day = lambda month: D(2020, month, 1)
    spring = [(day(1), i, 1, None) for i in range(1000)]
    autumn = [(day(4), i + 250, 1 if i % 2 else None, i) for i in range(1000)] + [(day(7), 100 * i, 2, i) for i in range(1000)]
    for batch in (spring, autumn, autumn):
        profiles = delivery_profiles.store_profiles(warehouse, spark.createDataFrame(batch, schema))
    assert profiles.count() == 9
    found = {(r.delivery_date.month, r.column_name): (r.null_share, r.drift and round(r.drift, 2), r.drifted) for r in delivery_profiles.delivery_drift(profiles).collect()}
    assert found[4, "sls_sales"] == (0.0, 0.25, True) and found[4, "sls_quantity"] == (0.5, 0.0, False) and found[4, "sls_price"] == (0.0, None, None)
    assert found[7, "sls_sales"][1] > 0.95 and found[7, "sls_quantity"] == (0.0, 1.0, True) and found[7, "sls_price"] == (0.0, 0.0, False)
    assert len(found) == 6


def test_late_lines_are_booked_as_corrections(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", prefix="late_")
    raw = lambda day, amount: ("S", "P", 1, day, None, None, amount, 1, amount)
    waves = [[raw(20200301, 1), raw(20200101, 2), raw(20600101, 4), raw(None, 8)],  # nothing came before, so only impossible dates are corrections
             [raw(20200131, 16), raw(20200130, 32), raw(20200401, 64)],  # 30 and 31 days behind 1 March
             [raw(20200301, 128), raw(20200302, 256)]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, source_schema("crm_sales_details")).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        for _ in range(2):  # started again with nothing new
            daily_revenue.stream_daily_revenue(spark, f"{tmp_path}/in/*", warehouse, f"{tmp_path}/checkpoint").awaitTermination()
    assert rows(daily_revenue.read_daily_revenue(warehouse)) == sorted([
        (D(2020, 1, 1), 2, 0), (D(2020, 1, 30), 32, 32), (D(2020, 1, 31), 16, 0), (D(2020, 3, 1), 129, 128), (D(2020, 3, 2), 256, 0),
        (D(2020, 4, 1), 64, 0), (D(2060, 1, 1), 4, 4), (None, 8, 8)], key=repr)
