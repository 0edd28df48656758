"""Distinct customers over any range of days, from one stored summary for each day.

A summary is a sketch of the day's customer ids. Sketches merge without counting anyone twice, so a
range of days needs no order lines, and lines that arrive twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.customer_versions import LAST_ORDER_DATE
from strata.sources.warehouse import Warehouse

#: Binary logarithm of a sketch's size: a standard error of 0.4 % in at most 64 KB for each day.
SKETCH_SIZE = 16
TABLE = "daily_customers"


def daily_customers(sales: DataFrame) -> DataFrame:
    """A sketch of the customer ids of each order day. Lines without a customer or a possible date have no part."""
    dated = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(LAST_ORDER_DATE)))
    return dated.groupBy(F.col("sls_order_dt").alias("order_date")).agg(F.hll_sketch_agg("sls_cust_id", SKETCH_SIZE).alias("customers"))


def store_daily_customers(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Merge cleaned order lines into the stored summaries, and return these."""
    days = daily_customers(sales)
    if warehouse.exists("gold", TABLE):
        days = warehouse.table("gold", TABLE).unionByName(days).groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))
    warehouse.replace("gold", TABLE, days)
    return warehouse.table("gold", TABLE)


def customers_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: the estimated number of distinct customers from ``first`` to ``last``, both included."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return days.where(F.col("order_date").between(first, last)).agg(F.coalesce(merged, F.lit(0)).alias("active_customers"))


def rolling_active_customers(days: DataFrame, months: int = 12) -> DataFrame:
    """For each month with orders, the customers of that month and of those before it, ``months`` in all."""
    monthly = days.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    counted_in = monthly.select("month", "customers", later.alias("later")).select(F.add_months("month", F.col("later")).alias("month"), "customers")
    return (counted_in.join(monthly.select("month"), "month", "left_semi")
            .groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers")))
