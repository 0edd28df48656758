"""Phases of regular buying: each customer's orders, split at long pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.customer_versions import LAST_ORDER_DATE
from strata.plans.silver import SILVER_CTES_SQL

#: Days between two order dates that still belong to one phase.
LONGEST_PAUSE = 90


def buying_phases(sales: DataFrame, longest_pause: int = LONGEST_PAUSE, last_date: dt.date = LAST_ORDER_DATE) -> DataFrame:
    """One row for each customer and phase, from cleaned order lines.

    A pause of more than ``longest_pause`` days begins a new phase. Lines without a customer or an order
    date, or dated after ``last_date``, count nowhere. Only a customer's days are put in order, so one
    with very many lines is no larger than others.
    """
    lines = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(last_date))).select(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"), "sls_ord_num", "sls_sales")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    pause = F.date_diff("day", F.lag("day").over(by_day))
    days = lines.groupBy("customer_id", "day").agg(F.sum("sls_sales").alias("revenue")).withColumn("pause", pause)
    begins = F.coalesce(F.col("pause") > longest_pause, F.lit(True)).cast("int")
    days = days.withColumn("phase_number", F.sum(begins).over(by_day).cast("int"))
    key = ["customer_id", "phase_number"]
    phases = days.groupBy(*key).agg(
        F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date"),
        F.min_by("pause", "day").alias("pause_days"), F.sum("revenue").cast("long").alias("total_revenue"))
    # An order counts once in a phase, on whichever days its lines are dated.
    orders = (lines.select("customer_id", "day", "sls_ord_num").distinct().join(days.select(*key, "day"), ["customer_id", "day"])
              .groupBy(*key).agg(F.count_distinct("sls_ord_num").alias("total_orders")))
    return phases.join(orders, key).select(*key, "first_order_date", "last_order_date", "pause_days", "total_orders", "total_revenue")


# Reference SQL (DuckDB), over views named as the raw extracts.
BUYING_PHASES_SQL = f"""
WITH {SILVER_CTES_SQL},
lines AS (SELECT * FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2050-01-01'),
gaps AS (SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap FROM lines),
phased AS (SELECT *, 1 + count(CASE WHEN gap > {LONGEST_PAUSE} THEN 1 END) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase FROM gaps)
SELECT sls_cust_id AS customer_id, CAST(phase AS INTEGER) AS phase_number, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
  CAST(max(CASE WHEN gap > {LONGEST_PAUSE} THEN gap END) AS INTEGER) AS pause_days, count(DISTINCT sls_ord_num) AS total_orders,
  CAST(sum(sls_sales) AS BIGINT) AS total_revenue
FROM phased GROUP BY ALL"""
