"""Repair missing, impossible and out-of-order dates of order lines from other lines of the same order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.customer_versions import LAST_ORDER_DATE
from strata.plans.silver import SILVER_CTES_SQL

DATES = {"order_date": "sls_order_dt", "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt"}


def _most_frequent(dates: Column, since: Column | None = None) -> Column:
    """Of an order's dates with their counts, the most frequent one, or the earliest of equally frequent
    ones. With ``since`` earlier dates don't count, unless it is NULL."""
    if since is not None:
        dates = F.filter(dates, lambda d: since.isNull() | (d["date"] >= since))
    return F.array_max(F.transform(dates, lambda d: F.struct(d["n"], -F.unix_date(d["date"]), d["date"].alias("date"))))["date"]


def repair_dates(sales: DataFrame, last_date: dt.date = LAST_ORDER_DATE) -> DataFrame:
    """Cleaned order lines with repaired dates, and where each date is from: 'own', 'order' (the most
    frequent one among the order's lines) or NULL, where there is none.

    Dates after ``last_date`` are errors. No line is shipped or due before it was ordered. Only lines that
    need a repair, and the lines of their orders, are shuffled; an order's dates come as counts, so even a
    huge order is small."""
    # The dates come out of an array, so that filters on them don't derive them again from the source's numbers.
    lines = (sales.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
                          F.inline(F.array(F.struct(*DATES.values()))))
             .select("order_number", "product_number", "customer_id", *(F.when(F.col(c) <= F.lit(last_date), F.col(c)).alias(name) for name, c in DATES.items())))
    sound = F.coalesce((F.col("shipping_date") >= F.col("order_date")) & (F.col("due_date") >= F.col("order_date")), F.lit(False))
    faulty = lines.where(~sound)

    kinds = F.explode(F.array(*(F.struct(F.lit(name).alias("kind"), F.col(name).alias("date")) for name in DATES)))
    dates = lines.join(faulty.select("order_number").distinct(), "order_number", "left_semi").select("order_number", kinds.alias("found"))
    counts = dates.where("found.date IS NOT NULL").groupBy("order_number", "found").agg(F.count("*").alias("n"))
    counted = lambda name: F.collect_list(F.when(F.col("found.kind") == name, F.struct("found.date", "n"))).alias(f"{name}s")
    orders = counts.groupBy("order_number").agg(*map(counted, DATES))

    repaired = faulty.join(orders, "order_number", "left").withColumn("ordered", F.coalesce("order_date", _most_frequent(F.col("order_dates"))))
    own = {"order_date": F.col("order_date")}
    for name in ("shipping_date", "due_date"):
        own[name] = F.when(F.col("ordered").isNull() | (F.col(name) >= F.col("ordered")), F.col(name))
    new = {"order_date": F.col("ordered")} | {n: F.coalesce(own[n], _most_frequent(F.col(f"{n}s"), F.col("ordered"))) for n in ("shipping_date", "due_date")}
    source = lambda name: F.when(own[name].isNotNull(), "own").when(new[name].isNotNull(), "order")
    keys = ["order_number", "product_number", "customer_id"]
    return (lines.where(sound).select(*keys, *(c for name in DATES for c in (F.col(name), F.lit("own").alias(f"{name}_source"))))
            .unionByName(repaired.select(*keys, *(c for name in DATES for c in (new[name].alias(name), source(name).alias(f"{name}_source"))))))


# Reference SQL (DuckDB): each faulty date looked up among the lines of its order.
def _lookup(column: str, since: str) -> str:
    return (f"(SELECT o.{column} FROM valid o WHERE o.sls_ord_num = l.sls_ord_num AND o.{column} IS NOT NULL AND {since} "
            f"GROUP BY o.{column} ORDER BY count(*) DESC, o.{column} LIMIT 1)")


REPAIRED_DATES_SQL = f"""WITH {SILVER_CTES_SQL},
valid AS (SELECT row_number() OVER () AS line, sls_ord_num, sls_prd_key, sls_cust_id,
  {", ".join(f"CASE WHEN {c} <= DATE '2050-01-01' THEN {c} END AS {c}" for c in DATES.values())} FROM silver_sales),
ordered AS (SELECT l.*, coalesce(l.sls_order_dt, {_lookup("sls_order_dt", "true")}) AS ordered FROM valid l),
own AS (SELECT *, CASE WHEN ordered IS NULL OR sls_ship_dt >= ordered THEN sls_ship_dt END AS ship,
  CASE WHEN ordered IS NULL OR sls_due_dt >= ordered THEN sls_due_dt END AS due FROM ordered),
repaired AS (SELECT l.*, coalesce(ship, {_lookup("sls_ship_dt", "(l.ordered IS NULL OR o.sls_ship_dt >= l.ordered)")}) AS shipped,
  coalesce(due, {_lookup("sls_due_dt", "(l.ordered IS NULL OR o.sls_due_dt >= l.ordered)")}) AS expected FROM own l)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
  ordered AS order_date, CASE WHEN sls_order_dt IS NOT NULL THEN 'own' WHEN ordered IS NOT NULL THEN 'order' END AS order_date_source,
  shipped AS shipping_date, CASE WHEN ship IS NOT NULL THEN 'own' WHEN shipped IS NOT NULL THEN 'order' END AS shipping_date_source,
  expected AS due_date, CASE WHEN due IS NOT NULL THEN 'own' WHEN expected IS NOT NULL THEN 'order' END AS due_date_source
FROM repaired"""
