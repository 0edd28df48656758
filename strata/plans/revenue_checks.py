"""Reports for people who doubt a revenue figure: where it comes from, and which days stand out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import repair_sales
from strata.plans.customer_versions import LAST_ORDER_DATE
from strata.plans.gold import STAR_CTES_SQL, StarSchema

#: Weeks before and after a day whose same weekday says what is usual.
WEEKS = 8
#: Multiples of the usual deviation from which a day is unusual.
UNUSUAL = 10


def reconcile_revenue(star: StarSchema, crm_sales_details: DataFrame) -> DataFrame:
    """Five steps from the raw order lines' revenue to that of the fact, each with its rows and its revenue.

    Steps 1 to 4 add up to step 5. The lines are read once: a line's repaired amount and the number of
    dimension rows that it matches are known beside its raw amount.
    """
    raw, silver, w = F.col("raw_sales"), F.col("sls_sales"), F.col("__w")
    lines = star.weighted_lines(sales=crm_sales_details.select(
        "sls_prd_key", F.col("sls_cust_id").cast("long").alias("sls_cust_id"), F.col("sls_sales").cast("long").alias("raw_sales"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"), "sls_quantity", "sls_price"))
    one, amount = F.lit(1).cast("long"), lambda c: F.coalesce(c, F.lit(0).cast("long"))
    changed, missing = ~raw.eqNullSafe(silver), raw.isNull() | (raw <= 0)
    steps = {
        "raw": (one, amount(raw)),
        "missing or not positive": tuple(F.when(changed & missing, x) for x in (one, amount(silver) - amount(raw))),
        "not quantity times price": tuple(F.when(changed & ~missing, x) for x in (one, amount(silver) - amount(raw))),
        "repeated matches": (w - 1, amount(silver) * (w - 1)),
        "gold": (w, amount(silver) * w),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return lines.agg(F.array(*(
        F.struct(F.lit(i).alias("step"), F.lit(cause).alias("cause"), total(rows).alias("rows"), total(revenue).alias("revenue"))
        for i, (cause, (rows, revenue)) in enumerate(steps.items(), 1))).alias("steps")).select(F.inline("steps"))


def _median(values: Column) -> Column:
    """The median of an array of numbers; NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_sales_days(star: StarSchema, last_date: dt.date = LAST_ORDER_DATE) -> DataFrame:
    """Days on which a category's revenue differs from the usual by more than ``UNUSUAL`` times the usual deviation.

    The usual is the median of the same weekday in the weeks around, which follows seasons and ignores
    single outliers; days without sales count as 0. Lines are summed per product and day before anything
    else, so the windows see one row for each category and day.
    """
    dated = star.sales.where(F.col("sls_order_dt") <= F.lit(last_date))
    daily = (star.weighted_lines(product_side=False, sales=dated).groupBy("sls_prd_key", F.col("sls_order_dt").alias("order_date"))
             .agg(F.sum(F.col("revenue") * F.col("__w")).alias("revenue")))
    products = star.product_rows.select(F.col("product_number").alias("__pn"), "category")
    sold = (daily.join(products, F.col("sls_prd_key") == F.col("__pn"), "left").groupBy("category", "order_date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))
    # Days until the next one with sales are filled in, so a category's weeks have no gaps.
    following = F.lead("order_date").over(Window.partitionBy("category").orderBy("order_date"))
    until = F.coalesce(F.date_sub(following, 1), "order_date")
    days = (sold.withColumn("until", until).select("category", "order_date", "revenue", F.explode(F.sequence("order_date", "until")).alias("day"))
            .select("category", F.col("day").alias("order_date"), F.when(F.col("day") == F.col("order_date"), F.col("revenue")).otherwise(0).alias("revenue")))
    same_weekday = Window.partitionBy("category", F.dayofweek("order_date")).orderBy("order_date")
    around = F.concat(*(F.collect_list("revenue").over(same_weekday.rowsBetween(*rows)) for rows in ((-WEEKS, -1), (1, WEEKS))))
    usual = days.withColumn("around", around).where(F.size("around") > 0).withColumn("expected_revenue", _median(F.col("around")))
    spread = _median(F.transform("around", lambda r: F.abs(r - F.col("expected_revenue"))))
    return (usual.withColumn("spread", spread).where(F.abs(F.col("revenue") - F.col("expected_revenue")) > UNUSUAL * F.col("spread"))
            .select("category", "order_date", "revenue", "expected_revenue", "spread"))


# Reference SQL (DuckDB), over views named as the raw extracts.
RECONCILE_REVENUE_SQL = f"""
WITH {STAR_CTES_SQL},
pairs AS (SELECT r.sls_sales AS raw, s.sls_sales AS silver FROM (SELECT *, row_number() OVER () AS n FROM crm_sales_details) r
  POSITIONAL JOIN (SELECT * FROM silver_sales) s),
changed AS (SELECT *, raw IS NULL OR raw <= 0 AS missing, coalesce(silver, 0) - coalesce(raw, 0) AS more FROM pairs WHERE raw IS DISTINCT FROM silver),
steps AS (
  SELECT 1 AS step, 'raw' AS cause, count(*) AS rows, sum(sls_sales) AS revenue FROM crm_sales_details
  UNION ALL SELECT 2, 'missing or not positive', count(*), sum(more) FROM changed WHERE missing
  UNION ALL SELECT 3, 'not quantity times price', count(*), sum(more) FROM changed WHERE NOT missing
  UNION ALL SELECT 4, 'repeated matches', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales),
    (SELECT sum(sales_amount) FROM fact_sales) - (SELECT sum(sls_sales) FROM silver_sales)
  UNION ALL SELECT 5, 'gold', count(*), sum(sales_amount) FROM fact_sales)
SELECT step, cause, rows, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue FROM steps"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH {STAR_CTES_SQL},
sold AS (SELECT coalesce(p.category, '') AS category, f.order_date, sum(f.sales_amount) AS revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date <= DATE '2050-01-01' GROUP BY ALL),
days AS (SELECT category, CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM sold GROUP BY category),
filled AS (SELECT d.category, d.order_date, coalesce(s.revenue, 0) AS revenue FROM days d LEFT JOIN sold s USING (category, order_date)),
around AS (SELECT a.category, a.order_date, a.revenue, b.revenue AS other FROM filled a
  JOIN (SELECT unnest(range(-{WEEKS}, {WEEKS + 1})) AS week) w ON week <> 0
  JOIN filled b ON a.category = b.category AND b.order_date = a.order_date + 7 * CAST(week AS INTEGER)),
usual AS (SELECT *, median(other) OVER (PARTITION BY category, order_date) AS expected FROM around)
SELECT nullif(category, '') AS category, order_date, CAST(revenue AS BIGINT) AS revenue, CAST(expected AS DOUBLE) AS expected_revenue,
  CAST(median(abs(other - expected)) AS DOUBLE) AS spread
FROM usual GROUP BY category, order_date, revenue, expected HAVING abs(revenue - expected) > {UNUSUAL} * median(abs(other - expected))"""
