"""Revenue, units, orders and customers by country, category and year, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.gold import STAR_CTES_SQL, StarSchema

ATTRIBUTES = ["country", "category", "order_year"]


def _grouped(level: int) -> list[str]:
    """The attributes that a subtotal of this ``grouping_id`` keeps apart; each set bit sums one up."""
    return [a for bit, a in zip((4, 2, 1), ATTRIBUTES) if not level & bit]


def _counted_once(key: list[str], count: str) -> list[F.Column]:
    """Per level, ``count`` on one row for each ``key`` and subtotal and 0 on the others, so that sums of it
    are distinct counts. The rows hold each key once for each combination of attributes.

    In a key's sorted rows a subtotal begins where one of its attributes changes, if these are sorted by
    first. So three sort orders serve all eight levels."""
    first = {}
    for i in range(len(ATTRIBUTES)):
        order = ATTRIBUTES[i:] + ATTRIBUTES[:i]
        rows = Window.partitionBy(*key).orderBy(*order)
        begins = F.row_number().over(rows) == 1
        first.setdefault(frozenset(), begins)
        for n, attribute in enumerate(order, 1):
            begins = begins | ~F.col(attribute).eqNullSafe(F.lag(attribute).over(rows))
            first.setdefault(frozenset(order[:n]), begins)
    return [F.when(F.col(key[0]).isNotNull() & first[frozenset(_grouped(level))], F.col(count)).otherwise(0).alias(f"{count}_{level}") for level in range(8)]


def sales_cube(star: StarSchema) -> DataFrame:
    """One row for each combination of values of every subset of the attributes.

    An attribute that is summed up is NULL and flagged, which tells a total from an unknown value. Orders
    and customers are distinct in every row. They are marked once for each subtotal where their own rows
    meet, of which there are at most as many as combinations, so only the small table of combinations is
    summed up eight times, never the order lines.
    """
    customers = star.customer_rows.groupBy(F.col("customer_id").alias("__cid"), "country").agg(F.count(F.lit(1)).alias("customers"))
    products = star.product_rows.groupBy(F.col("product_number").alias("__pn"), "category").agg(F.count(F.lit(1)).alias("__pm"))
    weight = F.coalesce("customers", F.lit(1)) * F.coalesce("__pm", F.lit(1))  # how often the fact repeats a line
    lines = (star.sales.join(products, F.col("sls_prd_key") == F.col("__pn"), "left")
             .join(customers, F.col("sls_cust_id") == F.col("__cid"), "left")
             .select("sls_ord_num", "__cid", "customers", "country", "category", F.year("sls_order_dt").alias("order_year"),
                     (F.col("sls_sales") * weight).alias("revenue"), (F.col("sls_quantity") * weight).alias("units")))
    # A customer's dimension rows are counted by country, so rows of different countries add up.
    buyers = lines.groupBy("__cid", "customers", *ATTRIBUTES).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    orders = lines.select("sls_ord_num", *ATTRIBUTES, F.lit(1).cast("long").alias("orders")).where("sls_ord_num IS NOT NULL").distinct()
    marked = (buyers.select(*ATTRIBUTES, "revenue", "units", *_counted_once(["__cid", "country"], "customers"))
              .unionByName(orders.select(*ATTRIBUTES, *_counted_once(["sls_ord_num"], "orders")), allowMissingColumns=True))
    sums = [c for c in marked.columns if c not in ATTRIBUTES]
    combinations = marked.groupBy(*ATTRIBUTES).agg(*(F.sum(c).alias(c) for c in sums))
    at_level = lambda count: F.coalesce(F.get(F.array(*(F.sum(f"{count}_{level}") for level in range(8))), F.grouping_id().cast("int")), F.lit(0))
    return combinations.cube(*ATTRIBUTES).agg(
        *((F.grouping(a) == 1).alias(flag) for a, flag in zip(ATTRIBUTES, ("all_countries", "all_categories", "all_years"))),
        F.sum("revenue").cast("long").alias("total_revenue"), F.sum("units").cast("long").alias("total_items_sold"),
        at_level("orders").cast("long").alias("total_orders"), at_level("customers").cast("long").alias("total_customers"))


# Reference SQL (DuckDB), over views named as the raw extracts.
SALES_CUBE_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT country, category, CAST(year(order_date) AS INTEGER) AS order_year, grouping(country) = 1 AS all_countries,
  grouping(category) = 1 AS all_categories, grouping(year(order_date)) = 1 AS all_years,
  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
  count(DISTINCT order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY CUBE (country, category, year(order_date))"""
