"""Order lines judged one by one: what each earned, and whether it can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import product_number


def sales_margin(sales: DataFrame, crm_prd_info: DataFrame) -> DataFrame:
    """Gross margin of every cleaned order line, at the cost of the product version in force that day.

    Versions come from the raw product extract, whose start times decide between versions of one day.
    Each is in force until the next one's date, so a line meets one version at most. Lines before
    every version or without an order date have no product id, cost or margin.
    """
    start = F.col("prd_start_dt")
    version = F.struct(start.alias("at"), F.col("prd_id").cast("long").alias("product_id"), F.coalesce("prd_cost", F.lit(0)).alias("unit_cost"))
    by_day = (crm_prd_info.where(start.isNotNull())
              .groupBy(product_number("prd_key").alias("__pn"), start.cast("date").alias("__from"))
              .agg(F.max(version).alias("__version")))
    following = F.lead("__from").over(Window.partitionBy("__pn").orderBy("__from"))
    versions = by_day.withColumn("__until", following)
    in_force = ((F.col("sls_prd_key") == F.col("__pn")) & (F.col("sls_order_dt") >= F.col("__from"))
                & (F.col("__until").isNull() | (F.col("sls_order_dt") < F.col("__until"))))
    cost = F.col("__version.unit_cost")
    return sales.join(versions, in_force, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("__version.product_id").alias("product_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        cost.alias("unit_cost"),
        (F.col("sls_sales") - F.col("sls_quantity").cast("long") * cost).alias("gross_margin"),
    )


def with_reasons(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned order lines with ``reasons``: why a line can't be trusted, empty if it can.

    A missing date, dates out of order, measures that don't multiply up or aren't positive, and
    products or customers that the silver tables don't hold.
    """
    order, ship, due = (F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    amount, quantity, price = (F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price"))
    sound = (amount > 0) & (quantity > 0) & (price > 0) & (amount == quantity.cast("long") * price)
    failed = {
        "missing date": order.isNull() | ship.isNull() | due.isNull(),
        "date order": (order > ship) | (order > due) | (ship > due),
        "measures": ~F.coalesce(sound, F.lit(False)),
        "unknown product": F.col("__pn").isNull(),
        "unknown customer": F.col("__cid").isNull(),
    }
    reasons = F.array_compact(F.array(*(F.when(test, F.lit(reason)) for reason, test in failed.items())))
    return (sales.join(products.select(F.col("prd_key").alias("__pn")).distinct(), F.col("sls_prd_key") == F.col("__pn"), "left")
            .join(customers.select(F.col("cst_id").alias("__cid")).distinct(), F.col("sls_cust_id") == F.col("__cid"), "left")
            .select(*sales.columns, reasons.alias("reasons")))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how far that exceeds chance.

    Products of an order count once, whatever their lines and quantities. ``lift`` is the pair's
    orders over those expected if products were bought independently. A pair shows once, the product
    first in code point order as ``product_a``; lines without an order number are left out.
    """
    lines = lines.where("sls_ord_num IS NOT NULL")
    baskets = lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("sls_prd_key")).alias("products"))
    orders = lines.agg(F.count_distinct("sls_ord_num")).scalar()
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(sold.select(F.col("product").alias("product_a"), F.col("orders").alias("__a")), "product_a")
            .join(sold.select(F.col("product").alias("product_b"), F.col("orders").alias("__b")), "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together").cast("double") * orders / (F.col("__a").cast("double") * F.col("__b"))).alias("lift")))


# Reference SQL (DuckDB), over views named as the raw extracts.
BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details WHERE sls_prd_key IS NOT NULL),
sold AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
          FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, orders_together,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sls_ord_num) FROM crm_sales_details) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.p = product_a JOIN sold b ON b.p = product_b"""
