"""Analytical reports on the star schema.

Every report reads a :class:`~strata.plans.gold.StarSchema`. Measures over
the fact are computed from order lines pre-aggregated to the grain the report
needs and weighted by dimension fan-out, which equals summing the fact rows
themselves (a left join repeats a line once per matching dimension row) but
lets partial aggregation shrink hot keys before any join shuffle.
Dimension-only reports read dimension rows without surrogate keys when the
key is not part of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import truncated_avg, truncating_div, years_between
from strata.operators import top_n, top_ranked
from strata.plans.gold import STAR_CTES_SQL, StarSchema




def _sum_weighted(col: str) -> F.Column:
    return F.sum(F.col(col) * F.col("__w")).cast("long")


# ---------------------------------------------------------------------------
# Dimension profiles
# ---------------------------------------------------------------------------

def customer_countries(star: StarSchema) -> DataFrame:
    """Distinct countries of the customer dimension; NULL (no location) is one value."""
    return star.customer_rows.select("country").distinct()


def product_hierarchy(star: StarSchema) -> DataFrame:
    """Distinct (category, subcategory, product name) of the product dimension, sorted."""
    cols = ["category", "subcategory", "product_name"]
    return star.product_rows.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def customer_age_range(star: StarSchema, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birth dates and their ages in calendar years at ``as_of``."""
    agg = star.customer_rows.agg(
        F.min("birthdate").alias("oldest_customer"), F.max("birthdate").alias("youngest_customer"))
    return agg.select(
        "oldest_customer",
        years_between("oldest_customer", as_of).cast("int").alias("oldest_age"),
        "youngest_customer",
        years_between("youngest_customer", as_of).cast("int").alias("youngest_age"),
    )


def total_products(star: StarSchema) -> DataFrame:
    """Products in the dimension, sold or not (one key per row)."""
    return star.product_rows.agg(F.count(F.lit(1)).alias("total_products"))


def total_customers(star: StarSchema) -> DataFrame:
    """Customers in the dimension, buying or not (fan-out rows counted, from per-id multiplicities)."""
    total = F.coalesce(F.sum("__cm"), F.lit(0)).cast("long")
    return star.customer_multiplicity.agg(total.alias("total_customers"))


def customers_by_country(star: StarSchema) -> DataFrame:
    """Customers per country, largest first."""
    return (star.customer_rows.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


def approx_customers_by_country(star: StarSchema, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per country, from mergeable HyperLogLog++ sketches.

    Sketches are fixed-size per group, so the aggregate never holds the set of
    keys; relative standard deviation ``rsd`` (1% by default).
    """
    return (star.dim_customers.groupBy("country")
            .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
            .orderBy(F.col("approx_customers").desc()))


def customers_by_gender(star: StarSchema) -> DataFrame:
    """Customers per resolved gender, largest first."""
    return (star.customer_rows.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


def products_by_category(star: StarSchema) -> DataFrame:
    """Current products per category (NULL without a subcategory row), largest first."""
    return (star.product_rows.groupBy("category").agg(F.count(F.lit(1)).alias("total_products"))
            .orderBy(F.col("total_products").desc()))


def avg_cost_by_category(star: StarSchema) -> DataFrame:
    """Truncated average product cost per category, highest first.

    The output column keeps its established name ``average_price`` although it holds cost,
    so existing dashboards keep working.
    """
    return (star.product_rows.groupBy("category").agg(truncated_avg("cost").alias("average_price"))
            .orderBy(F.col("average_price").desc_nulls_last()))


# ---------------------------------------------------------------------------
# Fact totals
# ---------------------------------------------------------------------------

def order_date_range(star: StarSchema) -> DataFrame:
    """First and last order date and calendar years spanned.

    Left joins never drop a line, so the fact's dates are the cleaned lines' dates.
    """
    agg = star.order_lines.agg(F.min("sls_order_dt").alias("first_order_date"),
                         F.max("sls_order_dt").alias("last_order_date"))
    return agg.select("first_order_date", "last_order_date",
                      years_between("first_order_date", "last_order_date").cast("int").alias("years_of_sales"))


def _fact_totals(star: StarSchema) -> DataFrame:
    lines = star.weighted_lines()
    return lines.agg(
        _sum_weighted("revenue").alias("total_sales"),
        _sum_weighted("units").alias("total_items_sold"),
        truncating_div(F.sum(F.col("price_sum") * F.col("__w")),
                       F.sum(F.col("price_count") * F.col("__w"))).alias("average_price"),
    )


def total_sales(star: StarSchema) -> DataFrame:
    """Sum of sales over all fact rows (fan-out and repeated lines included)."""
    return _fact_totals(star).select("total_sales")


def total_items_sold(star: StarSchema) -> DataFrame:
    """Sum of quantity over all fact rows."""
    return _fact_totals(star).select("total_items_sold")


def average_price(star: StarSchema) -> DataFrame:
    """Unweighted average unit price over fact rows, truncated toward zero."""
    return _fact_totals(star).select("average_price")


def total_orders(star: StarSchema) -> DataFrame:
    """Distinct order numbers; joins never add or remove order numbers."""
    return star.order_lines.agg(F.count_distinct("sls_ord_num").alias("total_orders"))


def approx_total_orders(star: StarSchema, rsd: float = 0.004) -> DataFrame:
    """Approximate distinct order numbers from a HyperLogLog++ sketch."""
    return star.order_lines.agg(F.approx_count_distinct("sls_ord_num", rsd).alias("approx_total_orders"))


def kpi_report(star: StarSchema) -> DataFrame:
    """Six headline measures as (measure_name, meausure_value) rows in a fixed order.

    The three fact sums come from one aggregate, unpivoted with ``stack``; the
    counts are one aggregate each; the single-row results are unioned. The
    value column keeps its established spelling ``meausure_value`` for existing consumers.
    """
    fact = _fact_totals(star).selectExpr(
        "stack(3, 0, 'Total Sales', total_sales, 1, 'Total Items Sold', total_items_sold, "
        "2, 'Average Price', average_price) AS (__pos, measure_name, meausure_value)")
    counts = [
        total_orders(star).select(F.lit(3).alias("__pos"), F.lit("Total Orders").alias("measure_name"),
                                  F.col("total_orders").alias("meausure_value")),
        total_products(star).select(F.lit(4).alias("__pos"), F.lit("Total Products").alias("measure_name"),
                                    F.col("total_products").alias("meausure_value")),
        total_customers(star).select(F.lit(5).alias("__pos"), F.lit("Total Customers").alias("measure_name"),
                                     F.col("total_customers").alias("meausure_value")),
    ]
    out = fact
    for c in counts:
        out = out.unionByName(c)
    return (out.withColumn("meausure_value", F.col("meausure_value").cast("long"))
            .orderBy("__pos").drop("__pos"))


# ---------------------------------------------------------------------------
# Measures by dimension
# ---------------------------------------------------------------------------

def _by_product_attr(star: StarSchema, attrs: list[str]) -> DataFrame:
    """Revenue and units per product attribute, fan-out of customers weighted in."""
    lines = star.weighted_lines(product_side=False)
    per_product = lines.groupBy("sls_prd_key").agg(
        _sum_weighted("revenue").alias("revenue"), _sum_weighted("units").alias("units"))
    p = star.product_rows.select(F.col("product_number").alias("__pn"), *attrs)
    joined = per_product.join(p, F.col("sls_prd_key") == F.col("__pn"), "left")
    return joined.groupBy(*attrs).agg(F.sum("revenue").alias("total_revenue"),
                                      F.sum("units").alias("total_items_sold"))


def _by_customer(star: StarSchema, attrs: list[str], keyed: bool) -> DataFrame:
    """Revenue and units per customer attribute, fan-out of products weighted in."""
    lines = star.weighted_lines(customer_side=False)
    per_customer = lines.groupBy("sls_cust_id").agg(
        _sum_weighted("revenue").alias("revenue"), _sum_weighted("units").alias("units"))
    dim = star.dim_customers if keyed else star.customer_rows
    c = dim.select(F.col("customer_id").alias("__cid"), *attrs)
    joined = per_customer.join(c, F.col("sls_cust_id") == F.col("__cid"), "left")
    return joined.groupBy(*attrs).agg(F.sum("revenue").alias("total_revenue"),
                                      F.sum("units").alias("total_items_sold"))


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Revenue per product category; unknown or uncategorised products share NULL."""
    return (_by_product_attr(star, ["category"]).select("category", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def _product_name_revenue(star: StarSchema) -> DataFrame:
    return _by_product_attr(star, ["product_name"]).select("product_name", "total_revenue")


def top_products(star: StarSchema, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue (names, not keys, are grouped)."""
    return top_n(_product_name_revenue(star), "total_revenue", k, tiebreak=["product_name"])


def top_products_ranked(star: StarSchema, k: int = 5) -> DataFrame:
    """Product names whose revenue rank is within k, ties included."""
    return top_ranked(_product_name_revenue(star), "total_revenue", k, rank_name="revenue_rank")


def bottom_products(star: StarSchema, k: int = 5) -> DataFrame:
    """The k product names with the lowest revenue among names that sold."""
    return top_n(_product_name_revenue(star), "total_revenue", k, ascending=True, tiebreak=["product_name"])


def bottom_products_ranked(star: StarSchema, k: int = 5) -> DataFrame:
    """Product names whose ascending revenue rank is within k, ties included."""
    return top_ranked(_product_name_revenue(star), "total_revenue", k, ascending=True,
                      rank_name="revenue_rank")


def revenue_by_customer(star: StarSchema) -> DataFrame:
    """Revenue per customer key; lines without a customer form one NULL group."""
    cols = ["customer_key", "first_name", "last_name"]
    return (_by_customer(star, cols, keyed=True).select(*cols, "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def top_customers(star: StarSchema, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue."""
    cols = ["customer_key", "first_name", "last_name"]
    return top_n(_by_customer(star, cols, keyed=True).select(*cols, "total_revenue"),
                 "total_revenue", k, tiebreak=["customer_key"])


def items_by_country(star: StarSchema) -> DataFrame:
    """Units sold per customer country; no customer or no location share NULL."""
    return (_by_customer(star, ["country"], keyed=False).select("country", "total_items_sold")
            .orderBy(F.col("total_items_sold").desc_nulls_last()))


def revenue_by_country_and_category(star: StarSchema) -> DataFrame:
    """Revenue and units per (customer country, product category)."""
    lines = star.weighted_lines(product_side=False, customer_side=False)
    p = star.product_rows.select(F.col("product_number").alias("__pn"), "category")
    c = star.customer_rows.select(F.col("customer_id").alias("__cid"), "country")
    # Customers buy many products of few categories, so sums by category are what the larger join moves.
    per_category = lines.join(p, F.col("sls_prd_key") == F.col("__pn"), "left").groupBy("category", "sls_cust_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    joined = per_category.join(c, F.col("sls_cust_id") == F.col("__cid"), "left")
    return (joined.groupBy("country", "category")
            .agg(F.sum("revenue").alias("total_revenue"), F.sum("units").alias("total_items_sold"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def _customer_orders(star: StarSchema) -> DataFrame:
    """(customer_id, order_number) pairs; distinct counts ignore product fan-out."""
    return star.sales.select("sls_cust_id", "sls_ord_num").distinct()


def fewest_orders_customers(star: StarSchema, k: int = 3) -> DataFrame:
    """The k customers with the fewest distinct orders among those who ordered."""
    c = star.dim_customers.select(F.col("customer_id").alias("__cid"), "customer_key", "first_name",
                                  "last_name")
    joined = _customer_orders(star).join(c, F.col("sls_cust_id") == F.col("__cid"), "left")
    counts = joined.groupBy("customer_key", "first_name", "last_name").agg(
        F.count_distinct("sls_ord_num").alias("total_orders"))
    return top_n(counts, "total_orders", k, ascending=True, tiebreak=["customer_key"])


def sales_by_year(star: StarSchema) -> DataFrame:
    """Revenue, units, orders and buying customers per order year, oldest first."""
    year = F.year("sls_order_dt").alias("order_year")
    sales = star.sales.withColumn("order_year", year)
    lines = star.weighted_lines("order_year", sales=sales)
    sums = lines.groupBy("order_year").agg(_sum_weighted("revenue").alias("total_revenue"),
                                           _sum_weighted("units").alias("total_items_sold"))
    orders = sales.groupBy(F.col("order_year").alias("__y_orders")).agg(
        F.count_distinct("sls_ord_num").alias("total_orders"))
    # Distinct customer keys per year: each matched customer id brings all its dimension rows.
    ids = sales.filter(F.col("sls_cust_id").isNotNull()).select("order_year", "sls_cust_id").distinct()
    buyers = (star.with_customer_multiplicity(ids)
              .groupBy(F.col("order_year").alias("__y_buyers")).agg(F.sum("__cm").alias("total_customers")))
    return (sums.join(orders, F.col("order_year").eqNullSafe(F.col("__y_orders")))
            .join(buyers, F.col("order_year").eqNullSafe(F.col("__y_buyers")), "left")
            .select(F.col("order_year").cast("int").alias("order_year"), "total_revenue", "total_items_sold",
                    "total_orders",
                    F.coalesce(F.col("total_customers"), F.lit(0).cast("long")).alias("total_customers"))
            .orderBy(F.col("order_year").asc_nulls_first()))


def customer_order_summary(star: StarSchema) -> DataFrame:
    """Per customer key: distinct orders, revenue, units, first and last order date.

    Lines without a customer form one NULL group; customers without lines are absent.
    """
    lines = star.weighted_lines("sls_ord_num", "sls_order_dt", customer_side=False)
    per_line_group = lines.select("sls_cust_id", "sls_ord_num", "sls_order_dt",
                                  (F.col("revenue") * F.col("__w")).alias("revenue"),
                                  (F.col("units") * F.col("__w")).alias("units"))
    # A line gives one row with its order and one with its measures. The measures then shrink to a row per
    # customer before anything is shuffled, and the many rows of a customer's orders carry nothing else.
    measures = ("revenue", "units", "sls_order_dt")
    split = star.with_customer_keys(per_line_group).withColumn("__measured", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "customer_key", F.when(~F.col("__measured"), F.col("sls_ord_num")).alias("sls_ord_num"),
        *[F.when(F.col("__measured"), F.col(c)).alias(c) for c in measures])
    per_order = split.groupBy("customer_key", "sls_ord_num").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"))
    return per_order.groupBy("customer_key").agg(
        F.count("sls_ord_num").alias("total_orders"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.sum("units").cast("long").alias("total_items_sold"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


# Thresholds of the buying-behaviour segments.
SEGMENT_MIN_LIFESPAN_MONTHS = 12
SEGMENT_VIP_REVENUE = 5000


def customer_segments(star: StarSchema, min_lifespan_months: int = SEGMENT_MIN_LIFESPAN_MONTHS,
                      vip_revenue: int = SEGMENT_VIP_REVENUE) -> DataFrame:
    """Customers grouped by buying behaviour.

    Lifespan is the number of calendar-month boundaries between a customer's
    first and last order (as years are counted elsewhere: 31 January to 1
    February is one month). Customers with a lifespan of at least ``min_lifespan_months`` are
    'VIP' when their revenue exceeds ``vip_revenue`` and 'Regular' otherwise;
    shorter histories are 'New'. Lines without a customer are left out.
    Output: one row per segment with the customers, their revenue, orders
    and average revenue per customer, largest segment first.
    """
    summary = customer_order_summary(star).filter(F.col("customer_key").isNotNull())
    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    lifespan = month_index("last_order_date") - month_index("first_order_date")
    segment = (F.when(F.col("first_order_date").isNull(), F.lit("New"))
               .when((lifespan >= min_lifespan_months) & (F.col("total_revenue") > vip_revenue), F.lit("VIP"))
               .when(lifespan >= min_lifespan_months, F.lit("Regular"))
               .otherwise(F.lit("New")))
    return (summary.withColumn("segment", segment).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.sum("total_revenue").cast("long").alias("total_revenue"),
                 F.sum("total_orders").cast("long").alias("total_orders"),
                 truncating_div(F.sum("total_revenue"), F.count(F.lit(1))).alias("avg_revenue_per_customer"))
            .orderBy(F.col("total_customers").desc(), "segment"))


def product_lifecycle(star: StarSchema) -> DataFrame:
    """Each product number's life: versions, cost changes, current state and sales span.

    Per cleaned product number (all versions, every category filing): number
    of versions, first and latest version start, first and current cost, how
    often the cost changed between consecutive versions, whether a version is
    current, and from the order lines the first and last order date, orders,
    units and revenue (NULL sales measures for products that never sold).
    Gold holds current versions only, so this report reads the silver tables.
    """
    versions = star.silver["silver_products"].select("prd_key", "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt")
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), "prd_id")
    changed = (F.lag("prd_cost").over(w).isNotNull() & (F.lag("prd_cost").over(w) != F.col("prd_cost"))).cast("int")
    life = (versions.withColumn("__changed", changed)
            .withColumn("__seq", F.row_number().over(w))
            .groupBy("prd_key").agg(
                F.count(F.lit(1)).alias("versions"),
                F.min("prd_start_dt").alias("first_start_date"),
                F.max("prd_start_dt").alias("last_start_date"),
                F.min_by("prd_cost", "__seq").alias("first_cost"),
                F.max_by("prd_cost", "__seq").alias("latest_cost"),
                F.sum("__changed").cast("long").alias("cost_changes"),
                F.max(F.col("prd_end_dt").isNull().cast("int")).cast("boolean").alias("is_current"),
            ))
    sold = star.silver["silver_sales"].groupBy("sls_prd_key").agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("total_orders"),
        F.sum(F.col("sls_quantity").cast("long")).alias("total_items_sold"),
        F.sum("sls_sales").alias("total_revenue"),
    )
    return (life.join(sold, life.prd_key == sold.sls_prd_key, "left")
            .select(F.col("prd_key").alias("product_number"), "versions", "first_start_date",
                    "last_start_date", "first_cost", "latest_cost", "cost_changes", "is_current",
                    "first_order_date", "last_order_date", "total_orders", "total_items_sold",
                    "total_revenue")
            .orderBy("product_number"))


def sales_by_month(star: StarSchema) -> DataFrame:
    """Monthly sales trend with running totals.

    Per order month (first day of the month; NULL order dates form one NULL
    group, listed first): revenue, units and distinct orders over fact rows,
    then the running revenue and units since the first month. The running
    totals are a window over one row per month, a small table.
    """
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    sales = star.sales.withColumn("order_month", month)
    lines = star.weighted_lines("order_month", sales=sales)
    sums = lines.groupBy("order_month").agg(_sum_weighted("revenue").alias("total_revenue"),
                                            _sum_weighted("units").alias("total_items_sold"))
    orders = sales.groupBy(F.col("order_month").alias("__m")).agg(
        F.count_distinct("sls_ord_num").alias("total_orders"))
    running = Window.orderBy(F.col("order_month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (sums.join(orders, F.col("order_month").eqNullSafe(F.col("__m"))).drop("__m")
            .select("order_month", "total_revenue", "total_items_sold", "total_orders",
                    F.sum("total_revenue").over(running).cast("long").alias("running_revenue"),
                    F.sum("total_items_sold").over(running).cast("long").alias("running_items_sold"))
            .orderBy(F.col("order_month").asc_nulls_first()))


def product_yearly_performance(star: StarSchema) -> DataFrame:
    """Each product name's revenue per order year against its own average and previous year.

    Rows: (order_year, product_name) with revenue over fact rows (lines of
    unknown products form the NULL name; NULL order dates the NULL year).
    avg_revenue is the product's truncated average over its years; diff_avg
    the year's revenue minus that average; prev_revenue the revenue of the
    product's previous listed year (NULL for its first); avg_change and
    prev_change label the differences 'Above', 'Below' or 'Equal' ('n/a' with
    no previous year).
    """
    year = F.year("sls_order_dt").alias("order_year")
    sales = star.sales.withColumn("order_year", year)
    lines = star.weighted_lines("order_year", sales=sales, product_side=False)
    per_product = lines.groupBy("sls_prd_key", "order_year").agg(_sum_weighted("revenue").alias("revenue"))
    names = star.product_rows.select(F.col("product_number").alias("__pn"), "product_name")
    yearly = (per_product.join(names, F.col("sls_prd_key") == F.col("__pn"), "left")
              .groupBy("order_year", "product_name").agg(F.sum("revenue").cast("long").alias("total_revenue")))
    by_product = Window.partitionBy("product_name")
    by_year = by_product.orderBy(F.col("order_year").asc_nulls_first())

    def label(diff):
        return (F.when(diff > 0, F.lit("Above")).when(diff < 0, F.lit("Below"))
                .when(diff == 0, F.lit("Equal")).otherwise(F.lit("n/a")))

    avg = truncating_div(F.sum("total_revenue").over(by_product), F.count("total_revenue").over(by_product))
    prev = F.lag("total_revenue").over(by_year)
    return (yearly.select(F.col("order_year").cast("int").alias("order_year"), "product_name", "total_revenue",
                          avg.alias("avg_revenue"), prev.alias("prev_revenue"))
            .withColumn("diff_avg", F.col("total_revenue") - F.col("avg_revenue"))
            .withColumn("avg_change", label(F.col("diff_avg")))
            .withColumn("prev_change", label(F.col("total_revenue") - F.col("prev_revenue")))
            .select("order_year", "product_name", "total_revenue", "avg_revenue", "diff_avg", "avg_change",
                    "prev_revenue", "prev_change")
            .orderBy(F.col("product_name").asc_nulls_first(), F.col("order_year").asc_nulls_first()))


def category_revenue_share(star: StarSchema) -> DataFrame:
    """Each product category's revenue and its share of total revenue, in percent (2 decimals)."""
    by_category = _by_product_attr(star, ["category"]).select("category", "total_revenue")
    whole = Window.partitionBy()
    total = F.sum("total_revenue").over(whole)
    share = F.round(F.col("total_revenue").cast("double") * 100 / total, 2)
    return (by_category.select("category", "total_revenue", share.alias("revenue_share_pct"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def dim_date(star: StarSchema) -> DataFrame:
    """Calendar dimension: one row per day from the first to the last order date.

    date_key is the date as a yyyyMMdd integer; weeks start on Monday
    (day_of_week 1) and follow ISO numbering. The calendar follows the span
    of order dates, not the number of lines; the days are generated from the
    one-row date range.
    """
    span = star.sales.agg(F.min("sls_order_dt").alias("lo"), F.max("sls_order_dt").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        (F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ).orderBy("date")


def fact_orders(star: StarSchema) -> DataFrame:
    """Order fact: one row per (order number, customer key) of the sales fact.

    Fact rows (order_lines), units and revenue of the order, its first order
    date, last ship date and last due date. Lines without a customer keep a
    NULL key; a customer id with several dimension rows gives one row per key.
    Lines are pre-aggregated per (customer id, order) before the customer
    join, with product fan-out weighted in.
    """
    lines = star.weighted_lines("sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                                customer_side=False)
    per_order = lines.groupBy("sls_cust_id", "sls_ord_num").agg(
        _sum_weighted("line_count").alias("order_lines"),
        _sum_weighted("units").alias("total_items_sold"),
        _sum_weighted("revenue").alias("total_revenue"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("shipping_date"),
        F.max("sls_due_dt").alias("due_date"))
    c = star.dim_customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    joined = per_order.join(c, F.col("sls_cust_id") == F.col("__cid"), "left")
    return joined.groupBy(F.col("sls_ord_num").alias("order_number"), "customer_key").agg(
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("shipping_date"),
        F.max("due_date").alias("due_date"),
        F.sum("order_lines").cast("long").alias("order_lines"),
        F.sum("total_items_sold").cast("long").alias("total_items_sold"),
        F.sum("total_revenue").cast("long").alias("total_revenue"))


def customer_retention(star: StarSchema) -> DataFrame:
    """How many customers of each first-order month ordered again, by months since then.

    Customer keys count, so an id with several dimension rows counts once per row. Lines without a
    known customer or an order date are left out, and so are months in which none of a cohort ordered.
    """
    month = F.trunc("sls_order_dt", "month")
    active = star.sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL").select("sls_cust_id", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("sls_cust_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", cohort)
              .join(star.customer_multiplicity, F.col("sls_cust_id") == F.col("__cid"))
              .groupBy("cohort_month", since.alias("months_since_first")).agg(F.sum("__cm").alias("active_customers")))
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_customers", everyone)
            .select("cohort_month", "months_since_first", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named as the raw extracts.
# ---------------------------------------------------------------------------

def _star(sql: str) -> str:
    return f"WITH {STAR_CTES_SQL} {sql}"


CUSTOMER_COUNTRIES_SQL = _star("SELECT DISTINCT country FROM dim_customers")
PRODUCT_HIERARCHY_SQL = _star(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST")
ORDER_DATE_RANGE_SQL = _star(
    "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS years_of_sales FROM fact_sales")
CUSTOMER_AGE_RANGE_SQL = _star(
    "SELECT min(birthdate) AS oldest_customer, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age, "
    "max(birthdate) AS youngest_customer, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age "
    "FROM dim_customers")
TOTAL_SALES_SQL = _star("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")
TOTAL_ITEMS_SOLD_SQL = _star("SELECT CAST(sum(quantity) AS BIGINT) AS total_items_sold FROM fact_sales")
AVERAGE_PRICE_SQL = _star(
    "SELECT CAST(sum(price) // count(price) AS BIGINT) AS average_price FROM fact_sales")
TOTAL_ORDERS_SQL = _star("SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales")
TOTAL_PRODUCTS_SQL = _star("SELECT count(DISTINCT product_key) AS total_products FROM dim_products")
TOTAL_CUSTOMERS_SQL = _star("SELECT count(DISTINCT customer_key) AS total_customers FROM dim_customers")
KPI_REPORT_SQL = _star("""
SELECT measure_name, meausure_value FROM (
  SELECT 0 AS pos, 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS meausure_value FROM fact_sales
  UNION ALL SELECT 1, 'Total Items Sold', CAST(sum(quantity) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 2, 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
  UNION ALL SELECT 3, 'Total Orders', count(DISTINCT order_number) FROM fact_sales
  UNION ALL SELECT 4, 'Total Products', count(DISTINCT product_key) FROM dim_products
  UNION ALL SELECT 5, 'Total Customers', count(DISTINCT customer_key) FROM dim_customers
) t ORDER BY pos""")
CUSTOMERS_BY_COUNTRY_SQL = _star(
    "SELECT country, count(DISTINCT customer_key) AS total_customers FROM dim_customers "
    "GROUP BY country ORDER BY total_customers DESC")
CUSTOMERS_BY_GENDER_SQL = _star(
    "SELECT gender, count(DISTINCT customer_key) AS total_customers FROM dim_customers "
    "GROUP BY gender ORDER BY total_customers DESC")
PRODUCTS_BY_CATEGORY_SQL = _star(
    "SELECT category, count(DISTINCT product_key) AS total_products FROM dim_products "
    "GROUP BY category ORDER BY total_products DESC")
AVG_COST_BY_CATEGORY_SQL = _star(
    "SELECT category, CAST(trunc(sum(cost) / count(cost)) AS BIGINT) AS average_price FROM dim_products "
    "GROUP BY category ORDER BY average_price DESC")
REVENUE_BY_CATEGORY_SQL = _star(
    "SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category "
    "ORDER BY total_revenue DESC NULLS LAST")
REVENUE_BY_CUSTOMER_SQL = _star(
    "SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue "
    "FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS LAST")
ITEMS_BY_COUNTRY_SQL = _star(
    "SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_items_sold FROM fact_sales f "
    "LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.country "
    "ORDER BY total_items_sold DESC NULLS LAST")
_PRODUCT_NAME_REVENUE = (
    "SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.product_name")
TOP_PRODUCTS_SQL = _star(f"{_PRODUCT_NAME_REVENUE} ORDER BY total_revenue DESC NULLS LAST LIMIT 5")
TOP_PRODUCTS_RANKED_SQL = _star(
    f"SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) "
    f"AS revenue_rank FROM ({_PRODUCT_NAME_REVENUE}) t) r WHERE revenue_rank <= 5 ORDER BY revenue_rank")
BOTTOM_PRODUCTS_SQL = _star(f"{_PRODUCT_NAME_REVENUE} ORDER BY total_revenue ASC NULLS FIRST LIMIT 5")
BOTTOM_PRODUCTS_RANKED_SQL = _star(
    f"SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) AS BIGINT) "
    f"AS revenue_rank FROM ({_PRODUCT_NAME_REVENUE}) t) r WHERE revenue_rank <= 5 ORDER BY revenue_rank")
TOP_CUSTOMERS_SQL = _star(
    "SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue "
    "FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS LAST LIMIT 10")
FEWEST_ORDERS_CUSTOMERS_SQL = _star(
    "SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders "
    "FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_orders ASC LIMIT 3")
REVENUE_BY_COUNTRY_AND_CATEGORY_SQL = _star(
    "SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue, "
    "CAST(sum(f.quantity) AS BIGINT) AS total_items_sold FROM fact_sales f "
    "LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY c.country, p.category "
    "ORDER BY total_revenue DESC NULLS LAST")
SALES_BY_YEAR_SQL = _star(
    "SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_revenue, "
    "CAST(sum(quantity) AS BIGINT) AS total_items_sold, count(DISTINCT order_number) AS total_orders, "
    "count(DISTINCT customer_key) AS total_customers FROM fact_sales GROUP BY year(order_date) "
    "ORDER BY order_year NULLS FIRST")
CUSTOMER_ORDER_SUMMARY_SQL = _star(
    "SELECT customer_key, count(DISTINCT order_number) AS total_orders, "
    "CAST(sum(sales_amount) AS BIGINT) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_items_sold, "
    "min(order_date) AS first_order_date, max(order_date) AS last_order_date "
    "FROM fact_sales GROUP BY customer_key")
SALES_BY_MONTH_SQL = _star("""
SELECT order_month, total_revenue, total_items_sold, total_orders,
  CAST(sum(total_revenue) OVER (ORDER BY order_month NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_revenue,
  CAST(sum(total_items_sold) OVER (ORDER BY order_month NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS running_items_sold
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(sales_amount) AS BIGINT) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
        count(DISTINCT order_number) AS total_orders
      FROM fact_sales GROUP BY 1) m
ORDER BY order_month NULLS FIRST""")
PRODUCT_YEARLY_PERFORMANCE_SQL = _star("""
SELECT order_year, product_name, total_revenue, avg_revenue, total_revenue - avg_revenue AS diff_avg,
  CASE WHEN total_revenue - avg_revenue > 0 THEN 'Above' WHEN total_revenue - avg_revenue < 0 THEN 'Below'
    WHEN total_revenue - avg_revenue = 0 THEN 'Equal' ELSE 'n/a' END AS avg_change,
  prev_revenue,
  CASE WHEN total_revenue - prev_revenue > 0 THEN 'Above' WHEN total_revenue - prev_revenue < 0 THEN 'Below'
    WHEN total_revenue - prev_revenue = 0 THEN 'Equal' ELSE 'n/a' END AS prev_change
FROM (
  SELECT order_year, product_name, total_revenue,
    CAST(trunc(sum(total_revenue) OVER (PARTITION BY product_name)
      / count(total_revenue) OVER (PARTITION BY product_name)) AS BIGINT) AS avg_revenue,
    lag(total_revenue) OVER (PARTITION BY product_name ORDER BY order_year NULLS FIRST) AS prev_revenue
  FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
          CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        GROUP BY 1, 2) y
) t
ORDER BY product_name NULLS FIRST, order_year NULLS FIRST""")
CATEGORY_REVENUE_SHARE_SQL = _star("""
SELECT category, total_revenue, round(total_revenue * 100.0 / sum(total_revenue) OVER (), 2) AS revenue_share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f
      LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category) c
ORDER BY total_revenue DESC NULLS LAST""")
CUSTOMER_SEGMENTS_SQL = _star("""
SELECT segment, count(*) AS total_customers, CAST(sum(total_revenue) AS BIGINT) AS total_revenue,
  CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(trunc(sum(total_revenue) / count(*)) AS BIGINT) AS avg_revenue_per_customer
FROM (
  SELECT customer_key, total_revenue, total_orders,
    CASE WHEN first_order_date IS NULL THEN 'New'
      WHEN lifespan >= 12 AND total_revenue > 5000 THEN 'VIP'
      WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment
  FROM (SELECT customer_key, count(DISTINCT order_number) AS total_orders,
          sum(sales_amount) AS total_revenue, min(order_date) AS first_order_date,
          (year(max(order_date)) * 12 + month(max(order_date)))
            - (year(min(order_date)) * 12 + month(min(order_date))) AS lifespan
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) c
) s
GROUP BY segment ORDER BY total_customers DESC, segment""")
PRODUCT_LIFECYCLE_SQL = "WITH " + STAR_CTES_SQL + """,
versions AS (
  SELECT prd_key, prd_id, prd_cost, prd_start_dt, prd_end_dt,
    row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id) AS seq,
    lag(prd_cost) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id) AS prev_cost
  FROM silver_products),
life AS (
  SELECT prd_key, count(*) AS versions, min(prd_start_dt) AS first_start_date,
    max(prd_start_dt) AS last_start_date, arg_min(prd_cost, seq) AS first_cost,
    arg_max(prd_cost, seq) AS latest_cost,
    CAST(sum(CASE WHEN prev_cost IS NOT NULL AND prev_cost != prd_cost THEN 1 ELSE 0 END) AS BIGINT)
      AS cost_changes,
    bool_or(prd_end_dt IS NULL) AS is_current
  FROM versions GROUP BY prd_key),
sold AS (
  SELECT sls_prd_key, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
    count(DISTINCT sls_ord_num) AS total_orders, CAST(sum(sls_quantity) AS BIGINT) AS total_items_sold,
    CAST(sum(sls_sales) AS BIGINT) AS total_revenue
  FROM silver_sales GROUP BY sls_prd_key)
SELECT l.prd_key AS product_number, versions, first_start_date, last_start_date, first_cost, latest_cost,
  cost_changes, is_current, first_order_date, last_order_date, total_orders, total_items_sold, total_revenue
FROM life l LEFT JOIN sold s ON l.prd_key = s.sls_prd_key ORDER BY product_number"""
DIM_DATE_SQL = _star("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
  strftime(d, '%A') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(CAST(min(order_date) AS TIMESTAMP), CAST(max(order_date) AS TIMESTAMP),
        INTERVAL 1 DAY)) AS d
      FROM fact_sales HAVING min(order_date) IS NOT NULL) t
ORDER BY date""")
FACT_ORDERS_SQL = _star("""
SELECT order_number, customer_key, min(order_date) AS order_date, max(shipping_date) AS shipping_date,
  max(due_date) AS due_date, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
  CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales GROUP BY order_number, customer_key""")
CUSTOMER_RETENTION_SQL = _star("""
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since_first,
  any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_key) AS active_customers,
  count(DISTINCT customer_key) / any_value(cohort_customers) AS retention_rate
FROM fact_sales JOIN (
  SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING min(order_date) IS NOT NULL) f
) c USING (customer_key)
WHERE order_date IS NOT NULL GROUP BY 1, 2""")
