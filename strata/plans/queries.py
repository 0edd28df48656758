"""Named queries over one delivery of the six raw extracts.

Each function takes a Spark session and the folder holding the extracts as
Parquet files, and returns a lazy DataFrame: the silver tables, the star
schema, the reports and the data-quality checks, each as one Spark plan over
the files. Date-dependent rules use the reporting date (see
:func:`reporting_date`) so reruns reproduce the same results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold as G
from strata.plans import buying_phases as phases
from strata.plans import customer_versions, order_dates, order_lines, product_costs, revenue_checks
from strata.plans import sales_cube as cube
from strata.plans import quality as Q
from strata.plans import reports as R
from strata.plans.gold import StarSchema
from strata.sources.extracts import Extracts

# Reporting date used when the session does not name one.
DEFAULT_REPORTING_DATE = dt.date(2025, 1, 1)
REPORTING_DATE_CONF = "spark.strata.reportingDate"


def reporting_date(spark: SparkSession) -> dt.date:
    """The session's reporting date (``spark.strata.reportingDate``, ISO), else the default."""
    value = spark.conf.get(REPORTING_DATE_CONF, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_REPORTING_DATE


def star_schema(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema.from_extracts(spark, source_dir, reporting_date(spark))


# Silver ---------------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).categories


# Gold -----------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).fact_sales


# Reports --------------------------------------------------------------------

def customer_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_countries(star_schema(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_hierarchy(star_schema(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_date_range(star_schema(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_age_range(star_schema(spark, source_dir), reporting_date(spark))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_sales(star_schema(spark, source_dir))


def total_items_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_items_sold(star_schema(spark, source_dir))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.average_price(star_schema(spark, source_dir))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_orders(star_schema(spark, source_dir))


def approx_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_total_orders(star_schema(spark, source_dir))


def total_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_products(star_schema(spark, source_dir))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_customers(star_schema(spark, source_dir))


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.kpi_report(star_schema(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_country(star_schema(spark, source_dir))


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_customers_by_country(star_schema(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_gender(star_schema(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.products_by_category(star_schema(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_cost_by_category(star_schema(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_category(star_schema(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_customer(star_schema(spark, source_dir))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.items_by_country(star_schema(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products(star_schema(spark, source_dir))


def top_products_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_ranked(star_schema(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.bottom_products(star_schema(spark, source_dir))


def bottom_products_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.bottom_products_ranked(star_schema(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers(star_schema(spark, source_dir))


def fewest_orders_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fewest_orders_customers(star_schema(spark, source_dir))


def revenue_by_country_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_country_and_category(star_schema(spark, source_dir))


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_year(star_schema(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_order_summary(star_schema(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_segments(star_schema(spark, source_dir))


def product_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_lifecycle(star_schema(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_month(star_schema(spark, source_dir))


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_yearly_performance(star_schema(spark, source_dir))


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_revenue_share(star_schema(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dim_date(star_schema(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fact_orders(star_schema(spark, source_dir))


# Data quality ---------------------------------------------------------------

def _raw_and_star(spark: SparkSession, source_dir: str) -> tuple[Extracts, StarSchema]:
    return Extracts(spark, source_dir), star_schema(spark, source_dir)


def dq_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_key_violations(Extracts(spark, source_dir))


def dq_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_whitespace(Extracts(spark, source_dir))


def dq_domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_domain_values(Extracts(spark, source_dir))


def dq_mapping_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_mapping_preview(Extracts(spark, source_dir))


def dq_products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_products_without_category(Extracts(spark, source_dir))


def dq_unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_unsold_products(Extracts(spark, source_dir))


def dq_sales_without_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_sales_without_product(*_raw_and_star(spark, source_dir))


def dq_sales_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_sales_without_customer(*_raw_and_star(spark, source_dir))


def dq_demographics_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_demographics_without_customer(*_raw_and_star(spark, source_dir))


def dq_locations_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_locations_without_customer(*_raw_and_star(spark, source_dir))


def dq_invalid_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_invalid_cost(Extracts(spark, source_dir))


def dq_inverted_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_inverted_validity(*_raw_and_star(spark, source_dir))


def dq_invalid_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_invalid_int_dates(Extracts(spark, source_dir))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_sales_date_order(star_schema(spark, source_dir))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_sales_consistency(*_raw_and_star(spark, source_dir))


def dq_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_repair_preview(Extracts(spark, source_dir))


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_birthdate_range(Extracts(spark, source_dir), reporting_date(spark))


def dq_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_version_history(Extracts(spark, source_dir))


def dq_customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_customer_fanout(star_schema(spark, source_dir))


def dq_product_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_product_fanout(star_schema(spark, source_dir))


def dq_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_gender_conflicts(star_schema(spark, source_dir))


def dq_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_fact_integrity(star_schema(spark, source_dir))


def dq_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, star = _raw_and_star(spark, source_dir)
    return Q.dq_scorecard(raw, star, reporting_date(spark))


# Further dimensions and order lines ------------------------------------------

def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.dim_location(star_schema(spark, source_dir).locations)


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.dim_category(star_schema(spark, source_dir).categories)


def sales_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, star = _raw_and_star(spark, source_dir)
    return order_lines.sales_margin(star.sales, raw.products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lines.bought_together(Extracts(spark, source_dir).sales)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_retention(star_schema(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, star = _raw_and_star(spark, source_dir)
    return customer_versions.customer_history(raw.customers, star.sales)


def repair_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_dates.repair_dates(star_schema(spark, source_dir).sales)


def repair_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_costs.repair_costs(Extracts(spark, source_dir).products)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube.sales_cube(star_schema(spark, source_dir))


def buying_phases(spark: SparkSession, source_dir: str) -> DataFrame:
    return phases.buying_phases(star_schema(spark, source_dir).sales)


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_checks.unusual_sales_days(star_schema(spark, source_dir))


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, star = _raw_and_star(spark, source_dir)
    return revenue_checks.reconcile_revenue(star, raw.sales)
