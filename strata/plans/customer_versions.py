"""Customers as they were: every version with its validity, and the sales of its days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import GENDER_CODES, MARITAL_CODES, decode, trim_spaces

#: Order dates after this one are errors of the source.
LAST_ORDER_DATE = dt.date(2050, 1, 1)
ATTRIBUTES = ["customer_number", "first_name", "last_name", "marital_status", "gender"]


def versions(records: DataFrame) -> DataFrame:
    """Versions of customers from raw CRM records, each valid from its first record to the day before the
    next version.

    Neighbouring records with equal attributes are one version; values that return later are a new one.
    Of several records of a day one counts. Undated records count only for customers without a dated one,
    as a version without a start. Records without a customer id are left out."""
    cleaned = records.where("cst_id IS NOT NULL").select(
        F.col("cst_id").cast("long").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        trim_spaces("cst_firstname").alias("first_name"), trim_spaces("cst_lastname").alias("last_name"),
        decode("cst_material_status", MARITAL_CODES).alias("marital_status"), decode("cst_gndr", GENDER_CODES).alias("gender"),
        F.col("cst_create_date").alias("valid_from"))
    # Aggregated before the shuffle, so a customer has at most one row for each day.
    daily = cleaned.groupBy("customer_id", "valid_from").agg(F.min(F.struct(*ATTRIBUTES)).alias("held"))
    by_date = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    dated = F.max("valid_from").over(Window.partitionBy("customer_id")).isNotNull()
    known = daily.withColumn("dated", dated).where("valid_from IS NOT NULL OR NOT dated").drop("dated")
    changed = known.withColumn("before", F.lag("held").over(by_date)).where("NOT before <=> held")
    return changed.select("customer_id", *(f"held.{c}" for c in ATTRIBUTES), "valid_from",
                          F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"),
                          (F.row_number().over(by_date) == 1).alias("first"))


def customer_history(records: DataFrame, sales: DataFrame, last_date: dt.date = LAST_ORDER_DATE) -> DataFrame:
    """Every version of a customer with the cleaned order lines of its days and their revenue.

    The first version also takes earlier lines, so each line of a known customer counts once. Lines without
    an order date, or dated after ``last_date``, count nowhere."""
    daily = (sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(last_date)))
             .groupBy(F.col("sls_cust_id").alias("buyer"), F.col("sls_order_dt").alias("day"))
             .agg(F.count("*").alias("lines"), F.sum("sls_sales").alias("revenue")))
    held = versions(records)
    inside = (F.col("first") | (F.col("day") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    columns = ["customer_id", *ATTRIBUTES, "valid_from", "valid_to"]
    return (held.join(daily, (F.col("customer_id") == F.col("buyer")) & inside, "left").groupBy(columns)
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("order_lines"), F.sum("revenue").cast("long").alias("total_revenue")))
