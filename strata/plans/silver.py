"""Silver layer: one cleansing transform per raw extract.

Every transform is a single projection over one bronze table (the customer
transform adds one shuffle on ``cst_id``, the product transform one on the raw
``prd_key``), so the six can run independently. Only the customer transform
changes the row count. Each output ends with the load-time column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    decode,
    decode_synonyms,
    int_to_date,
    normalize_country,
    null_if_after,
    product_number,
    remove_chars,
    repair_price,
    repair_sales,
    squeeze,
    strip_prefix,
    trim_spaces,
)
from strata.operators import keep_latest, next_start_minus_day
from strata.sources.schemas import LOAD_TIME_COLUMN


def load_time(value: dt.datetime | None = None) -> Column:
    """The load-time stamp: a fixed value when given, else the query's local time."""
    if value is None:
        return F.localtimestamp()
    return F.lit(value).cast("timestamp_ntz")


def clean_customers(crm_cust_info: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Latest record per customer id, names trimmed, marital status and gender decoded."""
    latest = keep_latest(
        crm_cust_info,
        key="cst_id",
        newest="cst_create_date",
        tiebreak=("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"),
    )
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_material_status", MARITAL_CODES).alias("cst_material_status"),
        decode("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def clean_products(crm_prd_info: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Split the packed key, default the cost, decode the line and rebuild validity.

    One projection: every expression reads the raw columns, so the end date is
    derived from the unsplit key even though the output reuses its name.
    """
    return crm_prd_info.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        next_start_minus_day("prd_key", "prd_start_dt", tiebreak=("prd_id",)).alias("prd_end_dt"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def clean_sales(crm_sales_details: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Integer dates to dates; repair amount and price from the raw values. No shuffle."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def clean_demographics(erp_cust_az12: DataFrame, as_of: dt.date,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Strip the NAS prefix, null birth dates after ``as_of``, normalise gender text."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        decode_synonyms("gen", GENDER_SYNONYMS).alias("gen"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def clean_locations(erp_loc_a101: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Remove dashes from customer numbers and standardise country names."""
    return erp_loc_a101.select(
        remove_chars("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


def clean_categories(erp_px_cat_giv2: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Remove hidden whitespace from the maintenance flag."""
    return erp_px_cat_giv2.select(
        "id",
        "cat",
        "subcat",
        squeeze("maintenance").alias("maintenance"),
        load_time(loaded_at).alias(LOAD_TIME_COLUMN),
    )


# Reference SQL (DuckDB) for the six transforms, over views named as the raw
# extracts, with the reporting date 2025-01-01. Used as common table
# expressions by the gold, report and quality SQL.
SILVER_CTES_SQL = r"""
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_material_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_material_status,
    CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id)
      AS DATE) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8 THEN NULL
      ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) != 8 THEN NULL
      ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 THEN NULL
      ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
        OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      ELSE CAST(sls_sales AS BIGINT) END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
      ELSE CAST(sls_price AS BIGINT) END AS sls_price
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(translate(gen, e' \t\r\n', '')) IN ('F', 'FEMALE') THEN 'Female'
      WHEN upper(translate(gen, e' \t\r\n', '')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL THEN NULL
      WHEN upper(c) = 'DE' THEN 'Germany'
      WHEN upper(c) IN ('US', 'USA') THEN 'United States'
      WHEN upper(c) = 'UNITEDKINGDOM' THEN 'United Kingdom'
      WHEN c = '' THEN 'n/a'
      WHEN upper(left(c, 6)) = 'UNITED' THEN regexp_replace(c, 'united', 'United ', 'gi')
      ELSE c END AS cntry
  FROM (SELECT *, translate(cntry, e' \t\r\n', '') AS c FROM erp_loc_a101) t
),
silver_categories AS (
  SELECT id, cat, subcat, translate(maintenance, e' \t\r\n', '') AS maintenance FROM erp_px_cat_giv2
)
"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_products"
SILVER_SALES_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_demographics"
SILVER_LOCATIONS_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_locations"
SILVER_CATEGORIES_SQL = f"WITH {SILVER_CTES_SQL} SELECT *, localtimestamp AS dwh_create_date FROM silver_categories"
