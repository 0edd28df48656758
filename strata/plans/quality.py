"""Data-quality checks and profiles over the raw, silver and gold layers.

A check returns its violations as rows: empty means it passes. Profiles
(domain values, mapping previews, version histories, gender combinations)
return what they show, with no pass or fail. Multi-column checks unpivot
their columns with ``stack`` so each table is scanned once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    GENDER_SYNONYMS,
    category_id,
    decode_synonyms,
    normalize_country,
    prefer,
    product_number,
    remove_chars,
    repair_price,
    repair_sales,
    strip_prefix,
)
from strata.operators import key_violations, newest_first_rank, next_start_minus_day, orphans
from strata.plans.gold import STAR_CTES_SQL, StarSchema
from strata.plans.silver import SILVER_CTES_SQL
from strata.sources.extracts import Extracts

# Birth dates before this are implausible.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)
# Integer-coded dates above this are out of range.
LATEST_INT_DATE = 20500101

# Raw text columns checked for untrimmed spaces, per table.
WHITESPACE_COLUMNS = {
    "crm_cust_info": ("cst_firstname", "cst_lastname", "cst_gndr"),
    "crm_prd_info": ("prd_nm",),
    "erp_px_cat_giv2": ("cat", "subcat", "maintenance"),
}
# Raw low-cardinality code columns, per table.
DOMAIN_COLUMNS = {
    "crm_cust_info": ("cst_material_status", "cst_gndr"),
    "crm_prd_info": ("prd_line",),
    "erp_cust_az12": ("gen",),
    "erp_loc_a101": ("cntry",),
    "erp_px_cat_giv2": ("cat", "maintenance"),
}
INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _melt(df: DataFrame, table: str, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """(table_name, column_name, value) rows for the listed columns of one table."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in columns)
    return df.selectExpr(f"'{table}' AS table_name",
                         f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Keys and text
# ---------------------------------------------------------------------------

def dq_key_violations(raw: Extracts) -> DataFrame:
    """NULL or repeated primary keys of the raw customer and product tables."""
    cust = key_violations(raw.customers, "cst_id").select(
        F.lit("crm_cust_info").alias("source"), F.col("cst_id").cast("long").alias("key_value"), "n")
    prod = key_violations(raw.products, "prd_id").select(
        F.lit("crm_prd_info").alias("source"), F.col("prd_id").cast("long").alias("key_value"), "n")
    return cust.unionByName(prod)


def dq_whitespace(raw: Extracts) -> DataFrame:
    """Text values with leading or trailing U+0020 spaces, with the rows holding each."""
    melted = _union([_melt(raw[t], t, cols) for t, cols in WHITESPACE_COLUMNS.items()])
    return (melted.filter(F.col("value") != F.trim("value"))
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def dq_domain_values(raw: Extracts) -> DataFrame:
    """Distinct stored values of code columns, compared exactly, NULL included."""
    return _union([_melt(raw[t], t, cols) for t, cols in DOMAIN_COLUMNS.items()]).distinct()


def dq_mapping_preview(raw: Extracts) -> DataFrame:
    """Each distinct raw gender and country next to its cleaned value."""
    gen = raw.demographics.select("gen").distinct().select(
        F.lit("erp_cust_az12.gen").alias("source_column"), F.col("gen").alias("raw_value"),
        decode_synonyms("gen", GENDER_SYNONYMS).alias("clean_value"))
    cntry = raw.locations.select("cntry").distinct().select(
        F.lit("erp_loc_a101.cntry").alias("source_column"), F.col("cntry").alias("raw_value"),
        normalize_country("cntry").alias("clean_value"))
    return gen.unionByName(cntry)


# ---------------------------------------------------------------------------
# Orphans
# ---------------------------------------------------------------------------

def dq_products_without_category(raw: Extracts) -> DataFrame:
    """Raw product versions whose derived category id is not in the subcategory master."""
    prods = raw.products.withColumn("cat_id", category_id("prd_key"))
    return orphans(prods, F.col("cat_id"), raw.categories, F.col("id")).select("prd_id", "prd_key", "cat_id")


def dq_unsold_products(raw: Extracts) -> DataFrame:
    """Product versions whose product number never appears in the raw order lines."""
    prods = raw.products.withColumn("product_number", product_number("prd_key"))
    return orphans(prods, F.col("product_number"), raw.sales, F.col("sls_prd_key")).select(
        "prd_id", "prd_key", "product_number")


def dq_sales_without_product(raw: Extracts, star: StarSchema) -> DataFrame:
    """Raw order lines whose product number matches no cleaned product version."""
    return orphans(raw.sales, F.col("sls_prd_key"), star.products, F.col("prd_key"))


def dq_sales_without_customer(raw: Extracts, star: StarSchema) -> DataFrame:
    """Raw order lines whose customer id matches no cleaned customer."""
    return orphans(raw.sales, F.col("sls_cust_id"), star.customers, F.col("cst_id"))


def dq_demographics_without_customer(raw: Extracts, star: StarSchema) -> DataFrame:
    """ERP birth-data rows whose cleaned customer number matches no cleaned customer."""
    rows = raw.demographics.withColumn("clean_cid", strip_prefix("cid", "NAS"))
    return orphans(rows, F.col("clean_cid"), star.customers, F.col("cst_key")).select(
        "cid", "clean_cid", "bdate", "gen")


def dq_locations_without_customer(raw: Extracts, star: StarSchema) -> DataFrame:
    """ERP location rows whose cleaned customer number matches no cleaned customer."""
    rows = raw.locations.withColumn("clean_cid", remove_chars("cid", "-"))
    return orphans(rows, F.col("clean_cid"), star.customers, F.col("cst_key")).select(
        "cid", "clean_cid", "cntry")


# ---------------------------------------------------------------------------
# Values and dates
# ---------------------------------------------------------------------------

def dq_invalid_cost(raw: Extracts) -> DataFrame:
    """Raw product versions with a NULL or negative cost; zero passes."""
    return raw.products.filter(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select(
        "prd_id", "prd_key", "prd_cost")


def dq_inverted_validity(raw: Extracts, star: StarSchema) -> DataFrame:
    """Versions ending before they start: raw timestamps and rebuilt silver dates."""
    bronze = raw.products.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        F.lit("bronze").alias("layer"), "prd_id", F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("end_date"))
    silver = star.products.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        F.lit("silver").alias("layer"), "prd_id", F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"))
    return bronze.unionByName(silver)


def dq_invalid_int_dates(raw: Extracts, upper: int = LATEST_INT_DATE) -> DataFrame:
    """Integer dates that are not positive, not eight characters, or above ``upper``."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in INT_DATE_COLUMNS)
    melted = raw.sales.selectExpr(f"stack({len(INT_DATE_COLUMNS)}, {pairs}) AS (column_name, value)")
    v = F.col("value")
    bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > upper)
    return melted.filter(bad).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def dq_sales_date_order(star: StarSchema) -> DataFrame:
    """Cleaned order lines shipped or due before they were ordered."""
    o = F.col("sls_order_dt")
    return star.sales.filter((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _inconsistent(df: DataFrame) -> DataFrame:
    s = F.col("sls_sales").cast("long")
    q = F.col("sls_quantity").cast("long")
    p = F.col("sls_price").cast("long")
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p))
    return df.filter(bad)


def dq_sales_consistency(raw: Extracts, star: StarSchema) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples before and after repair."""
    def triples(df: DataFrame, layer: str) -> DataFrame:
        return _inconsistent(df).select(
            F.lit(layer).alias("layer"), F.col("sls_sales").cast("long").alias("sls_sales"),
            F.col("sls_quantity").cast("long").alias("sls_quantity"),
            F.col("sls_price").cast("long").alias("sls_price")).distinct()
    return triples(raw.sales, "bronze").unionByName(triples(star.sales, "silver"))


def dq_repair_preview(raw: Extracts) -> DataFrame:
    """Distinct old and repaired sales and price of the raw inconsistent lines."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return _inconsistent(raw.sales).select(
        s.cast("long").alias("old_sales"), q.alias("sls_quantity"), p.cast("long").alias("old_price"),
        repair_sales(s, q, p).alias("new_sales"), repair_price(s, q, p).alias("new_price")).distinct()


def dq_birthdate_range(raw: Extracts, as_of: dt.date,
                       lower: dt.date = OLDEST_PLAUSIBLE_BIRTHDATE) -> DataFrame:
    """Distinct raw birth dates before ``lower`` or after ``as_of``."""
    b = F.col("bdate")
    return raw.demographics.filter((b < F.lit(lower)) | (b > F.lit(as_of))).select("bdate").distinct()


def dq_version_history(raw: Extracts, keys: Sequence[str] | None = None) -> DataFrame:
    """Raw product versions with the end date the silver rule gives and a recency rank."""
    prods = raw.products if keys is None else raw.products.filter(F.col("prd_key").isin(list(keys)))
    return prods.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        next_start_minus_day("prd_key", "prd_start_dt", tiebreak=("prd_id",)).alias("proposed_end_dt"),
        newest_first_rank("prd_key", "prd_start_dt", tiebreak=("prd_id",)).alias("version_rank"))


# ---------------------------------------------------------------------------
# Model checks
# ---------------------------------------------------------------------------

def dq_customer_fanout(star: StarSchema) -> DataFrame:
    """Customer ids multiplied by the ERP joins, with their joined row counts.

    Counted from per-number multiplicities, without building the joined rows.
    """
    return (star.customer_multiplicity.filter(F.col("__cm") > 1)
            .select(F.col("__cid").alias("cst_id"), F.col("__cm").alias("n")))


def dq_product_fanout(star: StarSchema) -> DataFrame:
    """Product numbers with several current rows after joining categories."""
    return (star.product_multiplicity.filter(F.col("__pm") > 1)
            .select(F.col("__pn").alias("prd_key"), F.col("__pm").alias("n")))


def dq_gender_conflicts(star: StarSchema) -> DataFrame:
    """Distinct combinations of CRM gender, ERP gender and the resolved gender."""
    c = star.customers.select("cst_key", F.col("cst_gndr").alias("crm_gender"))
    d = star.demographics.select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender"))
    return (c.join(d, F.col("cst_key") == F.col("__cid"), "left")
            .select("crm_gender", "erp_gender", prefer("crm_gender", "erp_gender").alias("gender"))
            .distinct())


def dq_fact_integrity(star: StarSchema) -> DataFrame:
    """Fact rows whose product or customer key is NULL or absent from its dimension."""
    fact = star.fact_sales.select("order_number", "product_key", "customer_key", "order_date", "sales_amount")
    pk = star.dim_products.select(F.col("product_key").alias("__k"))
    ck = star.dim_customers.select(F.col("customer_key").alias("__k"))
    # A left anti join keeps NULL keys: they match nothing.
    prod = fact.join(pk, F.col("product_key") == F.col("__k"), "left_anti").select(
        F.lit("product").alias("dimension"), *fact.columns)
    cust = fact.join(ck, F.col("customer_key") == F.col("__k"), "left_anti").select(
        F.lit("customer").alias("dimension"), *fact.columns)
    return prod.unionByName(cust)


SCORECARD_CHECKS = (
    "dq_key_violations", "dq_whitespace", "dq_products_without_category", "dq_unsold_products",
    "dq_sales_without_product", "dq_sales_without_customer", "dq_demographics_without_customer",
    "dq_locations_without_customer", "dq_invalid_cost", "dq_inverted_validity", "dq_invalid_int_dates",
    "dq_sales_date_order", "dq_sales_consistency", "dq_birthdate_range", "dq_customer_fanout",
    "dq_product_fanout", "dq_fact_integrity",
)


def all_checks(raw: Extracts, star: StarSchema, as_of: dt.date) -> dict[str, DataFrame]:
    """Every pass/fail check, by name, as its violation rows."""
    return {
        "dq_key_violations": dq_key_violations(raw),
        "dq_whitespace": dq_whitespace(raw),
        "dq_products_without_category": dq_products_without_category(raw),
        "dq_unsold_products": dq_unsold_products(raw),
        "dq_sales_without_product": dq_sales_without_product(raw, star),
        "dq_sales_without_customer": dq_sales_without_customer(raw, star),
        "dq_demographics_without_customer": dq_demographics_without_customer(raw, star),
        "dq_locations_without_customer": dq_locations_without_customer(raw, star),
        "dq_invalid_cost": dq_invalid_cost(raw),
        "dq_inverted_validity": dq_inverted_validity(raw, star),
        "dq_invalid_int_dates": dq_invalid_int_dates(raw),
        "dq_sales_date_order": dq_sales_date_order(star),
        "dq_sales_consistency": dq_sales_consistency(raw, star),
        "dq_birthdate_range": dq_birthdate_range(raw, as_of),
        "dq_customer_fanout": dq_customer_fanout(star),
        "dq_product_fanout": dq_product_fanout(star),
        "dq_fact_integrity": dq_fact_integrity(star),
    }


def dq_scorecard(raw: Extracts, star: StarSchema, as_of: dt.date) -> DataFrame:
    """One row per check: its violation count and whether it passed.

    All counts are branches of one plan, so Spark schedules them together
    and reuses shared exchanges instead of running one job per check.
    """
    checks = all_checks(raw, star, as_of)
    counts = [df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(i).alias("__pos"), F.lit(name).alias("check_name"), "violations")
        for i, (name, df) in enumerate(checks.items())]
    return (_union(counts).withColumn("passed", F.col("violations") == 0)
            .orderBy("__pos").drop("__pos"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named as the raw extracts.
# ---------------------------------------------------------------------------

def _silver(sql: str) -> str:
    return f"WITH {SILVER_CTES_SQL} {sql}"


def _star(sql: str) -> str:
    return f"WITH {STAR_CTES_SQL} {sql}"


DQ_KEY_VIOLATIONS_SQL = """
SELECT 'crm_cust_info' AS source, CAST(cst_id AS BIGINT) AS key_value, count(*) AS n FROM crm_cust_info
GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS BIGINT), count(*) FROM crm_prd_info
GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1"""

DQ_WHITESPACE_SQL = """
SELECT table_name, column_name, value, count(*) AS n FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_giv2', 'cat', cat FROM erp_px_cat_giv2
  UNION ALL SELECT 'erp_px_cat_giv2', 'subcat', subcat FROM erp_px_cat_giv2
  UNION ALL SELECT 'erp_px_cat_giv2', 'maintenance', maintenance FROM erp_px_cat_giv2
) t WHERE value != trim(value) GROUP BY table_name, column_name, value"""

DQ_DOMAIN_VALUES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, cst_material_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_giv2', 'cat', cat FROM erp_px_cat_giv2
  UNION ALL SELECT 'erp_px_cat_giv2', 'maintenance', maintenance FROM erp_px_cat_giv2
) t"""

DQ_MAPPING_PREVIEW_SQL = """
SELECT DISTINCT 'erp_cust_az12.gen' AS source_column, gen AS raw_value,
  CASE WHEN upper(translate(gen, e' \\t\\r\\n', '')) IN ('F', 'FEMALE') THEN 'Female'
    WHEN upper(translate(gen, e' \\t\\r\\n', '')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS clean_value
FROM erp_cust_az12
UNION ALL
SELECT DISTINCT 'erp_loc_a101.cntry', cntry,
  CASE WHEN cntry IS NULL THEN NULL
    WHEN upper(c) = 'DE' THEN 'Germany' WHEN upper(c) IN ('US', 'USA') THEN 'United States'
    WHEN upper(c) = 'UNITEDKINGDOM' THEN 'United Kingdom' WHEN c = '' THEN 'n/a'
    WHEN upper(left(c, 6)) = 'UNITED' THEN regexp_replace(c, 'united', 'United ', 'gi') ELSE c END
FROM (SELECT cntry, translate(cntry, e' \\t\\r\\n', '') AS c FROM erp_loc_a101) t"""

DQ_PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_giv2 g WHERE g.id = replace(substr(p.prd_key, 1, 5), '-', '_'))"""

DQ_UNSOLD_PRODUCTS_SQL = """
SELECT prd_id, prd_key, substr(prd_key, 7) AS product_number FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key = substr(p.prd_key, 7))"""

DQ_SALES_WITHOUT_PRODUCT_SQL = _silver("""
SELECT s.* FROM crm_sales_details s WHERE s.sls_prd_key IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)""")

DQ_SALES_WITHOUT_CUSTOMER_SQL = _silver("""
SELECT s.* FROM crm_sales_details s WHERE s.sls_cust_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)""")

DQ_DEMOGRAPHICS_WITHOUT_CUSTOMER_SQL = _silver("""
SELECT cid, clean_cid, bdate, gen FROM (
  SELECT *, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS clean_cid
  FROM erp_cust_az12) d
WHERE clean_cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.clean_cid)""")

DQ_LOCATIONS_WITHOUT_CUSTOMER_SQL = _silver("""
SELECT cid, clean_cid, cntry FROM (SELECT *, replace(cid, '-', '') AS clean_cid FROM erp_loc_a101) l
WHERE clean_cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.clean_cid)""")

DQ_INVALID_COST_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

DQ_INVERTED_VALIDITY_SQL = _silver("""
SELECT 'bronze' AS layer, prd_id, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_end_dt AS DATE) AS end_date
FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'silver', prd_id, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt""")

DQ_INVALID_INT_DATES_SQL = """
SELECT column_name, value, count(*) AS n FROM (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t WHERE value <= 0 OR length(CAST(value AS VARCHAR)) != 8 OR value > 20500101
GROUP BY column_name, value"""

DQ_SALES_DATE_ORDER_SQL = _silver("""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""")

_INCONSISTENT = ("sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
                 "OR sls_quantity <= 0 OR sls_price <= 0 "
                 "OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)")

DQ_SALES_CONSISTENCY_SQL = _silver(f"""
SELECT DISTINCT 'bronze' AS layer, CAST(sls_sales AS BIGINT) AS sls_sales,
  CAST(sls_quantity AS BIGINT) AS sls_quantity, CAST(sls_price AS BIGINT) AS sls_price
FROM crm_sales_details WHERE {_INCONSISTENT}
UNION ALL
SELECT DISTINCT 'silver', CAST(sls_sales AS BIGINT), CAST(sls_quantity AS BIGINT), CAST(sls_price AS BIGINT)
FROM silver_sales WHERE {_INCONSISTENT}""")

DQ_REPAIR_PREVIEW_SQL = f"""
SELECT DISTINCT CAST(sls_sales AS BIGINT) AS old_sales, sls_quantity, CAST(sls_price AS BIGINT) AS old_price,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0
      OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
    THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE CAST(sls_sales AS BIGINT) END AS new_sales,
  CASE WHEN sls_price IS NULL OR sls_price <= 0
    THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
    ELSE CAST(sls_price AS BIGINT) END AS new_price
FROM crm_sales_details WHERE {_INCONSISTENT}"""

DQ_BIRTHDATE_RANGE_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"""

DQ_VERSION_HISTORY_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
  CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id)
    AS DATE) - INTERVAL 1 DAY AS DATE) AS proposed_end_dt,
  CAST(row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC)
    AS INTEGER) AS version_rank
FROM crm_prd_info"""

DQ_CUSTOMER_FANOUT_SQL = _star("""
SELECT customer_id AS cst_id, count(*) AS n FROM dim_customers GROUP BY customer_id HAVING count(*) > 1""")

DQ_PRODUCT_FANOUT_SQL = _star("""
SELECT product_number AS prd_key, count(*) AS n FROM dim_products GROUP BY product_number HAVING count(*) > 1""")

DQ_GENDER_CONFLICTS_SQL = _silver("""
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
  coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid""")

DQ_FACT_INTEGRITY_SQL = _star("""
SELECT 'product' AS dimension, f.order_number, f.product_key, f.customer_key, f.order_date, f.sales_amount
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
UNION ALL
SELECT 'customer', f.order_number, f.product_key, f.customer_key, f.order_date, f.sales_amount
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)""")

_SCORECARD_SQL_BY_CHECK = {
    "dq_key_violations": DQ_KEY_VIOLATIONS_SQL,
    "dq_whitespace": DQ_WHITESPACE_SQL,
    "dq_products_without_category": DQ_PRODUCTS_WITHOUT_CATEGORY_SQL,
    "dq_unsold_products": DQ_UNSOLD_PRODUCTS_SQL,
    "dq_sales_without_product": DQ_SALES_WITHOUT_PRODUCT_SQL,
    "dq_sales_without_customer": DQ_SALES_WITHOUT_CUSTOMER_SQL,
    "dq_demographics_without_customer": DQ_DEMOGRAPHICS_WITHOUT_CUSTOMER_SQL,
    "dq_locations_without_customer": DQ_LOCATIONS_WITHOUT_CUSTOMER_SQL,
    "dq_invalid_cost": DQ_INVALID_COST_SQL,
    "dq_inverted_validity": DQ_INVERTED_VALIDITY_SQL,
    "dq_invalid_int_dates": DQ_INVALID_INT_DATES_SQL,
    "dq_sales_date_order": DQ_SALES_DATE_ORDER_SQL,
    "dq_sales_consistency": DQ_SALES_CONSISTENCY_SQL,
    "dq_birthdate_range": DQ_BIRTHDATE_RANGE_SQL,
    "dq_customer_fanout": DQ_CUSTOMER_FANOUT_SQL,
    "dq_product_fanout": DQ_PRODUCT_FANOUT_SQL,
    "dq_fact_integrity": DQ_FACT_INTEGRITY_SQL,
}

DQ_SCORECARD_SQL = "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{name}' AS check_name, count(*) AS violations FROM ({sql}) t{i}"
    for i, (name, sql) in enumerate(_SCORECARD_SQL_BY_CHECK.items())) + "\n) s ORDER BY pos"
