"""Repair missing and negative product costs from the product's other versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import product_number


def repair_costs(crm_prd_info: DataFrame) -> DataFrame:
    """Every raw product version with a cost, and where that is from.

    'own': the version's cost as it is. 'sign': a negative one without its sign. 'version': that of the
    nearest earlier version with a cost, or else of the nearest later one. 'default': 0, where no version
    has any.
    """
    start, version = F.col("prd_start_dt"), F.col("prd_id")
    forward = Window.partitionBy("prd_key").orderBy(start.asc_nulls_first(), version.asc())
    # The later versions are read backwards, so that each row only adds one to those seen.
    backward = Window.partitionBy("prd_key").orderBy(start.desc_nulls_last(), version.desc())
    known = F.abs(F.col("prd_cost").cast("long"))
    nearest = F.coalesce(*(F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)) for w in (forward, backward)))
    source = (F.when(F.col("prd_cost") >= 0, "own").when(F.col("prd_cost") < 0, "sign")
              .when(F.col("nearest").isNotNull(), "version").otherwise("default"))
    return crm_prd_info.withColumn("nearest", nearest).select(
        version.cast("long").alias("product_id"), product_number("prd_key").alias("product_number"),
        F.coalesce(known, "nearest", F.lit(0)).alias("cost"), source.alias("cost_source"))


# Reference SQL (DuckDB), over views named as the raw extracts: the nearest version is looked up for each row.
REPAIRED_COSTS_SQL = """
WITH placed AS (SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id) AS place FROM crm_prd_info),
filled AS (SELECT a.*, (SELECT abs(b.prd_cost) FROM placed b WHERE b.prd_key = a.prd_key AND b.prd_cost IS NOT NULL
                        ORDER BY b.place > a.place, abs(b.place - a.place) LIMIT 1) AS nearest FROM placed a)
SELECT prd_id AS product_id, substring(prd_key, 7) AS product_number, CAST(coalesce(abs(prd_cost), nearest, 0) AS BIGINT) AS cost,
  CASE WHEN prd_cost >= 0 THEN 'own' WHEN prd_cost < 0 THEN 'sign' WHEN nearest IS NOT NULL THEN 'version' ELSE 'default' END AS cost_source
FROM filled"""
