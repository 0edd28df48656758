"""Queries on a delivery where one product and NULL customers dominate the order lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import queries
from strata.sources.extracts import Extracts
from strata.sources.schemas import SOURCE_TABLES
from tests.compare import multiset_diff
from tests.conftest import duck_for, sf_dir
from tests.test_oracle_queries import CASES

SKEWED = ["fact_sales", "revenue_by_category", "revenue_by_customer", "kpi_report", "top_products_ranked",
          "customer_order_summary", "sales_by_year", "dq_sales_without_customer", "dq_fact_integrity"]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    """sf0.001 with made-up extra order lines: ten copies of every line of the busiest product
    (over a third of all lines) and a NULL customer on a fifth of lines."""
    folder = tempfile.mkdtemp(prefix="strata-skew-")
    raw = Extracts(spark, sf_dir("sf0.001"))
    sales = raw.sales
    hot = (sales.groupBy("sls_prd_key").count().orderBy(F.desc("count"), "sls_prd_key").first()["sls_prd_key"])
    copies = sales.filter(F.col("sls_prd_key") == hot).withColumn("__c", F.explode(F.sequence(F.lit(0), F.lit(9))))
    copies = copies.withColumn("sls_ord_num", F.concat("sls_ord_num", F.lit("-"), F.col("__c").cast("string"))) \
        .drop("__c")
    grown = sales.unionByName(copies)
    grown = grown.withColumn("sls_cust_id", F.when(F.xxhash64("sls_ord_num") % 5 == 0, F.lit(None))
                             .otherwise(F.col("sls_cust_id")))
    for name in SOURCE_TABLES:
        df = grown if name == "crm_sales_details" else raw[name]
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    share = grown.filter(F.col("sls_prd_key") == hot).count() / grown.count()
    assert share > 1 / 3
    return folder


@pytest.mark.parametrize("name", SKEWED)
def test_skewed_delivery_matches_reference(spark, skewed_dir, name):
    sql, columns, _ = CASES[name]
    got = getattr(queries, name)(spark, skewed_dir).toPandas()
    want = duck_for(skewed_dir).sql(sql).df()
    columns = columns or [c for c in got.columns if c != "dwh_create_date"]
    only_spark, only_duck = multiset_diff(got, want, columns)
    assert not only_spark and not only_duck, (name, only_spark[:3], only_duck[:3])
