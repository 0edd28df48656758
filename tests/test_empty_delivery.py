"""Every read-only query on a delivery whose six extracts hold no rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.plans import queries
from strata.sources.schemas import SOURCE_TABLES, source_schema
from tests.test_oracle_queries import CASES

EXTRA = ["approx_total_orders", "approx_customers_by_country", "customer_segments", "product_lifecycle"]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="strata-empty-")
    for name in SOURCE_TABLES:
        spark.createDataFrame([], source_schema(name)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(CASES) + EXTRA)
def test_query_runs_on_empty_delivery(spark, empty_dir, name):
    rows = getattr(queries, name)(spark, empty_dir).collect()
    if name in ("total_orders", "total_products", "total_customers", "approx_total_orders"):
        assert rows[0][0] == 0
    if name == "kpi_report":
        assert [r.meausure_value for r in rows] == [None, None, None, 0, 0, 0]
    if name == "dq_scorecard":
        assert all(r.passed for r in rows)
