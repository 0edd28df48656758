"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from strata.plans import queries
from tests.compare import multiset_diff
from tests.conftest import duck_for, sf_dir
from tests.test_oracle_queries import CASES


@pytest.mark.parametrize("name", ["silver_products", "dq_version_history", "dq_inverted_validity",
                                  "dim_products", "silver_sales", "dim_date"])
def test_query_is_time_zone_independent(spark, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = getattr(queries, name)(spark, sf_dir("odd")).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = duck_for(sf_dir("odd")).sql(CASES[name][0]).df()
    columns = [c for c in got.columns if c != "dwh_create_date"]
    only_spark, only_duck = multiset_diff(got, want, columns)
    assert not only_spark and not only_duck
