"""Surrogate keys under any bucketing, and the shape of the physical plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators import quantile_bounds, string_proxy, with_gapless_key, with_gapless_key_sorted
from strata.plans import queries, sales_cube
from tests.conftest import sf_dir
from tests.test_oracle_queries import CASES


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gapless_key_equals_global_row_number(spark, seed):
    rng = random.Random(seed)
    # Sparse ids with gaps, repeated ids and a few NULL names: the order is (id, name).
    rows = [(rng.choice([rng.randrange(10**12), rng.randrange(50)]), rng.choice([None, "a", "b", "é", ""]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(5)
    order = [F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    weights = df.groupBy(F.col("id").alias("__proxy")).agg(F.count(F.lit(1)).alias("__rows"))
    for buckets, checkpoint, w in ((1, False, None), (3, True, None), (17, False, None), (17, True, None),
                                   (5, False, weights)):
        bounds = quantile_bounds(df, F.col("id"), buckets)
        keyed = with_gapless_key(df, "k", order, F.col("id"), bounds, checkpoint, weights=w).collect()
        keys = sorted(r.k for r in keyed)
        assert keys == list(range(1, len(rows) + 1))
        expected = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or "")))
        got = sorted(keyed, key=lambda r: r.k)
        assert [(r.id, r.name) for r in got] == expected


def test_sorted_key_splits_hot_groups(spark):
    rng = random.Random(5)
    # A third of the rows are exact copies of one hot row; others are spread out.
    rows = [(7, "hot")] * 300 + [(7, rng.choice(["a", None, "z"])) for _ in range(100)] + \
           [(rng.randrange(10**9), rng.choice([None, "b"])) for _ in range(500)]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(4)
    order = [F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    keyed = with_gapless_key_sorted(df, "k", order, 6)
    got = sorted(keyed.collect(), key=lambda r: r.k)
    assert [r.k for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or "")))
    assert [(r.id, r.name) for r in got] == expected
    # The hot copies are spread over more than one partition of the sort.
    hot = keyed.filter("id = 7 AND name = 'hot'")
    assert hot.count() == 300
    assert hot.select(F.spark_partition_id()).distinct().count() > 1


def test_string_proxy_never_decreases(spark):
    words = sorted(["", "a", "ab", "abc", "abcdefg", "abd", "b", "z", "é", "ñandú", "AB-00", "BT-0000000-M"],
                   key=lambda w: w.encode())
    df = spark.createDataFrame([(w,) for w in words], "w string")
    proxies = [r.p for r in df.select(string_proxy(F.col("w")).alias("p")).collect()]
    assert proxies == sorted(proxies)


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_has_no_python_or_cartesian_operators(spark, name):
    df = getattr(queries, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = queries.dq_invalid_cost(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan


def test_report_scans_only_needed_sales_columns_and_aggregates_before_joins(spark):
    df = queries.revenue_by_category(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    sales_scans = [line for line in plan.splitlines() if "crm_sales_details" in line]
    assert sales_scans
    for line in sales_scans:
        assert "sls_ord_num" not in line and "sls_order_dt" not in line
    # Lines are pre-aggregated (partial sums) before any join to a dimension.
    assert "partial_sum" in plan


def test_latest_customer_record_limits_rows_before_the_shuffle(spark):
    df = queries.silver_customers(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_three_sort_orders_serve_all_subtotals_of_the_cube(spark):
    keys = [("k", "A", "x", 2020), ("k", "A", "y", 2020), ("k", "B", "x", 2021), ("l", None, None, None)]
    rows = spark.createDataFrame(keys, "key string, country string, category string, order_year int").withColumn("n", F.lit(1))
    marked = rows.select("*", *sales_cube._counted_once(["key"], "n"))
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 3
    sums = marked.agg(*(F.sum(f"n_{level}") for level in range(8))).first()
    # Kept apart: all; country and category; country and year; country; category and year; category; year; nothing.
    assert list(sums) == [4, 4, 3, 3, 4, 3, 3, 2]
