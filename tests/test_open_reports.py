"""Reports without reference SQL, checked against exact counts or a pandas brute force."""

from __future__ import annotations

import pandas as pd
import pytest

from strata.plans import queries
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_tolerance(spark, folder):
    exact = {r[0]: r[1] for r in queries.customers_by_country(spark, sf_dir(folder)).collect()}
    approx = {r[0]: r[1] for r in queries.approx_customers_by_country(spark, sf_dir(folder)).collect()}
    assert set(exact) == set(approx)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= (2 if n <= 100 else 0.05 * n), country
    orders = queries.total_orders(spark, sf_dir(folder)).first()[0]
    estimate = queries.approx_total_orders(spark, sf_dir(folder)).first()[0]
    assert abs(estimate - orders) <= 0.02 * orders


def months_between(later, earlier):
    """Calendar-month boundaries crossed from ``earlier`` to ``later``."""
    if later is None or earlier is None or pd.isna(later) or pd.isna(earlier):
        return float("nan")
    later, earlier = pd.Timestamp(later), pd.Timestamp(earlier)
    return float((later.year - earlier.year) * 12 + (later.month - earlier.month))


def test_customer_segments_against_brute_force(spark):
    summary = queries.customer_order_summary(spark, sf_dir("sf0.01")).toPandas()
    summary = summary[summary.customer_key.notna()].copy()
    summary["m"] = [months_between(b, a) for a, b in zip(summary.first_order_date, summary.last_order_date)]

    def segment(row):
        if pd.isna(row.first_order_date) or row.m < 12:
            return "New"
        return "VIP" if row.total_revenue > 5000 else "Regular"

    summary["segment"] = summary.apply(segment, axis=1)
    want = summary.groupby("segment").agg(total_customers=("customer_key", "count"),
                                          total_revenue=("total_revenue", "sum")).to_dict("index")
    got = {r.segment: r for r in queries.customer_segments(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(want)
    for seg, w in want.items():
        assert got[seg].total_customers == w["total_customers"]
        assert got[seg].total_revenue == w["total_revenue"]


def test_product_lifecycle_against_brute_force(spark):
    products = queries.silver_products(spark, sf_dir("odd")).toPandas()
    sales = queries.silver_sales(spark, sf_dir("odd")).toPandas()
    got = queries.product_lifecycle(spark, sf_dir("odd")).toPandas().set_index("product_number")
    assert len(got) == products.prd_key.nunique()
    for key, versions in products.groupby("prd_key"):
        v = versions.sort_values(["prd_start_dt", "prd_id"], na_position="first")
        costs = v.prd_cost.tolist()
        changes = sum(1 for a, b in zip(costs, costs[1:]) if a != b)
        row = got.loc[key]
        assert row.versions == len(v)
        assert row.cost_changes == changes
        assert row.first_cost == costs[0] and row.latest_cost == costs[-1]
        assert bool(row.is_current) == bool(v.prd_end_dt.isna().any())
        lines = sales[sales.sls_prd_key == key]
        if len(lines):
            assert row.total_orders == lines.sls_ord_num.nunique()
            assert row.total_items_sold == lines.sls_quantity.sum()
        else:
            assert pd.isna(row.total_orders)
