"""Every read-only query against its DuckDB reference SQL at sf0.01.

Results are compared as multisets; where ties make the chosen rows open
(top-k reports), only the multiset of the measure is compared. Load-time
columns hold the clock and are left out.
"""

from __future__ import annotations

import pytest

from strata.plans import gold as G
from strata.plans import buying_phases, order_lines, product_costs, revenue_checks, sales_cube
from strata.plans import quality as Q
from strata.plans import queries
from strata.plans import reports as R
from strata.plans import silver as S
from tests.compare import multiset_diff
from tests.conftest import duck_for, sf_dir

# name -> (reference SQL, columns compared or None for all, direction the rows must be sorted in)
CASES = {
    "silver_customers": (S.SILVER_CUSTOMERS_SQL, None, None),
    "silver_products": (S.SILVER_PRODUCTS_SQL, None, None),
    "silver_sales": (S.SILVER_SALES_SQL, None, None),
    "silver_demographics": (S.SILVER_DEMOGRAPHICS_SQL, None, None),
    "silver_locations": (S.SILVER_LOCATIONS_SQL, None, None),
    "silver_categories": (S.SILVER_CATEGORIES_SQL, None, None),
    "dim_customers": (G.DIM_CUSTOMERS_SQL, None, None),
    "dim_products": (G.DIM_PRODUCTS_SQL, None, None),
    "fact_sales": (G.FACT_SALES_SQL, None, None),
    "customer_countries": (R.CUSTOMER_COUNTRIES_SQL, None, None),
    "product_hierarchy": (R.PRODUCT_HIERARCHY_SQL, None, "exact"),
    "order_date_range": (R.ORDER_DATE_RANGE_SQL, None, None),
    "customer_age_range": (R.CUSTOMER_AGE_RANGE_SQL, None, None),
    "total_sales": (R.TOTAL_SALES_SQL, None, None),
    "total_items_sold": (R.TOTAL_ITEMS_SOLD_SQL, None, None),
    "average_price": (R.AVERAGE_PRICE_SQL, None, None),
    "total_orders": (R.TOTAL_ORDERS_SQL, None, None),
    "total_products": (R.TOTAL_PRODUCTS_SQL, None, None),
    "total_customers": (R.TOTAL_CUSTOMERS_SQL, None, None),
    "kpi_report": (R.KPI_REPORT_SQL, None, "exact"),
    "customers_by_country": (R.CUSTOMERS_BY_COUNTRY_SQL, None, ("total_customers", "desc")),
    "customers_by_gender": (R.CUSTOMERS_BY_GENDER_SQL, None, ("total_customers", "desc")),
    "products_by_category": (R.PRODUCTS_BY_CATEGORY_SQL, None, ("total_products", "desc")),
    "avg_cost_by_category": (R.AVG_COST_BY_CATEGORY_SQL, None, ("average_price", "desc")),
    "revenue_by_category": (R.REVENUE_BY_CATEGORY_SQL, None, ("total_revenue", "desc")),
    "revenue_by_customer": (R.REVENUE_BY_CUSTOMER_SQL, None, ("total_revenue", "desc")),
    "items_by_country": (R.ITEMS_BY_COUNTRY_SQL, None, ("total_items_sold", "desc")),
    "top_products": (R.TOP_PRODUCTS_SQL, ["total_revenue"], ("total_revenue", "desc")),
    "top_products_ranked": (R.TOP_PRODUCTS_RANKED_SQL, None, None),
    "bottom_products": (R.BOTTOM_PRODUCTS_SQL, ["total_revenue"], ("total_revenue", "asc")),
    "bottom_products_ranked": (R.BOTTOM_PRODUCTS_RANKED_SQL, None, None),
    "top_customers": (R.TOP_CUSTOMERS_SQL, ["total_revenue"], ("total_revenue", "desc")),
    "fewest_orders_customers": (R.FEWEST_ORDERS_CUSTOMERS_SQL, ["total_orders"], ("total_orders", "asc")),
    "revenue_by_country_and_category": (R.REVENUE_BY_COUNTRY_AND_CATEGORY_SQL, None, None),
    "sales_by_year": (R.SALES_BY_YEAR_SQL, None, "exact"),
    "customer_order_summary": (R.CUSTOMER_ORDER_SUMMARY_SQL, None, None),
    "sales_by_month": (R.SALES_BY_MONTH_SQL, None, "exact"),
    "customer_segments": (R.CUSTOMER_SEGMENTS_SQL, None, None),
    "dim_date": (R.DIM_DATE_SQL, None, "exact"),
    "fact_orders": (R.FACT_ORDERS_SQL, None, None),
    "customer_retention": (R.CUSTOMER_RETENTION_SQL, None, None),
    "products_bought_together": (order_lines.BOUGHT_TOGETHER_SQL, None, None),
    "sales_cube": (sales_cube.SALES_CUBE_SQL, None, None),
    "buying_phases": (buying_phases.BUYING_PHASES_SQL, None, None),
    "repair_product_costs": (product_costs.REPAIRED_COSTS_SQL, None, None),
    "unusual_sales_days": (revenue_checks.UNUSUAL_SALES_DAYS_SQL, None, None),
    "reconcile_revenue": (revenue_checks.RECONCILE_REVENUE_SQL, None, None),
    "product_lifecycle": (R.PRODUCT_LIFECYCLE_SQL, None, None),
    "product_yearly_performance": (R.PRODUCT_YEARLY_PERFORMANCE_SQL, None, None),
    "category_revenue_share": (R.CATEGORY_REVENUE_SHARE_SQL, None, ("total_revenue", "desc")),
    "dq_key_violations": (Q.DQ_KEY_VIOLATIONS_SQL, None, None),
    "dq_whitespace": (Q.DQ_WHITESPACE_SQL, None, None),
    "dq_domain_values": (Q.DQ_DOMAIN_VALUES_SQL, None, None),
    "dq_mapping_preview": (Q.DQ_MAPPING_PREVIEW_SQL, None, None),
    "dq_products_without_category": (Q.DQ_PRODUCTS_WITHOUT_CATEGORY_SQL, None, None),
    "dq_unsold_products": (Q.DQ_UNSOLD_PRODUCTS_SQL, None, None),
    "dq_sales_without_product": (Q.DQ_SALES_WITHOUT_PRODUCT_SQL, None, None),
    "dq_sales_without_customer": (Q.DQ_SALES_WITHOUT_CUSTOMER_SQL, None, None),
    "dq_demographics_without_customer": (Q.DQ_DEMOGRAPHICS_WITHOUT_CUSTOMER_SQL, None, None),
    "dq_locations_without_customer": (Q.DQ_LOCATIONS_WITHOUT_CUSTOMER_SQL, None, None),
    "dq_invalid_cost": (Q.DQ_INVALID_COST_SQL, None, None),
    "dq_inverted_validity": (Q.DQ_INVERTED_VALIDITY_SQL, None, None),
    "dq_invalid_int_dates": (Q.DQ_INVALID_INT_DATES_SQL, None, None),
    "dq_sales_date_order": (Q.DQ_SALES_DATE_ORDER_SQL, None, None),
    "dq_sales_consistency": (Q.DQ_SALES_CONSISTENCY_SQL, None, None),
    "dq_repair_preview": (Q.DQ_REPAIR_PREVIEW_SQL, None, None),
    "dq_birthdate_range": (Q.DQ_BIRTHDATE_RANGE_SQL, None, None),
    "dq_version_history": (Q.DQ_VERSION_HISTORY_SQL, None, None),
    "dq_customer_fanout": (Q.DQ_CUSTOMER_FANOUT_SQL, None, None),
    "dq_product_fanout": (Q.DQ_PRODUCT_FANOUT_SQL, None, None),
    "dq_gender_conflicts": (Q.DQ_GENDER_CONFLICTS_SQL, None, None),
    "dq_fact_integrity": (Q.DQ_FACT_INTEGRITY_SQL, None, None),
    "dq_scorecard": (Q.DQ_SCORECARD_SQL, None, "exact"),
}

LOAD_TIME = "dwh_create_date"


def _check_sorted(pdf, spec):
    if spec is None or spec == "exact":
        return
    col, direction = spec
    values = [v for v in pdf[col].tolist()]
    present = [v for v in values if v == v and v is not None]
    # NULL measures sort after every value when descending and before when ascending.
    if direction == "desc":
        assert present == sorted(present, reverse=True)
        assert values[:len(present)] == present
    else:
        assert present == sorted(present)
        assert values[len(values) - len(present):] == present


_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(sf_dir(folder))
    return _DUCKS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, name, folder):
    sql, columns, order = CASES[name]
    got = getattr(queries, name)(spark, sf_dir(folder)).toPandas()
    want = _duck(folder).sql(sql).df()
    if columns is None:
        columns = [c for c in got.columns if c != LOAD_TIME]
        assert columns == [c for c in want.columns if c != LOAD_TIME], (list(got.columns), list(want.columns))
    only_spark, only_duck = multiset_diff(got, want, columns)
    assert not only_spark and not only_duck, (name, only_spark[:5], only_duck[:5])
    assert len(got) == len(want)
    if order == "exact":
        from tests.compare import rows_of
        assert rows_of(got, columns) == rows_of(want, columns)
    else:
        _check_sorted(got, order)
