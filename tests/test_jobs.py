"""Layer jobs on a small delivery the test writes itself, odd values included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries, jobs
from strata.sources.extracts import Extracts
from strata.sources.schemas import SOURCE_TABLES, source_schema
from strata.sources.warehouse import Warehouse
from tests.conftest import sf_dir

AS_OF = dt.date(2025, 1, 1)

# Made-up source rows for the test, with the awkward values real exports carry:
# embedded CR/LF/tab, commas, quotes, empty text next to NULL, padded codes.
ODD_ROWS = {
    "crm_cust_info": [
        (1, "CM001", " Ann ", "Lee\t", "s ", "F", dt.date(2020, 1, 1)),
        (1, "CM001", "Ann", "Lee, \"Jr\"", "M", None, dt.date(2021, 1, 1)),
        (None, None, "", None, None, None, None),
        (2, "CM002", "Bo\r\nBo", "", " m", "m ", None),
    ],
    "crm_prd_info": [
        (10, "AB-CD-P-01", "Kit ", 5, "r ", dt.datetime(2020, 1, 1), None),
        (11, "AB-CD-P-01", "Kit", None, None, dt.datetime(2021, 1, 1, 8, 30), dt.datetime(2020, 1, 1)),
    ],
    "crm_sales_details": [
        ("SO1", "P-01", 1, 20200101, 20200105, 20200110, 20, 2, 10),
        ("SO1", "P-01", 1, 20200101, 20200105, 20200110, 20, 2, 10),
        ("SO2", "P-XX", None, 0, 5489, None, None, 2, -10),
    ],
    "erp_cust_az12": [("NASCM001", dt.date(1950, 5, 5), "F\r"), ("CM002", dt.date(2999, 1, 1), "\r\n")],
    "erp_loc_a101": [("CM-001", "USA\r"), ("CM-002", " "), ("CM-009", None)],
    "erp_px_cat_giv2": [("AB_CD", "Bikes", "Road", " Yes\r"), ("ZZ_ZZ", "Other", "", None)],
}


def write_delivery(spark, folder, rows=ODD_ROWS, extra_sales_lines=()):
    for name in SOURCE_TABLES:
        df = spark.createDataFrame(rows[name], source_schema(name))
        (df.coalesce(1).write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(folder, jobs.SOURCE_FILES[name])))
    return folder


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="strata-job-")


def test_bronze_load_keeps_every_value_and_reruns_cleanly(spark, run_dir):
    delivery = write_delivery(spark, os.path.join(run_dir, "delivery"))
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    for _ in range(2):
        results = jobs.load_bronze(spark, delivery, wh)
    assert [r.table_name for r in results] == list(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        stored = wh.table("bronze", name)
        if name == "crm_cust_info":
            assert "dwh_create_date" in stored.columns
            stored = stored.drop("dwh_create_date")
        expected = spark.createDataFrame(ODD_ROWS[name], source_schema(name))
        assert multiset(stored) == multiset(expected), name
    assert [r.rows_loaded for r in results] == [len(ODD_ROWS[n]) for n in SOURCE_TABLES]


def test_failed_table_stops_layer_and_keeps_previous_version(spark, run_dir):
    delivery = write_delivery(spark, os.path.join(run_dir, "good"))
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    jobs.load_bronze(spark, delivery, wh)
    # A second delivery whose sales file holds a made-up malformed record.
    bad = os.path.join(run_dir, "bad")
    write_delivery(spark, bad)
    columns = [f.name for f in source_schema("crm_sales_details").fields]
    line = spark.createDataFrame([("SO9", "P-01", "one", "x", "", "", "", "", "")],
                                 ",".join(f"{c} string" for c in columns))
    line.coalesce(1).write.mode("append").option("header", "true").csv(
        os.path.join(bad, jobs.SOURCE_FILES["crm_sales_details"]))
    with pytest.raises(jobs.LayerLoadError) as err:
        jobs.load_bronze(spark, bad, wh)
    statuses = [(r.table_name, r.status) for r in err.value.results]
    assert statuses == [("crm_cust_info", "ok"), ("crm_prd_info", "ok"), ("crm_sales_details", "failed")]
    assert err.value.results[-1].error_message
    # The failed table still shows the previous load, in full.
    assert wh.table("bronze", "crm_sales_details").count() == len(ODD_ROWS["crm_sales_details"])


def test_refresh_is_repeatable_and_matches_lazy_reports(spark, run_dir):
    from strata.plans import queries
    delivery = os.path.join(run_dir, "delivery")
    raw = Extracts(spark, sf_dir("sf0.001"))
    for name in SOURCE_TABLES:
        (raw[name].coalesce(1).write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(delivery, jobs.SOURCE_FILES[name])))
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    first = [tuple(r) for r in jobs.warehouse_refresh(spark, delivery, wh, AS_OF).collect()]
    second = [tuple(r) for r in jobs.warehouse_refresh(spark, delivery, wh, AS_OF).collect()]
    lazy = [tuple(r) for r in queries.kpi_report(spark, sf_dir("sf0.001")).collect()]
    assert first == second == lazy
    # Stored fact keys are exactly the stored dimension keys.
    fact = wh.table("gold", "fact_sales")
    assert fact.join(wh.table("gold", "dim_products"), "product_key", "left_anti").filter(
        "product_key IS NOT NULL").count() == 0
    audit = wh.table("audit", "load_audit")
    assert audit.filter("status = 'ok'").count() == 15


def test_merge_matches_full_rebuild_and_is_idempotent(spark, run_dir):
    from strata.plans import silver as S
    for folder in ("sf0.001", "odd"):
        raw = Extracts(spark, sf_dir(folder)).customers
        base = raw.filter("cst_create_date < DATE'2020-01-01'")
        batch = raw.filter("cst_create_date >= DATE'2020-01-01' OR cst_create_date IS NULL")
        wh = Warehouse(spark, os.path.join(run_dir, f"customers-{folder}"), prefix="merged_")
        wh.replace("silver", "crm_cust_info", S.clean_customers(base))
        assert deliveries.merge_customers(wh, "update", batch)
        once = multiset(wh.table("silver", "crm_cust_info"))
        assert not deliveries.merge_customers(wh, "update", batch)
        deliveries.merge_customers(wh, "same-again", batch)
        twice = wh.table("silver", "crm_cust_info")
        assert multiset(twice) == once
        full = S.clean_customers(raw)
        # Ties for the latest record may resolve either way; compare the winning dates and ids.
        assert multiset(twice.select("cst_id", "cst_create_date")) == multiset(
            full.select("cst_id", "cst_create_date"))
        # Records without a tie match the full rebuild exactly.
        key = ["cst_id", "cst_create_date"]
        ties = raw.filter("cst_id IS NOT NULL").groupBy(key).count().filter("count > 1").select(key)
        cols = [c for c in full.columns if c != "dwh_create_date"]
        assert multiset(twice.join(ties, key, "left_anti").select(cols)) == multiset(
            full.join(ties, key, "left_anti").select(cols))


def test_export_writes_one_file_with_nulls_as_words(spark, run_dir):
    from strata.plans import queries
    dim = queries.dim_products(spark, sf_dir("sf0.001"))
    path = os.path.join(run_dir, "dim_products.csv")
    back = jobs.export_dim_products(spark, dim, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert multiset(back) == multiset(jobs.expected_export_text(dim))
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
        keys = [line.split(",")[0] for line in fh if line.strip()]
    assert header.split(",") == dim.columns
    assert keys == [str(i) for i in range(1, len(keys) + 1)]


def test_layer_tables_and_views(spark, run_dir):
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    jobs.create_layer_tables(spark, wh)
    for name in SOURCE_TABLES:
        table = wh.table("bronze", name)
        assert table.count() == 0
        declared = [f.name for f in source_schema(name).fields]
        assert table.columns[:len(declared)] == declared
    wh.publish_view("gold", "customer_count", "SELECT count(*) AS n FROM bronze.crm_cust_info")
    assert wh.table("gold", "customer_count").first().n == 0
    kinds = {t.name: t.tableType for t in spark.catalog.listTables("gold")}
    assert kinds["customer_count"] == "VIEW"
    spark.sql("DROP VIEW gold.customer_count")


REPORTS = ["customer_countries", "product_hierarchy", "order_date_range", "total_sales", "total_items_sold",
           "average_price", "total_orders", "total_products", "total_customers", "kpi_report",
           "customers_by_country", "customers_by_gender", "products_by_category", "avg_cost_by_category",
           "revenue_by_category", "revenue_by_customer", "items_by_country", "top_products_ranked",
           "bottom_products_ranked", "revenue_by_country_and_category", "sales_by_year",
           "customer_order_summary", "customer_segments", "product_lifecycle", "sales_by_month",
           "product_yearly_performance", "category_revenue_share", "dim_date", "fact_orders", "customer_retention"]


def test_reports_over_stored_gold_equal_lazy_reports(spark, run_dir):
    from strata.plans import reports as R
    from strata.plans.gold import StarSchema
    folder = sf_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    raw = Extracts(spark, folder)
    jobs.load_silver(spark, wh, AS_OF, bronze={n: raw[n] for n in SOURCE_TABLES})
    jobs.build_gold(spark, wh)
    stored = jobs.StoredStar(spark, wh)
    lazy = StarSchema.from_extracts(spark, folder, AS_OF)
    for name in REPORTS:
        assert multiset(getattr(R, name)(stored)) == multiset(getattr(R, name)(lazy)), name
    # The stored lines hold the customers' keys, so no join has to move them.
    assert "Join" not in R.customer_order_summary(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert "dim_customers" not in R.sales_by_year(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert multiset(wh.table("gold", "dim_customers")) == multiset(lazy.dim_customers)
    assert multiset(wh.table("gold", "fact_sales")) == multiset(lazy.fact_sales)


def test_published_reports_follow_the_stored_fact(spark, run_dir):
    folder = sf_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(run_dir, "wh"), prefix="bi_")
    raw = Extracts(spark, folder)
    jobs.load_silver(spark, wh, AS_OF, bronze={n: raw[n] for n in SOURCE_TABLES})
    jobs.build_gold(spark, wh)
    total = wh.table("gold", "fact_sales").selectExpr("sum(sales_amount)").first()[0]
    before = jobs.publish_reports(spark, wh).collect()
    assert {r.object_name for r in before} == set(jobs.PUBLISHED_REPORTS)
    assert {r.total_revenue for r in before} == {total}
    # Publishing again replaces the reports, and they follow the fact.
    assert jobs.publish_reports(spark, wh).collect() == before
    doubled = wh.table("gold", "fact_sales").withColumn("sales_amount", F.col("sales_amount") * 2)
    wh.replace("gold", "fact_sales", doubled)
    after = jobs.publish_reports(spark, wh).collect()
    assert {r.total_revenue for r in after} == {2 * total}
    assert [r.rows for r in after] == [r.rows for r in before]


def test_customer_summary_moves_orders_without_their_measures(spark, run_dir):
    from strata.plans import reports as R
    wh = Warehouse(spark, os.path.join(run_dir, "wh"), prefix="summary_")
    raw = Extracts(spark, sf_dir("sf0.001"))
    jobs.load_silver(spark, wh, AS_OF, bronze={n: raw[n] for n in SOURCE_TABLES})
    jobs.build_gold(spark, wh)
    day = dt.date(2024, 1, 1)
    # Made-up lines: two of one order, one of another, one without an amount, two without a customer.
    lines = [("A", 1, day, 10, 1), ("A", 1, day, 5, 2), ("B", 1, dt.date(2024, 3, 1), 7, 1), ("C", 2, None, None, 4),
             ("A", None, day, 3, 1), ("D", None, day, 2, 1)]
    fact = spark.createDataFrame(lines, "order_number string, customer_key long, order_date date, sales_amount long, quantity int")
    wh.replace("gold", "fact_sales", fact.selectExpr(
        "order_number", "1L AS product_key", "customer_key", "order_date", "order_date AS shipping_date", "order_date AS due_date",
        "sales_amount", "quantity", "sales_amount AS price"))
    assert all(f.endswith(".zstd.parquet") for f in wh.table("gold", "fact_sales").inputFiles())
    summary = R.customer_order_summary(jobs.StoredStar(spark, wh))
    assert {tuple(r) for r in summary.collect()} == {
        (1, 2, 22, 4, day, dt.date(2024, 3, 1)), (2, 1, None, 4, None, None), (None, 2, 5, 2, day, day)}


def test_group_totals_add_up(spark):
    from strata.plans import queries
    folder = sf_dir("sf0.01")
    total = queries.total_sales(spark, folder).first()[0]
    units = queries.total_items_sold(spark, folder).first()[0]
    assert sum(r.total_revenue or 0 for r in queries.revenue_by_category(spark, folder).collect()) == total
    assert sum(r.total_revenue or 0 for r in queries.revenue_by_customer(spark, folder).collect()) == total
    assert sum(r.total_items_sold or 0 for r in queries.items_by_country(spark, folder).collect()) == units
    pairs = queries.revenue_by_country_and_category(spark, folder).collect()
    assert sum(r.total_revenue or 0 for r in pairs) == total
    assert sum(r.total_revenue or 0 for r in queries.sales_by_year(spark, folder).collect()) == total
    customers = queries.total_customers(spark, folder).first()[0]
    assert sum(r.total_customers for r in queries.customers_by_country(spark, folder).collect()) == customers


def test_quarantine_keeps_good_records(spark, run_dir):
    bad_dir = os.path.join(run_dir, "bad")
    write_delivery(spark, bad_dir)
    columns = [f.name for f in source_schema("crm_sales_details").fields]
    # Made-up malformed record: text in the integer customer id.
    line = spark.createDataFrame([("SO9", "P-01", "one", "20200101", "", "", "", "", "")],
                                 ",".join(f"{c} string" for c in columns))
    line.coalesce(1).write.mode("append").option("header", "true").csv(
        os.path.join(bad_dir, jobs.SOURCE_FILES["crm_sales_details"]))
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    results = jobs.load_bronze(spark, bad_dir, wh, quarantine=True)
    assert [r.status for r in results] == ["ok"] * 6
    sales = wh.table("bronze", "crm_sales_details")
    assert multiset(sales) == multiset(spark.createDataFrame(ODD_ROWS["crm_sales_details"],
                                                             source_schema("crm_sales_details")))
    rejected = wh.table(jobs.QUARANTINE, "crm_sales_details").collect()
    assert len(rejected) == 1 and "SO9" in rejected[0]["_malformed_record"]


def test_rerun_after_failed_refresh_restores_the_warehouse(spark, run_dir):
    good = write_delivery(spark, os.path.join(run_dir, "good"))
    bad = write_delivery(spark, os.path.join(run_dir, "bad"))
    columns = [f.name for f in source_schema("erp_loc_a101").fields]
    # Made-up malformed record in the last-but-one source file.
    spark.createDataFrame([("CM-1", "x")], ",".join(f"{c} string" for c in columns)) \
        .coalesce(1).write.mode("append").option("header", "true").csv(
            os.path.join(bad, jobs.SOURCE_FILES["erp_loc_a101"]))
    spark.createDataFrame([(",".join(columns) + "\na,b,c",)], "v string").coalesce(1).write.mode("append").text(
        os.path.join(bad, jobs.SOURCE_FILES["erp_loc_a101"]))
    wh = Warehouse(spark, os.path.join(run_dir, "wh"))
    with pytest.raises(jobs.LayerLoadError):
        jobs.warehouse_refresh(spark, bad, wh, AS_OF)
    failed = wh.table("audit", "load_audit").collect()
    assert [r.status for r in failed][-1] == "failed" and failed[-1].table_name == "erp_loc_a101"
    tables = [("bronze", n) for n in SOURCE_TABLES] + [("gold", "fact_sales"), ("gold", "dim_customers")]

    def snapshot(wh):
        # The layer names live in the session catalog, so read each warehouse right after its run.
        out = {}
        for layer, table in tables:
            df = wh.table(layer, table)
            out[(layer, table)] = multiset(df.drop(*[c for c in df.columns if c == "dwh_create_date"]))
        return out

    rerun = [tuple(r) for r in jobs.warehouse_refresh(spark, good, wh, AS_OF).collect()]
    after_rerun = snapshot(wh)
    clean = Warehouse(spark, os.path.join(run_dir, "clean"))
    uninterrupted = [tuple(r) for r in jobs.warehouse_refresh(spark, good, clean, AS_OF).collect()]
    assert rerun == uninterrupted
    assert after_rerun == snapshot(clean)
