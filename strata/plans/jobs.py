"""Layer jobs: bronze ingest, silver rebuild, gold publish and the end-to-end refresh.

Each job is a sequence of independent table loads. A load writes a new
version and swaps it in (see :class:`~strata.sources.warehouse.Warehouse`),
so the first failure stops the layer with earlier tables loaded, the failing
table still showing its previous contents, and the error in the audit.
Rerunning a job replaces every table, so a rerun after any stop ends in the
same state as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import reports as R
from strata.plans import silver as S
from strata.plans.gold import StarSchema, fact_sales
from strata.plans.order_lines import with_reasons
from strata.sources.delimited import (
    MALFORMED_COLUMN,
    export_csv,
    read_source_csv,
    read_text_fields,
    to_text_columns,
)
from strata.sources.schemas import GOLD_OBJECTS, LOAD_TIME_COLUMN, SILVER_SOURCES, SOURCE_TABLES, source_schema
from strata.sources.warehouse import LoadResult, Warehouse, timed_load

AUDIT_SCHEMA = ("layer string, table_name string, status string, rows_loaded bigint, seconds double, "
                "error_class string, error_message string")

# Source file of each extract inside a delivery folder.
SOURCE_FILES = {name: f"{name}.csv" for name in SOURCE_TABLES}


class LayerLoadError(RuntimeError):
    """A table load failed; ``results`` holds the audit of the layer up to it."""

    def __init__(self, results: list[LoadResult]):
        failed = results[-1]
        super().__init__(f"{failed.layer}.{failed.table_name} failed: {failed.error_class}: "
                         f"{failed.error_message}")
        self.results = results


def _run_layer(steps: list[tuple[str, str, Callable[[], int]]]) -> list[LoadResult]:
    results: list[LoadResult] = []
    for layer, table, load in steps:
        result = timed_load(layer, table, load)
        results.append(result)
        if result.status != "ok":
            raise LayerLoadError(results)
    return results


def audit_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.layer, r.table_name, r.status, r.rows_loaded, float(r.seconds), r.error_class, r.error_message)
            for r in results]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---------------------------------------------------------------------------
# Layer tables
# ---------------------------------------------------------------------------

def create_layer_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the three layers and their bronze and silver tables, empty, with the columns that loads give them.

    Tables of an older layout are replaced, which is how a schema change is applied.
    """
    warehouse.ensure_layers()
    for name in SOURCE_TABLES:
        schema = source_schema(name)
        if name == "crm_cust_info":
            schema = schema.add(LOAD_TIME_COLUMN, "timestamp_ntz")
        warehouse.create_empty("bronze", name, schema)
    transforms = silver_transforms(dt.date.today(), _now())
    for table, name in SILVER_SOURCES.items():
        warehouse.create_empty("silver", name, transforms[table](spark.createDataFrame([], source_schema(name))).schema)


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------

QUARANTINE = "quarantine"


def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                loaded_at: dt.datetime | None = None, quarantine: bool = False,
                values_span_lines: bool = True) -> list[LoadResult]:
    """Full refresh of the six bronze tables from the delivery's CSV files.

    Files are read by position into the declared schemas, unchanged; the
    customer table also gets the load time. A malformed record fails its
    table and raises :class:`LayerLoadError`, stopping the layer; with
    ``quarantine`` it is instead written, with its raw text, to
    ``quarantine.<table>`` and the good records load. Order lines hold no free
    text, so their file is always split over tasks; for the others see
    ``values_span_lines`` in :func:`~strata.sources.delimited.read_source_csv`.
    """
    stamp = loaded_at or _now()

    def step(name: str) -> Callable[[], int]:
        def load() -> int:
            path = os.path.join(source_dir, SOURCE_FILES[name])
            df = read_source_csv(spark, path, name, keep_malformed=quarantine,
                                 values_span_lines=values_span_lines and name != "crm_sales_details")
            if quarantine:
                bad = F.col(MALFORMED_COLUMN).isNotNull()
                warehouse.replace(QUARANTINE, name, df.filter(bad))
                df = df.filter(~bad).drop(MALFORMED_COLUMN)
            if name == "crm_cust_info":
                df = df.withColumn(LOAD_TIME_COLUMN, S.load_time(stamp))
            return warehouse.replace("bronze", name, df)
        return load

    return _run_layer([("bronze", name, step(name)) for name in SOURCE_TABLES])


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def silver_transforms(as_of: dt.date, loaded_at: dt.datetime) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "silver_customers": lambda df: S.clean_customers(df, loaded_at),
        "silver_products": lambda df: S.clean_products(df, loaded_at),
        "silver_sales": lambda df: S.clean_sales(df, loaded_at),
        "silver_demographics": lambda df: S.clean_demographics(df, as_of, loaded_at),
        "silver_locations": lambda df: S.clean_locations(df, loaded_at),
        "silver_categories": lambda df: S.clean_categories(df, loaded_at),
    }


def load_silver(spark: SparkSession, warehouse: Warehouse, as_of: dt.date | None = None,
                loaded_at: dt.datetime | None = None,
                bronze: dict[str, DataFrame] | None = None) -> list[LoadResult]:
    """Full refresh of the six silver tables, each from its bronze table only.

    ``as_of`` (default today) nulls future birth dates. ``bronze`` may supply
    the bronze frames directly (for example the raw Parquet extracts).
    """
    as_of = as_of or dt.date.today()
    stamp = loaded_at or _now()
    transforms = silver_transforms(as_of, stamp)

    def source(name: str) -> DataFrame:
        if bronze is not None:
            return bronze[name]
        df = warehouse.table("bronze", name)
        return df.drop(LOAD_TIME_COLUMN) if LOAD_TIME_COLUMN in df.columns else df

    def step(table: str) -> Callable[[], int]:
        # Stored under the source table's name; the audit names the transform.
        src = SILVER_SOURCES[table]
        return lambda: warehouse.replace("silver", src, transforms[table](source(src)))

    return _run_layer([("silver", table, step(table)) for table in SILVER_SOURCES])


def stored_silver(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The stored silver tables, keyed by transform name."""
    return {table: warehouse.table("silver", src) for table, src in SILVER_SOURCES.items()}


TRUSTED = "trusted"


def quarantine_sales(warehouse: Warehouse, silver: dict[str, DataFrame]) -> DataFrame:
    """Split cleaned order lines into ``trusted.sales`` and ``quarantine.sales``, the latter with the
    reasons (see :func:`~strata.plans.order_lines.with_reasons`); returns the quarantined lines.

    ``silver`` holds the silver tables by transform name. A rerun replaces both tables.
    """
    judged = with_reasons(silver["silver_sales"], silver["silver_products"], silver["silver_customers"])
    sound = F.size("reasons") == 0
    warehouse.replace(TRUSTED, "sales", judged.where(sound).drop("reasons"))
    warehouse.replace(QUARANTINE, "sales", judged.where(~sound))
    return warehouse.table(QUARANTINE, "sales")


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def build_gold(spark: SparkSession, warehouse: Warehouse) -> list[LoadResult]:
    """Publish dim_customers, dim_products and fact_sales from stored silver tables.

    The dimensions are stored first and the fact is built from the *stored*
    dimensions, so the fact carries exactly the keys the published
    dimensions hold. When the session names a checkpoint folder, dimension
    rows are numbered by a checkpointed range sort there, so each dimension's
    joins run once and hot groups are split across tasks.
    """
    star = StarSchema.from_silver(spark, stored_silver(warehouse),
                                  checkpoint_keys=spark.sparkContext.getCheckpointDir() is not None)
    steps = [
        ("gold", "dim_customers", lambda: warehouse.replace("gold", "dim_customers", star.dim_customers)),
        ("gold", "dim_products", lambda: warehouse.replace("gold", "dim_products", star.dim_products)),
        ("gold", "fact_sales", lambda: warehouse.replace("gold", "fact_sales", fact_sales(
            star.sales, warehouse.table("gold", "dim_products"), warehouse.table("gold", "dim_customers")))),
    ]
    return _run_layer(steps)


class StoredStar(StarSchema):
    """A star read from the published gold tables alone.

    Its lines are the stored fact's rows, which the dimensions' surrogate keys join: where a report
    matches product numbers or customer ids, it meets those keys. Each matches one dimension row, so
    no line needs a weight.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        super().__init__(spark, stored_silver(warehouse), {})
        self.warehouse = warehouse

    @property
    def dim_customers(self) -> DataFrame:
        return self.warehouse.table("gold", "dim_customers").withColumn("customer_id", F.col("customer_key"))

    @property
    def dim_products(self) -> DataFrame:
        return self.warehouse.table("gold", "dim_products").withColumn("product_number", F.col("product_key"))

    @property
    def fact_sales(self) -> DataFrame:
        return self.warehouse.table("gold", "fact_sales")

    @property
    def sales(self) -> DataFrame:
        return self.fact_sales.select(
            F.col("order_number").alias("sls_ord_num"), F.col("product_key").alias("sls_prd_key"), F.col("customer_key").alias("sls_cust_id"),
            F.col("order_date").alias("sls_order_dt"), F.col("shipping_date").alias("sls_ship_dt"), F.col("due_date").alias("sls_due_dt"),
            F.col("sales_amount").alias("sls_sales"), F.col("quantity").alias("sls_quantity"), F.col("price").alias("sls_price"))

    def weighted_lines(self, *extra_keys, product_side: bool = True, customer_side: bool = True,
                       sales: DataFrame | None = None) -> DataFrame:
        return self._weighted_rows(self.sales if sales is None else sales, False, False)

    def with_customer_keys(self, lines: DataFrame) -> DataFrame:
        """The stored fact's lines hold their customer's key already."""
        return lines.withColumn("customer_key", F.col("sls_cust_id"))

    def with_customer_multiplicity(self, ids: DataFrame) -> DataFrame:
        """A key of the stored fact is one dimension row."""
        return ids.withColumn("__cm", F.lit(1).cast("long"))

    @property
    def customer_multiplicity(self) -> DataFrame:
        return self.dim_customers.select(F.col("customer_key").alias("__cid"), F.lit(1).cast("long").alias("__cm"))

    @property
    def customer_rows(self) -> DataFrame:
        return self.dim_customers

    @property
    def product_rows(self) -> DataFrame:
        return self.dim_products


PUBLISHED_REPORTS = {
    "kpi_report": R.kpi_report,
    "sales_by_year": R.sales_by_year,
    "revenue_by_category": R.revenue_by_category,
    "revenue_by_country_and_category": R.revenue_by_country_and_category,
    "customer_order_summary": R.customer_order_summary,
}


def publish_reports(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Store the reports that BI tools read as gold tables, computed from the published star.

    A rerun replaces them. Returns each report's rows and total revenue, read back from gold.
    """
    star = StoredStar(spark, warehouse)
    for name, report in PUBLISHED_REPORTS.items():
        warehouse.replace("gold", name, report(star))

    def summary(name: str) -> DataFrame:
        stored = warehouse.table("gold", name)
        revenue = F.when(F.col("measure_name") == "Total Sales", F.col("meausure_value")) if name == "kpi_report" else F.col("total_revenue")
        return stored.agg(F.lit(name).alias("object_name"), F.count(F.lit(1)).alias("rows"), F.sum(revenue).alias("total_revenue"))

    return reduce(DataFrame.unionByName, map(summary, PUBLISHED_REPORTS))


def gold_summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.table_name, r.rows_loaded) for r in results]
    order = {name: i for i, name in enumerate(GOLD_OBJECTS)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "object_name string, rows bigint")


# ---------------------------------------------------------------------------
# End-to-end
# ---------------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                      as_of: dt.date | None = None) -> DataFrame:
    """Bronze ingest, silver rebuild, gold publish, then the KPI report over stored gold.

    A layer starts only if the previous one succeeded. The audit of every
    attempted load is stored as ``audit.load_audit`` (also on failure), and
    the first failure is re-raised.
    """
    stamp = _now()
    results: list[LoadResult] = []
    try:
        results += load_bronze(spark, source_dir, warehouse, stamp)
        results += load_silver(spark, warehouse, as_of, stamp)
        results += build_gold(spark, warehouse)
    except LayerLoadError as err:
        results += err.results
        warehouse.replace("audit", "load_audit", audit_frame(spark, results).coalesce(1))
        raise
    # One row per table load: a single small file keeps the load order.
    warehouse.replace("audit", "load_audit", audit_frame(spark, results).coalesce(1))
    return R.kpi_report(StoredStar(spark, warehouse))


def export_dim_products(spark: SparkSession, dim_products: DataFrame, path: str) -> DataFrame:
    """Write the product dimension as one CSV file and return the file read back as text."""
    columns = dim_products.columns
    export_csv(dim_products, path, order_by="product_key")
    return read_text_fields(spark, path, columns)


def expected_export_text(dim_products: DataFrame) -> DataFrame:
    """What :func:`export_dim_products` should read back: every value as text, NULL as 'NULL'."""
    text = to_text_columns(dim_products)
    return text.select(*[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in text.columns])
