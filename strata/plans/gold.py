"""Gold layer: customer and product dimensions and the sales fact.

Dimension rows are left joins from a master table, so a customer with k
birth-data rows and m location rows appears max(k,1)*max(m,1) times, and a
product number filed under two categories appears twice. Surrogate keys are
gapless positions in a total order, computed per bucket (see
:mod:`strata.operators.surrogate`), so the fact and every report that joins a
dimension again see identical keys.

Joins are plain equi-joins. Spark's adaptive execution reads the runtime
size of each dimension and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it keeps a
sort-merge join and splits skewed partitions (the hot product number and
NULL customer ids) across tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import prefer, product_number
from strata.operators import date_string_proxy, quantile_bounds, string_proxy, with_gapless_key, with_gapless_key_sorted
from strata.plans import silver as S
from strata.sources.extracts import Extracts

DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)


# Upper bound on key-numbering buckets: keeps the bucket expression (a comparison
# tree with one leaf per bucket) small enough for code generation.
MAX_KEY_BUCKETS = 512


def default_buckets(spark: SparkSession) -> int:
    """Buckets for key numbering: the session's shuffle parallelism, at most MAX_KEY_BUCKETS."""
    return max(1, min(MAX_KEY_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions", "200"))))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Dimension rows without keys: customers left-joined to birth data and locations."""
    c = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr",
        "cst_create_date",
    )
    d = demographics.select(F.col("cid").alias("__d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__l_cid"), "cntry")
    joined = (
        c.join(d, F.col("cst_key") == F.col("__d_cid"), "left")
        .join(loc, F.col("cst_key") == F.col("__l_cid"), "left")
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def customer_order():
    """Total order of customer rows: id, then the columns that vary within an id."""
    return [F.col(c).asc_nulls_first() for c in ("customer_id", "country", "birthdate", "gender")]


def dim_customers(rows: DataFrame, bounds: list[int] | None, num_buckets: int = 1,
                  multiplicity: DataFrame | None = None) -> DataFrame:
    """Number customer rows 1..N by customer id (see :func:`customer_rows`).

    With ``bounds`` the rows are numbered per quantile bucket of the id, the
    bucket sizes summed from ``multiplicity`` (rows per id) when given; without
    ``bounds``, by a checkpointed range sort that also splits hot customers.
    """
    if bounds is None:
        keyed = with_gapless_key_sorted(rows, "customer_key", customer_order(), num_buckets)
    else:
        weights = None if multiplicity is None else multiplicity.select(
            F.col("__cid").alias("__proxy"), F.col("__cm").alias("__rows"))
        keyed = with_gapless_key(rows, "customer_key", customer_order(), F.col("customer_id"), bounds,
                                 weights=weights)
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dimension rows without keys: current product versions with their category."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, F.col("cat_id") == F.col("__cat_id"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def product_order():
    """Total order of product rows: start date, product number, then id and category."""
    cols = ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")
    return [F.col(c).asc_nulls_first() for c in cols]


def product_proxy():
    return date_string_proxy(F.col("start_date"), F.col("product_number"))


def dim_products(rows: DataFrame, bounds: list[int] | None, num_buckets: int = 1) -> DataFrame:
    """Number product rows 1..N by start date then product number (see :func:`dim_customers`)."""
    if bounds is None:
        keyed = with_gapless_key_sorted(rows, "product_key", product_order(), num_buckets)
    else:
        keyed = with_gapless_key(rows, "product_key", product_order(), product_proxy(), bounds)
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def _numbered_by(rows: DataFrame, name: str, column: str) -> DataFrame:
    """``rows`` after a key 1..N in the code point order of a text column."""
    order = [F.col(c).asc_nulls_first() for c in (column, *(c for c in rows.columns if c != column))]
    proxy = string_proxy(F.col(column))
    bounds = quantile_bounds(rows, proxy, default_buckets(rows.sparkSession))
    return with_gapless_key(rows, name, order, proxy, bounds).select(name, *rows.columns)


def dim_location(locations: DataFrame) -> DataFrame:
    """One row per country of the cleaned locations; customers without a country match none."""
    countries = locations.select(F.col("cntry").alias("country")).where("country IS NOT NULL").distinct()
    return _numbered_by(countries, "location_key", "country")


def dim_category(categories: DataFrame) -> DataFrame:
    """One row per product subcategory, with its category and maintenance flag."""
    rows = categories.select(F.col("id").alias("category_id"), F.col("cat").alias("category"),
                             F.col("subcat").alias("subcategory"), "maintenance")
    return _numbered_by(rows, "category_key", "category_id")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned order line with the surrogate keys of its current dimension rows.

    Unmatched lines keep a NULL key; a line matching several dimension rows
    appears once per match.
    """
    p = products.select(F.col("product_number").alias("__pn"), "product_key")
    c = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    joined = (
        sales.join(p, F.col("sls_prd_key") == F.col("__pn"), "left")
        .join(c, F.col("sls_cust_id") == F.col("__cid"), "left")
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


#: Rows up to which a measured table is sent to every executor.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` for a broadcast join if it is counted to be small, else as it is, for a shuffled one."""
    rows = df.limit(BROADCAST_ROWS + 1).toArrow()
    if rows.num_rows > BROADCAST_ROWS:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows.to_pylist(), df.schema))


class StarSchema:
    """Silver tables and the star built from them, evaluated lazily.

    Built either from raw extracts (:meth:`from_extracts`, every table a plan
    over the Parquet files) or from stored silver tables (:meth:`from_silver`).
    """

    def __init__(self, spark: SparkSession, silver: dict[str, DataFrame], key_source: dict[str, DataFrame],
                 num_buckets: int | None = None, checkpoint_keys: bool = False):
        self.spark = spark
        self.silver = silver
        self._key_source = key_source
        self.num_buckets = num_buckets or default_buckets(spark)
        # Number dimension rows by a checkpointed range sort (needs a checkpoint
        # folder) instead of quantile buckets: dimension joins run once and
        # hot groups are split.
        self.checkpoint_keys = checkpoint_keys

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str, as_of: dt.date,
                      loaded_at: dt.datetime | None = None) -> StarSchema:
        raw = Extracts(spark, source_dir)
        silver = {
            "silver_customers": S.clean_customers(raw.customers, loaded_at),
            "silver_products": S.clean_products(raw.products, loaded_at),
            "silver_sales": S.clean_sales(raw.sales, loaded_at),
            "silver_demographics": S.clean_demographics(raw.demographics, as_of, loaded_at),
            "silver_locations": S.clean_locations(raw.locations, loaded_at),
            "silver_categories": S.clean_categories(raw.categories, loaded_at),
        }
        # Key-bucket boundaries only balance work, so they are sampled from the
        # cheapest source of the sort columns: a pruned scan of the raw files.
        key_source = {
            "customers": raw.customers.select(F.col("cst_id").alias("customer_id")),
            "products": raw.products.select(
                F.col("prd_start_dt").cast("date").alias("start_date"),
                product_number("prd_key").alias("product_number")),
        }
        return cls(spark, silver, key_source)

    @classmethod
    def from_silver(cls, spark: SparkSession, silver: dict[str, DataFrame],
                    checkpoint_keys: bool = False) -> StarSchema:
        key_source = {
            "customers": silver["silver_customers"].select(F.col("cst_id").alias("customer_id")),
            "products": silver["silver_products"].select(
                F.col("prd_start_dt").alias("start_date"), F.col("prd_key").alias("product_number")),
        }
        return cls(spark, silver, key_source, checkpoint_keys=checkpoint_keys)

    # Silver tables -------------------------------------------------------
    @property
    def customers(self) -> DataFrame:
        return self.silver["silver_customers"]

    @property
    def products(self) -> DataFrame:
        return self.silver["silver_products"]

    @property
    def sales(self) -> DataFrame:
        return self.silver["silver_sales"]

    @property
    def demographics(self) -> DataFrame:
        return self.silver["silver_demographics"]

    @property
    def locations(self) -> DataFrame:
        return self.silver["silver_locations"]

    @property
    def categories(self) -> DataFrame:
        return self.silver["silver_categories"]

    # Dimension rows without keys (cheaper when a report needs no key) -----
    @cached_property
    def customer_rows(self) -> DataFrame:
        return customer_rows(self.customers, self.demographics, self.locations)

    @cached_property
    def product_rows(self) -> DataFrame:
        return product_rows(self.products, self.categories)

    # Keyed star ------------------------------------------------------------
    @cached_property
    def customer_bounds(self) -> list[int]:
        return quantile_bounds(self._key_source["customers"], F.col("customer_id"), self.num_buckets)

    @cached_property
    def product_bounds(self) -> list[int]:
        return quantile_bounds(self._key_source["products"], product_proxy(), self.num_buckets)

    @cached_property
    def dim_customers(self) -> DataFrame:
        if self.checkpoint_keys:
            return dim_customers(self.customer_rows, None, self.num_buckets)
        return dim_customers(self.customer_rows, self.customer_bounds, multiplicity=self.customer_multiplicity)

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.checkpoint_keys:
            return dim_products(self.product_rows, None, self.num_buckets)
        return dim_products(self.product_rows, self.product_bounds)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.sales, self.dim_products, self.dim_customers)

    # Multiplicities: how many dimension rows one business key fans out to ---
    @cached_property
    def product_multiplicity(self) -> DataFrame:
        """product_number -> number of current dimension rows (fan-out factor).

        Computed from per-id counts of the category master, so the fan-out
        rows themselves are never built.
        """
        per_id = self.categories.groupBy(F.col("id").alias("__cat")).agg(F.count(F.lit(1)).alias("__k"))
        current = self.products.filter(F.col("prd_end_dt").isNull()).select("prd_key", "cat_id")
        return (current.join(per_id, F.col("cat_id") == F.col("__cat"), "left")
                .groupBy(F.col("prd_key").alias("__pn"))
                .agg(F.sum(F.coalesce(F.col("__k"), F.lit(1).cast("long"))).cast("long").alias("__pm")))

    @cached_property
    def customer_multiplicity(self) -> DataFrame:
        """customer_id -> number of dimension rows (fan-out factor): max(k,1) * max(m,1)
        for k birth-data rows and m location rows of the customer number.

        Computed from per-number counts, so a customer with many ERP rows
        never multiplies into k*m rows here.
        """
        def per_cid(df: DataFrame, alias: str, count: str) -> DataFrame:
            return df.groupBy(F.col("cid").alias(alias)).agg(F.count(F.lit(1)).alias(count))

        one = F.lit(1).cast("long")
        return (self.customers.select("cst_id", "cst_key")
                .join(per_cid(self.demographics, "__d", "__k"), F.col("cst_key") == F.col("__d"), "left")
                .join(per_cid(self.locations, "__l", "__m"), F.col("cst_key") == F.col("__l"), "left")
                .select(F.col("cst_id").alias("__cid"),
                        (F.coalesce(F.col("__k"), one) * F.coalesce(F.col("__m"), one)).alias("__cm")))

    def weighted_lines(self, *extra_keys, product_side: bool = True, customer_side: bool = True,
                       sales: DataFrame | None = None) -> DataFrame:
        """Order lines pre-aggregated per (product number, customer id, extra keys),
        weighted by the fan-out of the sides not joined later.

        Sums over the fact equal sums over these rows times ``__w``, because a
        left join repeats each line once per matching dimension row (at least
        once). Few keys match more than one, so the lines stay where they are:
        only those keys are joined, and the caller groups straight to its own key.
        With no side weighted, lines are summed up per product and customer first.
        """
        if product_side or customer_side:
            return self._weighted_rows(self.sales if sales is None else sales, product_side, customer_side)
        grain = ["sls_prd_key", "sls_cust_id", *extra_keys]
        lines = (self.sales if sales is None else sales).groupBy(*grain).agg(
            F.sum("sls_sales").alias("revenue"),
            F.sum(F.col("sls_quantity").cast("long")).alias("units"),
            F.sum("sls_price").alias("price_sum"),
            F.count("sls_price").alias("price_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
        return lines.withColumn("__w", F.lit(1).cast("long"))

    def with_customer_keys(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the key of each dimension row that their customer has, or NULL."""
        keys = self.dim_customers.select(F.col("customer_id").alias("__cid"), "customer_key")
        return lines.join(keys, F.col("sls_cust_id") == F.col("__cid"), "left").drop("__cid")

    def with_customer_multiplicity(self, ids: DataFrame) -> DataFrame:
        """Rows of ``ids`` whose customer has dimension rows, with their number as ``__cm``."""
        return ids.join(self.customer_multiplicity, F.col("sls_cust_id") == F.col("__cid"))

    def _weighted_rows(self, lines: DataFrame, product_side: bool, customer_side: bool) -> DataFrame:
        one = F.lit(1).cast("long")
        w = one
        if product_side:
            lines = lines.join(self.repeated_products, F.col("sls_prd_key") == F.col("__pn"), "left")
            w = w * F.coalesce(F.col("__pm"), one)
        if customer_side:
            lines = lines.join(self.repeated_customers, F.col("sls_cust_id") == F.col("__cid"), "left")
            w = w * F.coalesce(F.col("__cm"), one)
        return (lines.withColumn("__w", w).drop("__pn", "__pm", "__cid", "__cm")
                .withColumns({"revenue": F.col("sls_sales"), "units": F.col("sls_quantity").cast("long"),
                              "price_sum": F.col("sls_price"), "price_count": F.col("sls_price").isNotNull().cast("long"),
                              "line_count": one}))

    @cached_property
    def repeated_products(self) -> DataFrame:
        """Products with more than one dimension row."""
        return broadcast_if_small(self.product_multiplicity.filter("__pm > 1"))

    @cached_property
    def repeated_customers(self) -> DataFrame:
        """Customers with more than one dimension row."""
        return broadcast_if_small(self.customer_multiplicity.filter("__cm > 1"))

    @property
    def order_lines(self) -> DataFrame:
        """Order numbers and dates of the fact; joins never add or remove any."""
        return self.sales.select("sls_ord_num", "sls_order_dt")


# Reference SQL (DuckDB) for the star, as common table expressions following
# SILVER_CTES_SQL.
GOLD_CTES_SQL = r"""
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY c.cst_id ASC NULLS FIRST, l.cntry ASC NULLS FIRST,
      d.bdate ASC NULLS FIRST,
      coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') ASC NULLS FIRST) AS BIGINT) AS customer_key,
    c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
    c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST,
      p.prd_id ASC NULLS FIRST, g.cat ASC NULLS FIRST, g.subcat ASC NULLS FIRST,
      g.maintenance ASC NULLS FIRST) AS BIGINT) AS product_key,
    p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
    p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
    p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories g ON p.cat_id = g.id
  WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

STAR_CTES_SQL = S.SILVER_CTES_SQL + "," + GOLD_CTES_SQL

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact_sales"
