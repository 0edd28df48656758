"""Structured Streaming jobs for order lines arriving as files.

Both jobs read new files with the declared source schema, clean each line
with the silver rules (which need no other row), and keep their progress in
a checkpoint, so a stopped job resumes where it left off and counts every
line exactly once. ``available_now`` runs process what has arrived and stop,
which suits scheduled runs; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.plans.deliveries import accept_deliveries, add_delivery
from strata.plans.gold import StarSchema
from strata.plans.silver import clean_sales
from strata.sources.delimited import SOURCE_READ_OPTIONS
from strata.sources.schemas import source_schema
from strata.sources.warehouse import Warehouse

SALES = "crm_sales_details"


def read_sales_stream(spark: SparkSession, source_path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New order-line files under ``source_path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(source_schema(SALES)).format(fmt)
    if fmt == "csv":
        for k, v in SOURCE_READ_OPTIONS.items():
            if k != "enforceSchema":
                reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_path)


def start(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that stops once it has read what has arrived, or one that keeps running."""
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of a started stream, which stays the same over restarts."""
    return spark.read.json(f"{checkpoint}/metadata").first().id


def stream_sales_to_silver(spark: SparkSession, source_path: str, warehouse: Warehouse, checkpoint: str,
                           fmt: str = "parquet", available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean arriving order lines and append them to the warehouse's silver sales table.

    Each micro-batch is a delivery named after the stream and the batch, which appears in one step. A
    batch that is replayed after a failure is recognised, so lines are neither lost nor repeated.
    ``dwh_create_date`` is the time the micro-batch was written.
    """
    cleaned = clean_sales(read_sales_stream(spark, source_path, fmt, max_files_per_trigger))
    if not warehouse.exists("silver", SALES):
        warehouse.create_empty("silver", SALES, cleaned.schema)
    accept_deliveries(warehouse, "silver", SALES)

    def append(batch: DataFrame, batch_id: int) -> None:
        add_delivery(warehouse, "silver", SALES, f"stream-{stream_id(spark, checkpoint)}-{batch_id}", batch)

    writer = cleaned.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append)
    return start(writer, available_now)


LIVE = "live"


def stream_revenue_by_category(spark: SparkSession, source_path: str, star: StarSchema,
                               warehouse: Warehouse, checkpoint: str, table: str = "revenue_by_category",
                               fmt: str = "parquet", available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep revenue per product category current as order lines arrive.

    Each line is cleaned, then joined to the static product dimension rows of
    ``star`` (for its category; fan-out included) and weighted by the number
    of customer dimension rows of its customer id, exactly as the sales fact
    repeats it. Running sums live in the checkpointed state store; after each
    micro-batch the full table of totals is published as a new version of
    ``live.<table>`` in ``warehouse`` (a location swap, so readers never see
    a partial result, and a replayed batch publishes the same totals again).

    The static sides are checkpointed once (in the session's checkpoint
    folder) so micro-batches do not recompute them: one row per current
    product row and one per customer id.
    """
    categories = (star.product_rows.select(F.col("product_number").alias("__pn"), "category")
                  .checkpoint(eager=True))
    multiplicity = star.customer_multiplicity.checkpoint(eager=True)
    lines = clean_sales(read_sales_stream(spark, source_path, fmt, max_files_per_trigger))
    weighted = (lines.join(multiplicity, F.col("sls_cust_id") == F.col("__cid"), "left")
                .join(categories, F.col("sls_prd_key") == F.col("__pn"), "left")
                .select("category", (F.col("sls_sales") * F.coalesce(F.col("__cm"), F.lit(1))).alias("revenue")))
    totals = weighted.groupBy("category").agg(F.sum("revenue").cast("long").alias("total_revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(LIVE, table, batch)

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return start(writer, available_now)


def read_revenue_by_category(warehouse: Warehouse, table: str = "revenue_by_category") -> DataFrame:
    """The latest published totals of :func:`stream_revenue_by_category`."""
    return warehouse.table(LIVE, table)
