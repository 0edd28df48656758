"""Revenue per order day from a stream of order lines, with very late lines booked as corrections.

The newest order day processed so far is the stream's high-water mark. Days further behind it than the
limit are closed: their totals never change again, and lines that still arrive for them go to a table of
corrections, as do lines without a possible date. Totals and corrections together hold every line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.customer_versions import LAST_ORDER_DATE
from strata.plans.deliveries import accept_deliveries, add_delivery, other_deliveries
from strata.plans.silver import clean_sales
from strata.sources.warehouse import Warehouse
from strata.streaming.sales import LIVE, read_sales_stream, start, stream_id

TOTALS, CORRECTIONS = "daily_revenue", "daily_revenue_corrections"
#: Days that a line may lie behind the newest order day.
LATENESS_DAYS = 30


def stream_daily_revenue(spark: SparkSession, source_path: str, warehouse: Warehouse, checkpoint: str,
                         lateness_days: int = LATENESS_DAYS, fmt: str = "parquet", available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add arriving order lines to the totals of their days, or to the corrections.

    A micro-batch adds its sums per open day to ``live.daily_revenue`` and its late lines, cleaned and
    whole, to ``live.daily_revenue_corrections``. Both carry the batch's name, and the high-water mark
    comes from the other batches alone: a batch that is replayed after a stop divides its lines as
    before and adds only what is missing.
    """
    lines = clean_sales(read_sales_stream(spark, source_path, fmt, max_files_per_trigger))
    totals_schema = spark.createDataFrame([], "order_date date, revenue long").schema
    for table, schema in ((TOTALS, totals_schema), (CORRECTIONS, lines.schema)):
        if not warehouse.exists(LIVE, table):
            warehouse.create_empty(LIVE, table, schema)
        accept_deliveries(warehouse, LIVE, table)

    def book(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{stream_id(spark, checkpoint)}-{batch_id}"
        newest = other_deliveries(warehouse, LIVE, TOTALS, name).agg(F.max("order_date")).first()[0]
        day = F.col("sls_order_dt")
        late = (day > F.lit(LAST_ORDER_DATE)) | (F.date_add(day, lateness_days) < F.lit(newest).cast("date"))
        late = day.isNull() | F.coalesce(late, F.lit(False))
        sums = batch.where(~late).groupBy(day.alias("order_date")).agg(F.sum("sls_sales").alias("revenue"))
        add_delivery(warehouse, LIVE, CORRECTIONS, name, batch.where(late))
        add_delivery(warehouse, LIVE, TOTALS, name, sums)

    return start(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(book), available_now)


def read_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """One row for each order day, NULL included: its revenue, and the part of it that came as corrections."""
    totals = warehouse.table(LIVE, TOTALS).select("order_date", "revenue", F.lit(0).cast("long").alias("corrected"))
    corrections = warehouse.table(LIVE, CORRECTIONS).select(F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("revenue"),
                                                            F.col("sls_sales").alias("corrected"))
    return totals.unionByName(corrections).groupBy("order_date").agg(
        F.sum("revenue").cast("long").alias("total_revenue"), F.coalesce(F.sum("corrected"), F.lit(0)).cast("long").alias("corrected_revenue"))
