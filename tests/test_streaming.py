"""Streaming jobs on made-up order-line files that arrive in two waves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from strata.plans import silver as S
from strata.plans.gold import StarSchema
from strata.sources.schemas import source_schema
from strata.sources.warehouse import Warehouse
from strata.streaming import sales as streams
from tests.conftest import sf_dir
from tests.test_oracle_queries import LOAD_TIME

# Made-up order lines for the test, with a repeated line, bad dates and bad measures.
WAVE_ONE = [
    ("SO1", "P-1", 1, 20200101, 20200105, 20200110, 20, 2, 10),
    ("SO1", "P-1", 1, 20200101, 20200105, 20200110, 20, 2, 10),
    ("SO2", "P-2", None, 0, 20110230, None, None, 3, -4),
]
WAVE_TWO = [
    ("SO3", "P-1", 2, 20210303, 20210301, 20210310, 25, 2, None),
    ("SO4", "P-9", 3, 5489, 20210401, 20210402, -6, 0, 0),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, source_schema("crm_sales_details")).repartition(2).write.parquet(
        os.path.join(folder, name))


def test_sales_stream_restarts_without_loss_or_duplicates(spark):
    run = tempfile.mkdtemp(prefix="strata-stream-")
    incoming, checkpoint = (os.path.join(run, p) for p in ("in", "cp"))
    warehouse = Warehouse(spark, os.path.join(run, "wh"), prefix="lines_")
    for name, rows in (("wave1", WAVE_ONE), ("wave2", WAVE_TWO)):
        _land(spark, incoming, name, rows)
        query = streams.stream_sales_to_silver(spark, os.path.join(incoming, "*"), warehouse, checkpoint,
                                               max_files_per_trigger=1)
        query.awaitTermination()
    # A third start with nothing new must not add rows.
    streams.stream_sales_to_silver(spark, os.path.join(incoming, "*"), warehouse, checkpoint).awaitTermination()
    got = warehouse.table("silver", "crm_sales_details").drop(LOAD_TIME)
    expected = S.clean_sales(spark.createDataFrame(WAVE_ONE + WAVE_TWO, source_schema("crm_sales_details")))
    assert _multiset(got) == _multiset(expected.drop(LOAD_TIME))


def test_revenue_stream_matches_batch_report(spark):
    from strata.plans import reports as R
    folder = sf_dir("sf0.001")
    star = StarSchema.from_extracts(spark, folder, dt.date(2025, 1, 1))
    run = tempfile.mkdtemp(prefix="strata-stream-")
    incoming, checkpoint = (os.path.join(run, p) for p in ("in", "cp"))
    warehouse = Warehouse(spark, os.path.join(run, "wh"))
    sales = spark.read.parquet(os.path.join(folder, "crm_sales_details.parquet"))
    left, right = sales.randomSplit([0.5, 0.5], seed=7)
    for name, part in (("wave1", left), ("wave2", right)):
        part.write.parquet(os.path.join(incoming, name))
        streams.stream_revenue_by_category(spark, os.path.join(incoming, "*"), star, warehouse,
                                           checkpoint).awaitTermination()
    got = streams.read_revenue_by_category(warehouse)
    assert _multiset(got) == _multiset(R.revenue_by_category(star))
