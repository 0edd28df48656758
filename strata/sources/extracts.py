"""Readers for the raw extracts.

Each extract is read with its declared schema, never inferred, so that a
reader's columns and types are fixed by contract. Parquet extracts keep
predicate pushdown and column pruning; CSV extracts are read by position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import SOURCE_TABLES, source_schema


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract stored as Parquet, with its declared schema."""
    return spark.read.schema(source_schema(name)).parquet(extract_path(source_dir, name))


class Extracts:
    """Lazy access to the six raw extracts of one delivery folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_extract(self.spark, self.source_dir, name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self["erp_px_cat_giv2"]
