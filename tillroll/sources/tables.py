"""Reading the raw tables of one data set folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS

RAW_TABLES = ("customers", "products", "inventory", "pos_transactions")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema (column pruning and
    filter pushdown reach the scan)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with the types stored in the file, for validation and profiling."""
    return spark.read.parquet(table_path(base_dir, name))
