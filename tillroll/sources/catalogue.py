"""Keeping the catalogue table complete for products that stock counts reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import append_rows


def missing_product_rows(catalogue: DataFrame, inventory: DataFrame) -> DataFrame:
    """One placeholder row per distinct inventory product id that equals no catalogue id
    exactly; only ``product_id`` is filled, the other catalogue columns are null."""
    ids = inventory.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known = catalogue.select("product_id").distinct()
    return append_rows(catalogue, ids.join(known, "product_id", "left_anti"))


def append_missing_products(spark: SparkSession, catalogue_path: str, inventory: DataFrame) -> None:
    """Append placeholder rows to the Parquet catalogue at ``catalogue_path`` in append mode;
    existing rows are untouched. The catalogue's file list is fixed when the plan is analysed,
    so the append never reads its own output."""
    catalogue = spark.read.parquet(catalogue_path)
    missing_product_rows(catalogue, inventory).write.mode("append").parquet(catalogue_path)
