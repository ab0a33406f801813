"""Planting known defects in clean sale lines, to test a cleaner against them.

The defects mirror what the point-of-sale feed sends: repeated rows, missing fields, rows missing
several fields at once, quantities far too large, prices ten times too high, unparsable dates,
negative quantities, padded text and odd holiday flags. Which rows get which defect follows from a
hash of the line's own fields, so the result is deterministic and the same on any cluster layout;
no random numbers are drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import POS_LINE_COLUMNS

# Buckets out of 1000 (by hash of the line) and the defect each one receives.
DEFECT_BUCKETS = {
    "repeat": (0, 4),
    "null_quantity": (10, 20),
    "null_price": (20, 30),
    "null_date": (30, 35),
    "sparse": (40, 42),
    "huge_quantity": (50, 53),
    "price_x10": (60, 62),
    "bad_date": (70, 71),
    "negative_quantity": (71, 72),
    "padded_store": (80, 85),
    "null_holiday": (85, 86),
}


def inject_defects(lines: DataFrame) -> DataFrame:
    """Raw-schema lines (eight columns) with the defects above planted by bucket."""
    raw = lines.select(
        "transaction_id", F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
        "customer_id", "product_id", F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"), "store_location", "is_holiday")
    h = F.pmod(F.xxhash64(*POS_LINE_COLUMNS), F.lit(1000))
    raw = raw.withColumn("_h", h)

    def hit(name):
        lo, hi = DEFECT_BUCKETS[name]
        return (F.col("_h") >= lo) & (F.col("_h") < hi)

    out = raw.select(
        "transaction_id",
        F.when(hit("null_date"), None).when(hit("bad_date"), F.lit("13/45/2025"))
         .otherwise(F.col("transaction_date")).alias("transaction_date"),
        F.when(hit("sparse"), None).otherwise(F.col("customer_id")).alias("customer_id"),
        "product_id",
        F.when(hit("null_quantity") | hit("sparse"), None)
         .when(hit("huge_quantity"), 150 + F.col("_h") % 251)
         .when(hit("negative_quantity"), -F.col("quantity"))
         .otherwise(F.col("quantity")).cast("double").alias("quantity"),
        F.when(hit("null_price") | hit("sparse"), None).when(hit("price_x10"), F.col("unit_price") * 10)
         .otherwise(F.col("unit_price")).alias("unit_price"),
        F.when(hit("padded_store"), F.concat(F.lit("  "), F.upper("store_location"), F.lit(" ")))
         .otherwise(F.col("store_location")).alias("store_location"),
        F.when(hit("null_holiday"), None).when(hit("padded_store"), F.upper("is_holiday"))
         .otherwise(F.col("is_holiday")).alias("is_holiday"),
        "_h",
    )
    repeats = out.where(hit("repeat"))
    return out.unionByName(repeats).drop("_h")
