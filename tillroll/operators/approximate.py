"""Approximate aggregates for dashboards over very large feeds.

Each trades a bounded, stated error for a fixed-size sketch per group, so the
final aggregation never holds all distinct values of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import with_scalars

# HyperLogLog++ relative standard deviation: about 1%, far inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Stores estimated below this many customers are recounted exactly (cheap: few pairs per store).
EXACT_BELOW = 200
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_store(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per store (HyperLogLog++), recounted exactly for small
    stores so that small counts are exact; exact line counts."""
    est = sales.groupBy("store_location").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_est"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(F.col("store_location").alias("_s"))
    lines = sales.select("store_location", "customer_id")
    small_lines = lines.join(small, lines["store_location"].eqNullSafe(small["_s"]), "left_semi")
    exact = small_lines.groupBy(F.col("store_location").alias("_xs")).agg(
        F.countDistinct("customer_id").alias("_exact"))
    out = est.join(exact, est["store_location"].eqNullSafe(exact["_xs"]), "left").drop("_xs")
    return out.select("store_location",
                      F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_customers"), "lines")


def approx_line_value_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per store, with exact line counts."""
    g = sales.groupBy("store_location").agg(
        F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    return g.select("store_location", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "lines")


def approx_customer_segments(customer_features: DataFrame) -> DataFrame:
    """Customer value segments with approximate 10th and 90th percentile cut-offs."""
    cuts = customer_features.agg(
        F.percentile_approx("customer_lifetime_value", [0.1, 0.9], QUANTILE_ACCURACY).alias("_q")).select(
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p90"))
    cf = with_scalars(customer_features.select("customer_id", "customer_lifetime_value"), cuts)
    v = F.col("customer_lifetime_value")
    seg = F.when(v > F.col("p90"), "VIP").when(v < F.col("p10"), "At-Risk").otherwise("Regular")
    return cf.select("customer_id", "customer_lifetime_value", "p10", "p90", seg.alias("customer_segment"))
