"""Approximate aggregates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import numpy as np

from tillroll.plans import queries as Q


def test_distinct_customers_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r.store_location: r for r in Q.approx_unique_customers_by_store(spark, base).collect()}
    lines = Q.enriched_sales(spark, base).select("store_location", "customer_id").toPandas()
    for store, sub in lines.groupby("store_location", dropna=False):
        key = None if (isinstance(store, float) and math.isnan(store)) else store
        exact = sub.customer_id.dropna().nunique()
        est = got[key].approx_customers
        assert (est == exact) if exact < 100 else abs(est - exact) <= 0.05 * exact
        assert got[key].lines == len(sub)


def test_line_value_quantile_ranks(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r.store_location: r for r in Q.approx_line_value_quantiles(spark, base).collect()}
    lines = Q.enriched_sales(spark, base).select("store_location", "sales_amount").toPandas()
    for store, sub in lines.groupby("store_location", dropna=False):
        key = None if (isinstance(store, float) and math.isnan(store)) else store
        v = np.sort(sub.sales_amount.to_numpy())
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = np.nonzero(v == getattr(got[key], col))[0] + 1
            assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * n + 1e-9


def test_approx_segments_consistent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = Q.approx_customer_segments(spark, base).toPandas()
    v = np.sort(rows.customer_lifetime_value.to_numpy())
    n = len(v)
    for cut, q in (("p10", 0.1), ("p90", 0.9)):
        value = rows[cut].iloc[0]
        positions = np.nonzero(v == value)[0]
        assert positions.size and np.min(np.abs(positions - q * (n - 1))) <= 0.001 * n + 1
    seg = np.where(rows.customer_lifetime_value > rows.p90, "VIP",
                   np.where(rows.customer_lifetime_value < rows.p10, "At-Risk", "Regular"))
    assert (seg == rows.customer_segment.to_numpy()).all()
