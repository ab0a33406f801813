"""Profiles, validation and distribution queries over four small raw tables made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tillroll.plans import queries as Q
from tillroll.sources.schemas import RAW_SCHEMAS

AT = dt.datetime(2025, 1, 9, 12)
TABLES = {
    "customers": [("C1", "Ann", "a@x.org", "Female", 30.0, "North", "2024-01-01"), ("C1", "Ann", "a@x.org", "Female", 30.0, "South", "2024-01-01"),
                  ("C2", "", "b@x.org", "Male", None, "North", "2024-02-01"), ("C3", None, "c@x.org", None, 40.0, "North", "2024-03-01"),
                  ("C4", None, None, None, None, None, None)],
    "products": [("P1", "One", "A", "4", "10"), ("P1", "One", "A", "4", "10"), ("P2", "Two", "A", "$1", "2"), ("P3", None, "B", "1", None)],
    "inventory": [("P1", 0, 5, 1, 3, 1.0, 4.0), ("P1", 10, 5, 1, 3, 1.0, 4.0), ("P2", 20, 5, 1, 3, 1.0, None), ("P2", 30, None, 1, 3, 1.0, 1.0),
                  ("P3", 100, 5, 1, 3, 5.0, 1.0), ("P9", 7, 5, 1, 3, 1.0, 1.0)],
    # Margins at cost 4: 60, 50, 20 and 0 percent. Each buyer has one receipt.
    "pos_transactions": [(f"T{i}", f"2025-01-0{i} 10:00:00", f"C{i}" if i < 4 else "C3", "P1", 1.0, price, "North", "No", AT)
                         for i, price in enumerate((10.0, 8.0, 5.0, 4.0), 1)],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_margin_histogram(spark, base):
    rows = Q.margin_histogram(spark, base).orderBy("bin").collect()
    assert len(rows) == 30 and {r.bin: r["count"] for r in rows if r["count"]} == {1: 1, 11: 1, 26: 1, 30: 1}
    assert rows[0].lower == pytest.approx(0.0) and rows[-1].upper == pytest.approx(60)
    assert rows[0]["mean"] == pytest.approx(32.5) and rows[0]["median"] == pytest.approx(35)


def test_margin_density(spark, base):
    rows = Q.margin_density(spark, base).collect()
    assert [r.point for r in rows] == list(range(1, 201)) and rows[-1].x == pytest.approx(60)
    width = rows[1].x - rows[0].x
    # Bounds of the data cut off the kernels' outer halves only.
    assert 0.6 < sum(r.density for r in rows) * width < 1
    assert rows[9].scaled_count == pytest.approx(rows[9].density * 4 * 60 / 30)


def test_stock_box_stats(spark, base):
    got = {r.category: tuple(r)[1:] for r in Q.stock_box_stats(spark, base).collect()}
    # Category A: stock rows of P1 and P2 (0, 10, 20, 30), each once.
    assert got == {"A": (7.5, 15.0, 22.5, 0.0, 30.0, 0), "B": (100.0, 100.0, 100.0, 100.0, 100.0, 0)}


def test_stockout_histogram(spark, base):
    rows = Q.stockout_histogram(spark, base).collect()
    # Days of cover: 0, 10, 20, 30, 20 and 7.
    assert len(rows) == 20 and {r.bin: r["count"] for r in rows if r["count"]} == {1: 1, 5: 1, 7: 1, 14: 2, 20: 1}


def test_clv_box_stats(spark, base):
    got = {r.customer_segment: tuple(r)[1:] for r in Q.clv_box_stats(spark, base).collect()}
    # Profits: C1 6 (on both of its rows), C2 4, C3 1 + 0; above the 90th percentile (6) is nobody, below the 10th C3.
    assert got == {"At-Risk": (1.0, 1.0, 1.0, 1.0, 1.0, 0), "Regular": (5.0, 6.0, 6.0, 4.0, 6.0, 0)}
