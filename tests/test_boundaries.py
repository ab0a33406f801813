"""Hand-worked boundary cases on small rows built here (ids, names and prices are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.operators import analytics as A
from tillroll.operators import cleaning as C
from tillroll.operators import features as FE
from tillroll.operators import insights as N
from tillroll.operators import reports as R
from tillroll.sources.schemas import RAW_CUSTOMERS, RAW_POS

TS = dt.datetime(2025, 1, 1, 10, 0, 0)


def pos_rows(spark, rows):
    """Raw feed rows; missing trailing fields default to a plain valid line."""
    full = []
    for i, r in enumerate(rows):
        base = [f"TX{i:011d}", "2025-01-01 10:00:00", "C0000000001", "SKU0000001", 1.0, 2.0, "Store A", "No", TS]
        base[: len(r)] = r
        full.append(tuple(base))
    return spark.createDataFrame(full, RAW_POS)


def test_sparse_rows_dropped_at_three_nulls(spark):
    df = pos_rows(spark, [
        ["T1", None, "C1", "P1", None, 1.0, "S", "No"],          # two nulls: kept
        ["T2", None, None, "P1", None, 1.0, "S", "No"],          # three nulls: dropped
    ])
    out = C.clean_transactions(df)
    assert [r.transaction_id for r in out.collect()] == ["T1"]


def test_median_fill_then_truncate(spark):
    df = pos_rows(spark, [["T1", None, "C1", "P1", 1.0], ["T2", None, "C1", "P1", 2.0],
                          ["T3", None, "C1", "P1", None]])
    out = {r.transaction_id: r.quantity for r in C.clean_transactions(df).collect()}
    assert out == {"T1": 1, "T2": 2, "T3": 1}


def test_missing_and_bad_dates_take_latest(spark):
    df = pos_rows(spark, [["T1", "2025-01-01 00:00:00"], ["T2", None], ["T3", "2025-03-01 00:00:00"],
                          ["T4", "2025-02-01 00:00:00"], ["T5", "2025-13-01 00:00:00"], ["T6", "01-02-2025"]])
    out = {r.transaction_id: r.transaction_date for r in C.clean_transactions(df).collect()}
    assert out["T2"] == out["T5"] == out["T6"] == dt.datetime(2025, 3, 1)


def test_iqr_capping_uses_p5_and_p95(spark):
    prices = [float(v) for v in range(1, 11)] + [100.0]
    df = pos_rows(spark, [[f"T{i}", "2025-01-01 10:00:00", "C1", "P1", 1.0, p] for i, p in enumerate(prices)])
    capped = sorted(r.unit_price for r in C.clean_transactions(df).collect())
    # Quartiles 3.5 and 8.5, fences -4 and 16; 100 becomes P95 = 55; 1 stays although P5 is 1.5.
    assert capped[0] == 1.0 and capped[-1] == pytest.approx(55.0)


def test_constant_price_normalises_to_zero(spark):
    df = pos_rows(spark, [[f"T{i}", "2025-01-01 10:00:00", "C1", "P1", 1.0, 5.0] for i in range(3)])
    assert {r.normalized_unit_price for r in C.clean_transactions(df).collect()} == {0.0}


def test_holiday_flag_standardised(spark):
    df = pos_rows(spark, [["T1"] + [None] * 6 + ["\tNo"], ["T2", "2025-01-01 10:00:00", "C", "P", 1.0, 1.0, "S", "yES "]])
    out = {r.transaction_id: r.is_holiday for r in C.clean_transactions(df).collect()}
    assert out.get("T2") == "Yes"


def test_forward_fill_in_customer_order(spark):
    rows = [("C1", "A", "a@x", "F", 30.0, "S", None), ("C2", "B", "b@x", "F", 30.0, "S", "2020-01-05"),
            ("C3", "C", "c@x", "F", 30.0, "S", "bad"), ("C4", "D", "d@x", "F", 30.0, "S", "2021-02-03"),
            ("C5", "E", "e@x", "F", 30.0, "S", "2021-02-30")]
    out = {r.customer_id: r.registration_date for r in
           C.clean_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()}
    assert out == {"C1": None, "C2": dt.date(2020, 1, 5), "C3": dt.date(2020, 1, 5),
                   "C4": dt.date(2021, 2, 3), "C5": dt.date(2021, 2, 3)}


def _lines(spark, rows):
    cols = "transaction_id string, transaction_date timestamp_ntz, customer_id string, product_id string, " \
           "quantity bigint, unit_price double, store_location string, is_holiday string, normalized_unit_price double"
    return spark.createDataFrame(rows, cols)


def _catalogue(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_name string, category string, "
                                       "cost_price double, retail_price double")


def test_line_financials_and_calendar(spark):
    tx = _lines(spark, [("T1", dt.datetime(2025, 1, 20), "C1", "P1", 2, 2.5, "S", None, 0.0),
                        ("T2", dt.datetime(2025, 12, 29), "C1", "P9", 5, 3.2, "S", "No", 0.0),
                        ("T3", dt.datetime(2025, 4, 25), "C1", "P1", 0, 2.5, "S", "No", 0.0)])
    cat = _catalogue(spark, [("P1", "Thing", "Cat", 1.5, 3.0)])
    out = {r.transaction_id: r for r in FE.sales_lines(tx, cat).collect()}
    t1 = out["T1"]
    assert (t1.sales_amount, t1.cogs, t1.profit, t1.profit_margin) == (5.0, 3.0, 2.0, 40.0)
    assert (t1.day_of_week, t1.month, t1.quarter, t1.week_number, t1.is_holiday) == ("Monday", "January", "Q1", 4, "No")
    t2 = out["T2"]
    assert t2.cogs is None and t2.profit is None and t2.profit_margin is None
    assert (t2.day_of_week, t2.month, t2.quarter, t2.week_number) == ("Monday", "December", "Q4", 1)
    assert out["T3"].profit_margin == 0.0


def test_abc_classes_by_position(spark):
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), "C1", f"P{i:02d}", 1, float(100 - i), "S", "No", 0.0) for i in range(10)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    classes = [r.abc_classification for r in FE.product_scores(lines).orderBy("product_id").collect()]
    assert "".join(classes) == "AABBBCCCCC"
    four = FE.sales_lines(_lines(spark, rows[:4]), _catalogue(spark, []))
    assert "".join(r.abc_classification for r in FE.product_scores(four).orderBy("product_id").collect()) == "BBCC"


def test_demand_score_period_in_whole_days(spark):
    rows = [("T1", dt.datetime(2025, 1, 1, 23), "C1", "P1", 1, 1.0, "S", "No", 0.0),
            ("T2", dt.datetime(2025, 1, 3, 1), "C1", "P1", 1, 1.0, "S", "No", 0.0)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    assert FE.product_scores(lines).collect()[0].product_demand_score == 200.0


def test_segments_from_percentiles(spark):
    cust = spark.createDataFrame([(f"C{i}", "n", "e", "F", 30, "S", None) for i in range(11)],
                                 "customer_id string, customer_name string, email string, gender string, age bigint, "
                                 "store_location string, registration_date date")
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), f"C{i}", "P1", 1, float(10 * i), "S", "No", 0.0) for i in range(11)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, [("P1", "n", "c", 0.0, 1.0)]))
    seg = {r.customer_id: r.customer_segment for r in FE.customer_features(cust, lines).collect()}
    assert seg["C0"] == "At-Risk" and seg["C10"] == "VIP"
    assert all(seg[f"C{i}"] == "Regular" for i in range(1, 10))


def test_stock_bands_and_days(spark):
    inv = spark.createDataFrame([("P1", s, 20, 1, 1, d, 1.0) for s, d in [(9, 1.0), (10, 1.0), (50, 0.0), (51, 2.0)]],
                                "product_id string, current_stock bigint, reorder_level bigint, safety_stock bigint, "
                                "lead_time_days bigint, avg_daily_sales double, cost_price double")
    out = FE.inventory_features(inv).orderBy("current_stock").collect()
    assert [r.stock_status for r in out] == ["Critical", "Low", "Low", "Optimal"]
    assert out[2].days_to_stockout == 999.0


def test_low_stock_labels(spark):
    inv = spark.createDataFrame([("P1", s, 20, 1, 1, 0.0, 1.0) for s in (19, 20, 30, 40, 41)],
                                "product_id string, current_stock bigint, reorder_level bigint, safety_stock bigint, "
                                "lead_time_days bigint, avg_daily_sales double, cost_price double")
    out = A.low_stock_alerts(inv, _catalogue(spark, [("P1", "n", "c", 1.0, 2.0)])).orderBy("current_stock").collect()
    assert [r.stock_status for r in out] == ["URGENT", "WARNING", "OK", "OK"]
    assert all(r.days_to_stockout is None for r in out)


def test_store_rank_ties_leave_gaps(spark):
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), "C1", "P1", 1, p, s, "No", 0.0)
            for i, (p, s) in enumerate([(9.0, "A"), (9.0, "B"), (5.0, "C")])]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    ranks = {r.store_location: r.revenue_rank for r in A.store_ranking(lines).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_quartile_tiles(spark):
    cust = spark.createDataFrame([(f"C{i}", f"N{i}") for i in range(6)], "customer_id string, customer_name string")
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), f"C{i}", "P1", 1, float(i + 1), "S", "No", 0.0) for i in range(6)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    seg = [r.customer_segment for r in A.customer_rfm(lines, cust).orderBy("customer_lifetime_value").collect()]
    assert seg == ["At-Risk", "At-Risk", "Regular", "Regular", "Regular", "VIP"]


def test_stock_value_repeats_per_sale_only_in_sales_turnover(spark):
    inv = spark.createDataFrame([("P1", 10, 5, 1, 1, 1.0, 2.0)], "product_id string, current_stock bigint, "
                                "reorder_level bigint, safety_stock bigint, lead_time_days bigint, "
                                "avg_daily_sales double, cost_price double")
    cat = _catalogue(spark, [("P1", "n", "Cat", 2.0, 6.0)])
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), "C1", "P1", 1, 5.0, "S", "No", 0.0) for i in range(3)]
    lines = FE.sales_lines(_lines(spark, rows), cat)
    q12 = A.category_turnover_sales(lines, inv, cat).collect()[0]
    assert (q12.avg_inventory_value, q12.inventory_turnover_ratio) == (60.0, 0.25)
    r18 = R.category_turnover_cogs(lines, inv, cat).collect()[0]
    assert (r18.stock_value, r18.turnover_ratio) == (20.0, 0.3)


def test_year_over_year_skips_missing_years(spark):
    rows = [("T1", dt.datetime(2023, 1, 5), "C1", "P1", 1, 100.0, "S", "No", 0.0),
            ("T2", dt.datetime(2025, 1, 5), "C1", "P1", 1, 150.0, "S", "No", 0.0)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    out = {r.year: r.yoy_growth_percentage for r in A.year_over_year(lines).collect()}
    assert out == {"2023": None, "2025": 50.0}


def test_moving_average_needs_full_frame(spark):
    rows = [(f"T{i}", dt.datetime(2025, 1, 1 + 2 * i), "C1", "P1", 1, float(i + 1), "S", "No", 0.0) for i in range(8)]
    lines = FE.sales_lines(_lines(spark, rows), _catalogue(spark, []))
    ma = [r.ma_7 for r in R.daily_moving_averages(lines).collect()]
    assert ma[:6] == [None] * 6 and ma[6:] == [4.0, 5.0]


def test_other_row_always_present(spark):
    rows = [(f"T{i}", dt.datetime(2025, 1, 1), "C1", f"P{i}", 1, 1.0, "S", "No", 0.0) for i in range(3)]
    cat = _catalogue(spark, [(f"P{i}", "n", f"K{i}", 0.5, 1.0) for i in range(3)])
    out = R.top_categories_with_other(FE.sales_lines(_lines(spark, rows), cat)).collect()
    assert len(out) == 4 and out[-1].category == "Other" and out[-1].revenue == 0.0
    assert sum(r.pct for r in out) == pytest.approx(100.0)


def test_histogram_closes_last_bin(spark):
    vals = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    from tillroll.functions.stats import equal_width_histogram
    assert [r["count"] for r in equal_width_histogram(vals, "v", 2).orderBy("bin").collect()] == [1, 2]


def test_population_moments(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 9, 30, 31)], "sales_amount double")
    r = N.sales_moments(df).collect()[0]
    assert r.skewness == pytest.approx(0.593967, abs=1e-6) and r.kurtosis == pytest.approx(-1.513424, abs=1e-6)


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    out = {(r.col_a, r.col_b): r.corr for r in N.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("b", "b")] == 1.0 and out[("a", "a")] is None


def test_pareto_excludes_crossing_row(spark):
    pf = spark.createDataFrame([(f"P{i}", c) for i, c in enumerate([50.0, 30.0, 15.0, 5.0])],
                               "product_id string, revenue_contribution double")
    r = N.pareto_concentration(pf).collect()[0]
    assert (r.total_skus, r.pareto_skus, r.pareto_pct) == (4, 2, 50.0)


def test_repeat_rates(spark):
    cf = spark.createDataFrame([(f"C{i}", n) for i, n in enumerate([0, 1, 2, 3])], "customer_id string, total_orders bigint")
    r = FE.repeat_purchase_rate(cf).collect()[0]
    assert r.repeat_purchase_rate == pytest.approx(66.6666667)


def test_backward_fill(spark):
    from tillroll.functions.ordering import backward_fill
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, "a", None, "b", None])], "k bigint, v string")
    got = [r.f for r in backward_fill(df, [F.col("k")], "v", "f").orderBy("k").collect()]
    assert got == ["a", "a", "b", "b", None]


def test_cleaner_removes_planted_defects(spark, data_dir):
    import os
    from .defects import inject_defects
    from tillroll.plans.data import RetailData
    clean = RetailData(spark, os.path.join(data_dir, "sf0.001")).transactions
    dirty = inject_defects(clean)
    assert dirty.count() > clean.count()
    again = C.clean_transactions(dirty.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    stats = again.agg(F.min("quantity"), F.max("quantity"), F.count_if(F.col("transaction_date").isNull()),
                      F.count_if(F.col("store_location").rlike(r"^\s|\s$"))).collect()[0]
    assert stats[0] >= 0 and stats[1] < 150 and stats[2] == 0 and stats[3] == 0
    assert again.count() <= clean.count()


def test_cleaning_building_blocks(spark):
    df = spark.createDataFrame([(1.0, "2025-01-02 00:00:00", " a\t"), (2.0, None, "B "), (None, "2025-03-01 00:00:00", None)],
                               "q double, d string, s string")
    filled = C.impute_median(df, "q").collect()
    assert sorted(r.q for r in filled) == [1.0, 1.5, 2.0]
    dates = C.fill_missing_dates(C.parse_timestamps(df, "d"), "d").collect()
    assert {r.d for r in dates} == {dt.datetime(2025, 1, 2), dt.datetime(2025, 3, 1)}
    text = C.standardize_text(df, strip_capitalize=("s",)).collect()
    assert [r.s for r in text] == ["A", "B", None]
    norm = C.minmax_normalize(spark.createDataFrame([(5.0,), (5.0,)], "p double"), "p", "n").collect()
    assert [r.n for r in norm] == [0.0, 0.0]
    capped = sorted(r.v for r in C.cap_outliers_iqr(
        spark.createDataFrame([(float(v),) for v in list(range(1, 11)) + [100]], "v double"), "v").collect())
    assert capped[0] == 1.0 and capped[-1] == pytest.approx(55.0)
    assert C.impute_constant(spark.createDataFrame([(None,)], "g string"), {"g": "Unknown"}).collect()[0].g == "Unknown"
