"""Purchasing, pricing and load jobs against plain Python, on rows made up for the test and a small data set."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import planning as PL
from tillroll.operators import pricing as PR
from tillroll.operators import purchasing as PU
from tillroll.plans import history as H
from tillroll.plans import jobs as J
from tillroll.plans.data import RetailData
from tillroll.sources.schemas import RAW_POS


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return RetailData(spark, f"{data_dir}/sf0.001")


STOCK = "product_id string, current_stock long, reorder_level long, lead_time_days long"


def test_orders_and_held_products(spark):
    stock = [("due", 3, 5, 1), ("due", 3, 5, 1), ("enough", 6, 5, 1), ("negative", -2, 5, 1), ("zero", 0, 0, 1), ("free", 1, 1, 1),
             ("missing", None, 5, 1), ("missing", 9, 9, 1), ("conflict", 50, 5, 1), ("conflict", 60, 5, 1), ("unknown", 90, 5, 1)]
    products = [(p, c) for p, c in (("due", 2.5), ("due", 2.5), ("enough", 1.0), ("negative", 1.0), ("zero", 1.0), ("free", None), ("conflict", 1.0))]
    found = PU.purchase_orders(spark.createDataFrame(stock, STOCK), spark.createDataFrame(products, "product_id string, cost_price double"))
    assert {r.product_id: tuple(r)[1:] for r in found.collect()} == {
        "due": ("order", None, 7, 17.5), "negative": ("order", None, 12, 12.0), "free": ("order", None, 1, None),
        "missing": ("held", "missing", None, None), "conflict": ("held", "conflicting", None, None), "unknown": ("held", "unknown", None, None)}


def test_a_rerun_replaces_the_orders(spark, data_dir, scratch):
    for _ in range(2):
        rows = J.place_purchase_orders(spark, os.path.join(data_dir, "sf0.001"), scratch)
    orders, held = (spark.read.parquet(os.path.join(scratch, t)) for t in ("purchase_orders", "held_products"))
    assert orders.count() == rows.where("status = 'order'").count() and held.count() == rows.where("status = 'held'").count() > 0


def replayed(level: int, lead: int, sold: dict[int, int], days: int) -> tuple:
    """One policy, day by day."""
    stock, due, lost, empty, total = 2 * level, {}, 0, 0, 0
    for day in range(days):
        stock += due.pop(day, 0)
        units = sold.get(day, 0)
        lost += max(0, units - stock)
        stock = max(0, stock - units)
        if stock + sum(due.values()) <= level and (order := 2 * level - stock - sum(due.values())):
            due[day + max(1, lead)] = due.get(day + max(1, lead), 0) + order
        empty += stock == 0
        total += stock
    return sum(sold.values()), lost, empty, total / days


def test_replay_of_reorder_levels(spark, data):
    stock = [("SKU0", 7, 10, 3), ("SKU0", 1, 10, 3), ("SKU0", 1, 4, 0), ("never", 1, 6, 2), ("SKU1", 0, 0, 5), ("SKU1", 0, 25, 10_000),
             ("SKU1", 0, None, 1), ("SKU1", 0, 3, -1)]
    first = dt.datetime(2025, 1, 30, 9)
    lines = [(f"SKU{i % 2}", first + dt.timedelta(days=i * 7 % 60, hours=i % 5), 1 + i % 9) for i in range(90)]
    found = PU.reorder_level_backtest(spark.createDataFrame(stock, STOCK),
                                      spark.createDataFrame(lines, "product_id string, transaction_date timestamp_ntz, quantity long"))
    days = (max(t for _, t, _ in lines).date() - min(t for _, t, _ in lines).date()).days + 1
    expected = {}
    for p, _, level, lead in stock[:6]:
        sold: dict[int, int] = {}
        for q, t, n in lines:
            if q == p:
                at = (t.date() - first.date()).days
                sold[at] = sold.get(at, 0) + n
        for change in (-20, 0, 20):
            expected[p, level, lead, change] = replayed(math.ceil(level * (100 + change) / 100), lead, sold, days)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    assert PU.reorder_level_backtest(data.raw("inventory"), data.dated_transactions.where("false")).isEmpty()


def test_store_product_mix(data):
    lines, known = data.transactions.toPandas(), set(data.products.toPandas().product_id)
    lines = lines[lines.store_location.notna() & lines.product_id.isin(known)]
    units = lines.groupby([lines.store_location.str.lower(), "product_id"]).quantity.sum().unstack(fill_value=0)
    found = PL.store_product_mix(data.transactions, data.products).toPandas().set_index(["store", "product_id"])
    assert len(found) == units.size
    expected = pd.DataFrame({p: units.sum(axis=1) * units[p].sum() / units.values.sum() for p in units})
    for (store, product), row in found.iterrows():
        assert row.units == units.loc[store, product] and row.expected_units == pytest.approx(expected.loc[store, product])
        assert math.isnan(row.mix_index) if row.expected_units == 0 else row.mix_index == pytest.approx(row.units / row.expected_units)


def test_discounts_are_judged_by_the_price_sent(spark):
    lines = [("p", 10.0, 2), ("p", 10.0, 4), ("p", 9.0, 10), ("p", 0.0, 1), ("p", 11.0, 1), ("p", None, 1), ("q", 5.0, 1), ("r", 1.0, 1)]
    products = [("p", 10.0, 6.0), ("p", 10.0, 6.0), ("q", None, 1.0), ("s", 1.0, 1.0)]
    found = PR.discount_response(spark.createDataFrame(lines, "product_id string, sent_price double, quantity long"),
                                 spark.createDataFrame(products, "product_id string, retail_price double, cost_price double"))
    assert [tuple(r) for r in found.collect()] == [("p", 2, 1, 3.0, 10.0, 12.0, 30.0)]


def test_sent_prices_belong_to_the_cleaned_lines(data):
    rows = data.transaction_stages.with_sent_price
    assert rows.drop("sent_price").exceptAll(data.transactions).isEmpty() and rows.count() == data.transactions.count()
    assert rows.agg(F.max("sent_price")).first()[0] > rows.agg(F.max("unit_price")).first()[0]


def pos(spark, *rows):
    """Feed lines of (receipt, sale time, product, quantity, price, arrival)."""
    return spark.createDataFrame([(t, at, "C1", p, q, price, "S", "No", arrival) for t, at, p, q, price, arrival in rows], RAW_POS)


def test_misplaced_decimal_points(spark):
    a, b = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 9)
    feed = pos(spark, ("t1", "x", "p", 2.0, 95.0, a), ("t1", "x", "p", 2.0, 95.0, b), ("t2", "x", "p", None, 1000.0, a), ("t3", "x", "p", 1.0, 9.0, a),
               ("t4", "x", "p", 1.0, 0.1, a), ("t5", "x", "q", 1.0, 99.0, a), ("t6", "x", "p", 1.0, math.inf, a), ("t7", "x", "p", -1.0, 100.0, a), ("t8", "x", "p", 1.0, None, a))
    products = spark.createDataFrame([("p", 10.0), ("p", 10.0), ("q", None)], "product_id string, retail_price double")
    found = {r.transaction_id: r for r in PR.misplaced_decimal_prices(feed, products).collect()}
    assert {t: (r.places, r.corrected_price, r.overstated_revenue) for t, r in found.items()} == {
        "t1": (1, 9.5, 171.0), "t2": (2, 10.0, None), "t7": (1, 10.0, -90.0)}


def test_churn_forecast_beats_a_constant_guess(spark, data_dir):
    d = RetailData(spark, f"{data_dir}/sf0.01")
    found = PL.churn_forecast(d.dated_transactions, d.customers).toPandas()
    lines = d.dated_transactions.join(d.customers, "customer_id", "left_semi").toPandas()
    age = (lines.transaction_date.max().normalize() - lines.transaction_date.dt.normalize()).dt.days
    assert set(found.customer_id) == set(lines.customer_id) and not found.customer_id.duplicated().any()
    recent, before, earlier = (set(lines.customer_id[(age >= low) & (age < high)]) for low, high in ((0, 120), (120, 10_000), (240, 10_000)))
    known = found[found.customer_id.isin(before)]
    assert (known.lapsed.astype(bool) == ~known.customer_id.isin(recent)).all() and len(known) >= 1000
    assert found[~found.customer_id.isin(before)][["lapsed", "backtest_risk"]].isna().all().all()
    assert found.next_risk.between(0, 1).all()
    middle = set(lines.customer_id[(age >= 120) & (age < 240)])
    guess = len(earlier - middle) / len(earlier)
    lapsed = known.lapsed.astype(float)
    assert ((known.backtest_risk - lapsed) ** 2).mean() < ((guess - lapsed) ** 2).mean()


def test_history_grows_by_new_lines_only(spark, scratch):
    days = [dt.datetime(2025, 3, d, 8) for d in (1, 2, 3)]
    feed = pos(spark, ("t1", "2025-02-27 10:00:00", "p", 1.0, 1.0, days[0]), ("t2", "2025-03-01 10:00:00", "p", 1.0, 1.0, days[0]),
               ("t2", "2025-03-01 10:00:00", "p", 1.0, 1.0, days[1]), ("t3", "2025-03-02 10:00:00", "p", None, 1.0, days[1]),
               ("t4", "N/A", "p", 1.0, 1.0, days[1]), ("t5", "2025-02-01 10:00:00", "p", 1.0, 1.0, days[2]), ("t5", "2025-02-01 10:00:00", "p", 1.0, 1.0, days[2]))
    want = {(days[0].date(), "2025-02", 1, 1), (days[0].date(), "2025-03", 1, 1), (days[1].date(), "2025-03", 1, 2),
            (days[1].date(), None, 1, 1), (days[2].date(), "2025-02", 1, 2)}
    for nights in 0, 1, 2:
        folder = os.path.join(scratch, str(nights))
        assert {tuple(r) for r in H.load_sales_history(feed, folder, nights).collect()} == want
    files = {d: len(os.listdir(os.path.join(folder, d))) for d in os.listdir(folder) if "=" in d}
    H.add_to_history(feed.where(F.to_date("received_at") == days[1].date()), folder)
    assert {tuple(r) for r in H.arrivals_by_month(H.read_history(spark, folder)).collect()} == want
    assert {d: len(os.listdir(os.path.join(folder, d))) for d in os.listdir(folder) if "=" in d} == files
