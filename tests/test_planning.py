"""Planning queries against plain pandas on a small data set, and hand-worked rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pandas as pd
import pytest
from tillroll.operators import insights as N
from tillroll.operators import planning as PL
from tillroll.plans.data import RetailData


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return RetailData(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def dated(data) -> pd.DataFrame:
    rows = data.dated_transactions.toPandas()
    return rows.assign(day=rows["transaction_date"].dt.normalize())


def close(found: pd.DataFrame, expected: pd.DataFrame, keys: list[str]) -> None:
    found, expected = (x.sort_values(keys).reset_index(drop=True)[list(expected)] for x in (found, expected))
    assert len(expected) and not expected[keys].duplicated().any()
    pd.testing.assert_frame_equal(found, expected, check_dtype=False)


def lines(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, transaction_date timestamp_ntz, customer_id string, "
                                       "product_id string, quantity bigint")


def test_filled_sale_times_are_not_dated(data, dated):
    readable = data.transaction_stages.parsed.where("transaction_date is not null").count()
    assert len(dated) == readable < data.transactions.count()


def test_products_bought_together(data):
    rows = data.transactions.select("transaction_id", "product_id").toPandas()
    baskets = rows.groupby("transaction_id")["product_id"].agg(lambda p: sorted(set(p)))
    alone = baskets.explode().value_counts()
    pairs = pd.Series([p for b in baskets for p in combinations(b, 2)]).value_counts()
    expected = pd.DataFrame([(a, b, n, alone[a], alone[b], n * len(baskets) / (alone[a] * alone[b]))
                             for (a, b), n in pairs.items()],
                            columns=["product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", "lift"])
    close(PL.products_bought_together(data.transactions).toPandas(), expected, ["product_a", "product_b"])


def test_cohort_retention(data, dated):
    known = set(data.customers.toPandas()["customer_id"])
    rows = dated[dated["customer_id"].isin(known)]
    month = rows["day"].dt.year * 12 + rows["day"].dt.month - 1
    rows = rows.assign(month=month, first=month.groupby(rows["customer_id"]).transform("min"))
    g = rows.groupby(["first", "month"])["customer_id"].nunique().reset_index(name="active_customers")
    g["cohort_size"] = g["first"].map(rows.groupby("first")["customer_id"].nunique())
    g["cohort_month"] = [f"{m // 12}-{m % 12 + 1:02d}" for m in g["first"]]
    g["months_since"] = g["month"] - g["first"]
    g["retention_pct"] = g["active_customers"] / g["cohort_size"] * 100
    close(PL.cohort_retention(data.dated_transactions, data.customers).toPandas(), g.drop(columns=["first", "month"]),
          ["cohort_month", "months_since"])


def test_missed_refills(spark):
    def day(n):
        return dt.datetime(2025, 3, 1, 9) + dt.timedelta(days=n)

    bought = {("C1", "P1"): [0, 0, 10, 20], ("C1", "P2"): [0, 15, 30], ("C2", "P1"): [0, 10], ("C9", "P1"): [0, 1, 2]}
    rows = [(f"T{i}", day(n), c, p, 1) for i, ((c, p), days) in enumerate(bought.items()) for n in days]
    rows += [("T9", day(45), "C2", "P3", 1)]
    customers = spark.createDataFrame([("C1",), ("C1",), ("C2",)], "customer_id string")
    found = [tuple(r) for r in PL.missed_refills(lines(spark, rows), customers).collect()]
    # P2 is due on the last day itself; C2 bought P1 twice only; C9 is not registered.
    assert found == [("C1", "P1", 3, day(20).date(), 10.0, 15.0)]


def test_stock_cover(data, dated):
    recent = dated[dated["day"] > dated["day"].max() - pd.Timedelta(days=30)].groupby("product_id")["quantity"].sum()
    found = PL.stock_cover_forecast(data.dated_transactions, data.inventory).toPandas()
    assert len(found) == data.inventory.count()
    units = found["product_id"].map(recent).fillna(0)
    assert (found["recent_units"] == units).all() and (units > 0).any()
    cover = (found["current_stock"] / (units.where(units > 0) / 30)).fillna(999.0)
    assert (found["days_of_cover"] - cover).abs().max() < 1e-6


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_month(spark, data_dir, size):
    sold = RetailData(spark, f"{data_dir}/{size}").dated_transactions
    rows = sold.select("product_id", "transaction_date", "quantity").toPandas()
    age = (rows["transaction_date"].dt.normalize().max() - rows["transaction_date"].dt.normalize()).dt.days
    f = PL.demand_forecast(sold).toPandas().set_index("product_id")
    assert set(f.index) == set(rows["product_id"]) and f.index.is_unique
    held_out, before = (rows[age // 30 == m].groupby("product_id")["quantity"].sum().reindex(f.index).fillna(0)
                        for m in (0, 1))
    assert (f["actual_units"] == held_out).all()
    assert (f[["backtest_units", "next_units"]] >= 0).all(axis=None)
    assert (f["backtest_units"] - held_out).abs().sum() < (before - held_out).abs().sum()


def test_forecast_of_one_day_of_sales(spark):
    rows = [("T1", dt.datetime(2025, 3, 1), "C1", "P1", 4)]
    assert [tuple(r) for r in PL.demand_forecast(lines(spark, rows)).collect()] == [("P1", 4, 0.0, 4.0)]
    assert PL.demand_forecast(lines(spark, [])).count() == 0


def test_category_margin_trend(spark):
    sales = spark.createDataFrame(
        [("P1", dt.datetime(2025, 1, 5), 2, 18.0, 10.0), ("P1", dt.datetime(2025, 1, 31), 1, 7.0, 5.0),
         ("P1", dt.datetime(2025, 2, 1), 1, 0.0, 5.0), ("P2", dt.datetime(2025, 1, 5), 1, 3.0, None)],
        "product_id string, transaction_date timestamp_ntz, quantity bigint, sales_amount double, cogs double")
    products = spark.createDataFrame([("P1", "n", "Eye Care", 5.0, 10.0), ("P2", "n", "Eye Care", None, 4.0)],
                                     "product_id string, product_name string, category string, cost_price double, retail_price double")
    found = sorted(tuple(r) for r in N.category_margin_trend(sales, products).collect())
    assert found == [("Eye Care", "2025-01", 25.0, 50.0, 40.0, 10.0), ("Eye Care", "2025-02", 0.0, 50.0, None, None)]
