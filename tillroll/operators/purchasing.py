"""Purchasing: what to order now, and how well reorder levels would have served past sales."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An order lifts stock to so many times the reorder level.
ORDER_UP_TO = 2
#: Changes of the reorder level that a back-test compares, in percent.
CHANGES = (-20, 0, 20)
#: Policies that are replayed at a time.
REPLAYED = 1000


def purchase_orders(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product that is due for an order, or held back because its stock figures can't be trusted.

    A product is held if one of its stock rows lacks a figure ('missing'), if its rows differ ('conflicting') or if
    the catalogue doesn't list it ('unknown'); the first that applies is the reason. Others are ordered once their
    stock has fallen to the reorder level, up to twice that level."""
    differ = (F.min("current_stock") != F.max("current_stock")) | (F.min("reorder_level") != F.max("reorder_level"))
    stock = inventory.groupBy("product_id").agg(
        F.max("current_stock").alias("_stock"), F.max("reorder_level").alias("_level"), differ.alias("_differ"),
        F.bool_or(F.col("current_stock").isNull() | F.col("reorder_level").isNull()).alias("_missing"))
    prices = products.groupBy("product_id").agg(F.max("cost_price").alias("_cost"), F.lit(True).alias("_known"))
    reason = (F.when(F.col("_missing"), "missing").when(F.col("_differ"), "conflicting")
              .when(F.col("_known").isNull(), "unknown"))
    rows = stock.join(prices, "product_id", "left").withColumn("reason", reason).withColumn(
        "order_units", F.when(F.col("reason").isNull(), ORDER_UP_TO * F.col("_level") - F.col("_stock")))
    due = (F.col("_stock") <= F.col("_level")) & (F.col("order_units") > 0)
    return rows.where(F.col("reason").isNotNull() | due).select(
        "product_id", F.when(F.col("reason").isNull(), "order").otherwise("held").alias("status"), "reason",
        F.col("order_units").cast("bigint"), (F.col("order_units") * F.col("_cost")).cast("double").alias("order_value"))


def replay(demand: np.ndarray, trigger: np.ndarray, lead_days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lost units, days without stock and summed end-of-day stock of each row's policy over its days of ``demand``."""
    n, days = demand.shape
    stock, ordered = ORDER_UP_TO * trigger, np.zeros(n, np.int64)
    due = np.zeros((n, days + 1), np.int64)  # the last column takes what is due after the end
    lost, empty, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for day in range(days):
        stock, ordered = stock + due[:, day], ordered - due[:, day]
        sold = np.minimum(stock, demand[:, day])
        stock, lost = stock - sold, lost + demand[:, day] - sold
        units = np.where(stock + ordered <= trigger, ORDER_UP_TO * trigger - stock - ordered, 0)
        np.add.at(due, (np.arange(n), np.minimum(day + np.maximum(lead_days, 1), days)), units)
        ordered = ordered + units
        empty, total = empty + (stock == 0), total + stock
    return lost, empty, total


def reorder_level_backtest(inventory: DataFrame, dated: DataFrame) -> DataFrame:
    """Replay all sales against each product's reorder level and lead time, also with the level a fifth lower and higher.

    Sales are summed per product and day first, so a product that sells everywhere is one row with its days. Stock
    starts at twice the level. Each day, due orders arrive, sales leave stock or are lost, and a new order lifts stock
    and open orders to twice the level once they have fallen to it. Policies with a null or negative figure are left out."""
    figures = ["reorder_level", "lead_time_days"]
    policies = inventory.select("product_id", *figures).where(
        (F.col("reorder_level") >= 0) & (F.col("lead_time_days") >= 0)).distinct()
    day = F.to_date("transaction_date")
    span = dated.agg(F.min(day).alias("_first"), F.max(day).alias("_last")).where("_first IS NOT NULL")
    daily = dated.groupBy("product_id", day.alias("_day")).agg(F.sum("quantity").cast("bigint").alias("_units"))
    sales = daily.crossJoin(F.broadcast(span)).groupBy("product_id").agg(
        F.collect_list(F.datediff("_day", "_first")).alias("_at"), F.collect_list("_units").alias("_sold"))
    rows = (policies.join(sales, "product_id", "left").crossJoin(F.broadcast(span))
            .withColumn("_days", F.datediff("_last", "_first") + 1).drop("_first", "_last"))

    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), REPLAYED):
                part = batch.iloc[start:start + REPLAYED]
                demand = np.zeros((len(part), int(part["_days"].iloc[0])), np.int64)
                for row, at, sold in zip(demand, part["_at"], part["_sold"]):
                    if at is not None:
                        row[at] = sold
                for change in CHANGES:
                    trigger = -(-part["reorder_level"].to_numpy() * (100 + change) // 100)
                    lost, empty, total = replay(demand, trigger, part["lead_time_days"].to_numpy())
                    yield part[["product_id", *figures]].assign(
                        change_pct=change, demand_units=demand.sum(axis=1), lost_units=lost, stockout_days=empty,
                        mean_stock=total / demand.shape[1])

    return rows.mapInPandas(tested, "product_id string, reorder_level bigint, lead_time_days bigint, change_pct bigint, "
                                    "demand_units bigint, lost_units bigint, stockout_days bigint, mean_stock double")
