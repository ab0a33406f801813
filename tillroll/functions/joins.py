"""Joins and dealing out of rows that keep tasks small, however many rows there are or share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that stay together, about.
ROWS_PER_SHARE = 1000
#: Rows that one task takes, about.
ROWS_PER_TASK = 500_000


def deal_out(rows: DataFrame, *columns: str, least: int = 0) -> DataFrame:
    """Deal rows out by some columns to as many tasks as their number asks for; leave them if that is ``least`` or fewer."""
    tasks = 1 + rows.count() // ROWS_PER_TASK
    return rows.repartition(tasks, *columns) if tasks > least else rows


def look_up(rows: DataFrame, table: DataFrame, key: str, apart: str) -> DataFrame:
    """Add the columns of a table with one row for each ``key``; rows without a match get nulls.

    The rows of a busy key are dealt out by the column ``apart`` to more tasks the more rows it has, and its row of
    the table goes to each of them. So no task has all the lines of the walk-in account, which the register lacks. The
    busy keys are broadcast; there is at most one for every ``ROWS_PER_SHARE`` rows."""
    busy = F.broadcast(rows.groupBy(key).agg((1 + F.floor(F.count("*") / ROWS_PER_SHARE)).alias("_shares"))
                       .where((F.col("_shares") > 1) & F.col(key).isNotNull()))
    shares = F.coalesce("_shares", F.lit(1))
    # Rows without a key match nothing, wherever they are.
    share = F.when(F.col(key).isNull(), F.xxhash64(apart)).otherwise(F.pmod(F.xxhash64(apart), shares))
    dealt = rows.join(busy, key, "left").withColumn("_share", share).drop("_shares")
    copies = table.join(busy, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("_shares")
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deal_out(dealt, key, "_share", least=usual).join(copies, [key, "_share"], "left").drop("_share")
