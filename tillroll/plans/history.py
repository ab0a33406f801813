"""A lasting history of sales lines, organised by sale month, that nightly loads add to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_sale_time
from ..sources.schemas import POS_LINE_COLUMNS, RAW_POS
from ..streaming.feed import deal_by_month, exists, line_key, lines_by_month

#: Folder column of the history; lines without a readable sale time have a folder of their own.
SALE_MONTH = "sale_month"
HISTORY_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in RAW_POS.fields), "line_key string", f"{SALE_MONTH} string"])


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All lines loaded so far, each with its first arrival; empty before the first load."""
    if not exists(spark, history_dir):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)


def add_to_history(arrived: DataFrame, history_dir: str) -> None:
    """Add the lines of one or more whole arrival days that the history lacks.

    A line is known by all its columns but the arrival, so lines sent again, and days loaded again, add nothing. Only
    the months of the new lines are read, and only those with something new get another file. If a load fails, run
    it again: what it had added is known by then. Load older days first."""
    lines = arrived.withColumn(SALE_MONTH, F.date_format(parse_sale_time("transaction_date"), "yyyy-MM"))
    months = lines_by_month(lines)
    # Dealt out by month and content, so repeats meet where their month is written.
    new = (deal_by_month(lines, months, POS_LINE_COLUMNS).groupBy(SALE_MONTH, "_file", *POS_LINE_COLUMNS)
           .agg(F.min("received_at").alias("received_at")).withColumn("line_key", line_key()))
    if exists(arrived.sparkSession, history_dir):
        concerned = F.col(SALE_MONTH).isin([m for m in months if m is not None])
        if None in months:
            concerned |= F.col(SALE_MONTH).isNull()
        known = read_history(arrived.sparkSession, history_dir).where(concerned).select("line_key")
        new = new.join(known, "line_key", "left_anti").repartition(SALE_MONTH, "_file")
    new.select(*RAW_POS.fieldNames(), "line_key", SALE_MONTH).write.mode("append").partitionBy(SALE_MONTH).parquet(history_dir)


def arrivals_by_month(history: DataFrame) -> DataFrame:
    """What each arrival day added to each sale month, and how many lines the month then had."""
    added = history.groupBy(F.to_date("received_at").alias("received_date"), SALE_MONTH).agg(F.count("*").alias("new_lines"))
    so_far = Window.partitionBy(SALE_MONTH).orderBy("received_date")  # one row a day
    return added.withColumn("month_lines", F.sum("new_lines").over(so_far))


def load_sales_history(feed: DataFrame, history_dir: str, nights: int = 2) -> DataFrame:
    """Load a feed into a history: all but the last days at first, then each of the last ``nights`` arrival days."""
    day = F.to_date("received_at")
    last = feed.agg(F.max(day)).first()[0]
    if last is None:
        return arrivals_by_month(read_history(feed.sparkSession, history_dir))
    add_to_history(feed.where(day <= F.date_sub(F.lit(last), nights)), history_dir)
    for night in range(nights - 1, -1, -1):
        add_to_history(feed.where(day == F.date_sub(F.lit(last), night)), history_dir)
    return arrivals_by_month(read_history(feed.sparkSession, history_dir))
