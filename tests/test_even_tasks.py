"""Large tables: busy keys are shared out, and sales lines are deduplicated once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.joins import look_up
from tillroll.operators.cleaning import dedup_lines, transaction_stages
from tillroll.operators.planning import active_months
from tillroll.plans.data import RetailData
from tillroll.plans.jobs import BUSINESS_QUERIES, write_by_month
from tillroll.sources.schemas import RAW_POS


def test_lines_of_one_customer_go_to_several_tasks(spark):
    lines = spark.range(4000).select(F.lit("walk-in").alias("customer_id"), F.col("id").alias("transaction_id"))
    lines = lines.unionByName(spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "customer_id string, transaction_id long"))
    table = spark.createDataFrame([("a", "VIP"), ("b", "Regular")], "customer_id string, segment string")
    got = look_up(lines, table.hint("merge"), "customer_id", apart="transaction_id")
    assert got.columns == ["customer_id", "transaction_id", "segment"] and got.count() == 4003
    assert [r[0] for r in got.where("segment = 'VIP'").select("transaction_id").orderBy("transaction_id").collect()] == [1, 2]
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        tasks = got.where("customer_id = 'walk-in'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 4000


def test_a_busier_customer_goes_to_more_tasks(spark):
    lines = spark.range(60_000).select(F.when(F.col("id") >= 30_000, "walk-in").alias("customer_id"), F.col("id").alias("transaction_id"))
    table = spark.createDataFrame([("walk-in", "VIP"), ("b", "Regular")], "customer_id string, segment string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        got = look_up(lines, table.hint("merge"), "customer_id", apart="transaction_id")
        tasks = got.groupBy("customer_id", "segment", F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.enabled")
    for customer, segment in (("walk-in", "VIP"), (None, None)):
        counts = [r["count"] for r in tasks if r.customer_id == customer and r.segment == segment]
        assert sum(counts) == 30_000 and len(counts) > 8


def dealt_out_before_counting(df) -> bool:
    """The plan has no aggregate below the first exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "REPARTITION_BY" in plan and "Aggregate" not in plan[plan.index("REPARTITION_BY"):]


def test_repeats_are_looked_for_where_they_meet(spark):
    row = ("t", "2025-03-01 10:00:00", "c", None, 1.0, 2.0, "S", "No", None)
    lines = dedup_lines(spark.createDataFrame([row, row], RAW_POS).drop("received_at"))
    assert lines.count() == 1 and dealt_out_before_counting(lines)


def test_months_of_a_customer_are_counted_where_they_meet(spark):
    dated = spark.createDataFrame([("c", dt.datetime(2025, 3, day)) for day in (1, 2)], "customer_id string, transaction_date timestamp_ntz")
    active = active_months(dated)
    assert active.count() == 1 and dealt_out_before_counting(active)


def test_distinct_lines_are_read_from_a_stored_table(spark):
    row = ("t", "2025-03-01 10:00:00", "c", "p", 1.0, 2.0, "S", "No", None)
    stages = transaction_stages(spark.createDataFrame([row, row], RAW_POS))
    assert stages.deduped.count() == 1 and stages.deduped.inputFiles()


def test_lines_of_one_time_are_written_by_several_tasks(spark, scratch):
    # Made up: no line has a readable sale time, so cleaning gave all the same one.
    lines = spark.range(4000).select(F.col("id").cast("string").alias("transaction_id"), F.lit("p").alias("product_id"),
                                     F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("transaction_date"))
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        write_by_month(lines, f"{scratch}/sales")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    written = spark.read.parquet(f"{scratch}/sales")
    assert written.count() == 4000 and len(written.inputFiles()) > 1


def test_business_queries_share_lines_that_are_joined_once(spark, data_dir):
    data = RetailData(spark, f"{data_dir}/sf0.001")
    assert data.stored_lines.exceptAll(data.lines).isEmpty() and data.stored_lines.count() == data.lines.count()
    builds = dict(BUSINESS_QUERIES)
    for name in ("top_products_by_revenue", "store_ranking", "year_over_year"):
        files = builds[name](data).inputFiles()
        assert files and not any("products.parquet" in f for f in files)
