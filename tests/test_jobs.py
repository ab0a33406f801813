"""Batch jobs: rerun gives identical tables, outputs match the queries, failures are contained."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tillroll.plans import jobs as J
from tillroll.plans import queries as Q
from tillroll.plans.data import RetailData

from .compare import mismatches


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_raw_tables_rerun_is_identical(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "clean")
    first = dict(J.clean_raw_tables(spark, base, out).collect())
    snap = {t: _sorted(spark.read.parquet(os.path.join(out, t))) for t in J.CLEAN_TABLES}
    second = dict(J.clean_raw_tables(spark, base, out).collect())
    assert first == second and first["transactions"] == Q.clean_transactions(spark, base).count()
    for t in J.CLEAN_TABLES:
        assert _sorted(spark.read.parquet(os.path.join(out, t))) == snap[t]
    assert os.path.isdir(os.path.join(out, "schema_validation_report"))
    log = spark.read.parquet(os.path.join(out, "quality_log")).orderBy("step").collect()
    assert [r.step for r in log] == list(range(1, len(log) + 1))


def test_feature_tables_from_cleaned(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    clean = os.path.join(scratch, "clean")
    J.clean_raw_tables(spark, base, clean)
    counts = dict(J.build_feature_tables(spark, clean, os.path.join(scratch, "features")).collect())
    assert counts["sales"] == Q.clean_transactions(spark, base).count()
    assert counts["product_features"] == Q.product_features(spark, base).count()
    # Queries give the same from the cleaned tables, without cleaning them again.
    cleaned = J.read_clean(spark, clean)
    for query in Q.store_ranking, Q.customer_rfm:
        again, first = query(spark, cleaned), query(spark, base)
        assert mismatches(again.columns, [tuple(r) for r in again.collect()], first.columns, [tuple(r) for r in first.collect()]) == []


def test_publish_switches_views(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_test")
    path = os.path.join(scratch, "old")
    spark.range(3).write.parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS shop_test.customers USING parquet LOCATION '{path}'")
    first = dict(J.publish_query_tables(spark, base, scratch, database="shop_test").collect())
    second = dict(J.publish_query_tables(spark, base, scratch, database="shop_test").collect())
    assert first == second and spark.table("shop_test.transactions").count() == first["transactions"]
    assert spark.table("shop_test.customers").count() == first["customers"]
    sales = spark.table("shop_test.transactions")
    assert len(sales.columns) == 21 and J.SALE_MONTH not in sales.columns
    # The table that had the name is kept aside.
    kept = [t.name for t in spark.catalog.listTables("shop_test") if t.name.startswith("customers_before_")]
    assert len(kept) == 1 and spark.table(f"shop_test.{kept[0]}").count() == 3


def test_published_sales_lie_in_one_folder_for_each_month(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    J.publish_query_tables(spark, base, scratch, database="months_test")
    sales = spark.table("months_test.transactions")
    months = {r[0] for r in sales.select(F.date_format("transaction_date", "yyyy-MM")).distinct().collect()}
    (version,) = os.listdir(os.path.join(scratch, "transactions"))
    folder = os.path.join(scratch, "transactions", version)
    assert {d for d in os.listdir(folder) if "=" in d} == {f"{J.SALE_MONTH}={m}" for m in months}
    for month in months:
        part = spark.read.parquet(os.path.join(folder, f"{J.SALE_MONTH}={month}"))
        assert {r[0] for r in part.select(F.date_format("transaction_date", "yyyy-MM")).distinct().collect()} == {month}


def test_quality_log_is_a_table_beside_the_cleaned_ones(spark, data_dir, scratch):
    found = J.write_quality_log(RetailData(spark, os.path.join(data_dir, "sf0.001")), scratch)
    stored = spark.read.parquet(os.path.join(scratch, "quality_log"))
    assert found.columns == stored.columns and _sorted(found) == _sorted(stored)
    assert [r.step for r in found.collect()] == list(range(1, 16))


def test_export_records_errors_without_a_message(spark, data_dir, scratch, monkeypatch):
    def fail(data):
        raise RuntimeError
    monkeypatch.setattr(J, "BUSINESS_QUERIES", [("broken", fail), J.BUSINESS_QUERIES[4]])
    rows = J.export_query_results(spark, RetailData(spark, os.path.join(data_dir, "sf0.001")), scratch).collect()
    assert [r.error for r in rows] == ["RuntimeError", None]


def test_export_records_failures_and_continues(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    d = RetailData(spark, base)
    broken = RetailData.from_clean(spark, {"customers": d.customers, "products": d.products,
                                           "inventory": d.inventory.drop("reorder_level"),
                                           "transactions": d.transactions})
    manifest = J.export_query_results(spark, broken, scratch).collect()
    assert len(manifest) == 15
    failed = [r for r in manifest if r.error is not None]
    assert {r.title for r in failed} >= {"low_stock_alerts"}
    ok = [r for r in manifest if r.error is None]
    assert all(r.row_count is not None for r in ok) and len(ok) >= 10


def test_audit_figures_match_reference_sql(spark, data_dir):
    from tillroll.operators.sql import HERE, PRELUDE
    from .compare import duck_rows
    base = os.path.join(data_dir, "sf0.01")
    prelude = (HERE / PRELUDE).read_text()
    _, rows = duck_rows(base, prelude + """
        SELECT (SELECT count(*) FROM pos_transactions), (SELECT count(*) FROM tx_dedup), (SELECT count(*) FROM tx_dense),
          (SELECT count_if(transaction_date IS NULL) FROM tx_parsed), (SELECT count_if(quantity IS NULL) FROM tx_parsed),
          (SELECT count_if(unit_price IS NULL) FROM tx_parsed),
          (SELECT count_if(quantity < qq1 - 1.5 * (qq3 - qq1) OR quantity > qq3 + 1.5 * (qq3 - qq1)) FROM tx_filled, tx_r2),
          (SELECT count_if(unit_price < pq1 - 1.5 * (pq3 - pq1) OR unit_price > pq3 + 1.5 * (pq3 - pq1))
             FROM tx_filled, tx_r2)""")
    log = {r.operation: r for r in Q.quality_report(spark, base).where("table_name = 'transactions'").collect()}
    want = rows[0]
    got = (log["Deduplication"].metric_before, log["Deduplication"].metric_after,
           log["Drop Corrupt Rows (>30% missing)"].metric_after, log["Impute Missing Date (Forward Fill)"].metric_before,
           log["Impute Missing Quantity"].metric_before, log["Impute Missing Unit Price"].metric_before,
           log["Outlier Treatment (quantity)"].metric_before, log["Outlier Treatment (unit_price)"].metric_before)
    assert tuple(int(v) for v in got) == tuple(want)
