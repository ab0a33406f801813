"""Batch jobs that read tables, write tables and report what they wrote.

* ``clean_raw_tables``     -- raw extracts -> four cleaned tables and the quality log.
* ``build_feature_tables`` -- cleaned tables -> sales fact and customer, product, stock features.
* ``publish_query_tables`` -- replace the four query tables analysts read, switching atomically.
* ``place_purchase_orders`` -- orders for products at their reorder level, and products held back.
* ``export_query_results`` -- run the fifteen business queries, save each, return a manifest.
* ``validate_raw_tables``  -- check raw tables against their expected schemas and save a text report.

Every job writes with overwrite semantics, so a rerun replaces its earlier outputs, and
returns its row counts by reading back what was written (lazy, no rows on the driver).
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import materialize
from ..operators import analytics as A
from ..operators import quality as QL
from ..operators.purchasing import purchase_orders
from ..sources.files import write_table
from ..sources.tables import RAW_TABLES, read_as_stored
from .data import RetailData

CLEAN_TABLES = ("customers", "products", "inventory", "transactions")
QUALITY_LOG = "quality_log"


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return os.path.join(base, "tillroll-jobs", f"{name}-{uuid.uuid4().hex}")


def _counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table_name, rows) for each written Parquet folder, counted by reading it back."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows") for name, path in written.items()])


def clean_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Read the four raw tables with explicit schemas, write the cleaned tables and the quality
    log to ``out_dir`` (replacing earlier ones) and return their row counts.

    Schema validation runs first and is reported beside the tables; a failure stops nothing.
    """
    validate_raw_tables(spark, raw_dir, out_dir)
    d = RetailData(spark, raw_dir)
    written = {}
    for name in CLEAN_TABLES:
        path = os.path.join(out_dir, name)
        write_table(getattr(d, name), path)
        written[name] = path
    written["quality_log"] = os.path.join(out_dir, QUALITY_LOG)
    write_quality_log(d, out_dir)
    return _counts(spark, written)


def write_quality_log(d: RetailData, clean_dir: str) -> DataFrame:
    """Write the audit log of the cleaning job as the table ``quality_log`` beside the cleaned tables, and return it."""
    path = os.path.join(clean_dir, QUALITY_LOG)
    raw = {t: d.raw(t) for t in RAW_TABLES}
    write_table(QL.quality_report(raw, stages=(d.customer_stages, d.transaction_stages)), path)
    return d.spark.read.parquet(path).orderBy("step")


def read_clean(spark: SparkSession, clean_dir: str) -> RetailData:
    """``RetailData`` over cleaned tables written by ``clean_raw_tables``."""
    return RetailData.from_clean(spark, {t: spark.read.parquet(os.path.join(clean_dir, t)) for t in CLEAN_TABLES})


def build_feature_tables(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """Build and write the sales fact and the customer, product and inventory feature tables.

    The product and inventory tables are written before the customer branch runs, and do not
    depend on it, so they are correct even if the customer branch fails.
    """
    d = read_clean(spark, clean_dir)
    written = {}
    for name, df in (("product_features", d.product_features), ("inventory_features", d.inventory_features),
                     ("customer_features", d.customer_features), ("sales", d.sales)):
        path = os.path.join(out_dir, name)
        write_table(df, path)
        written[name] = path
    return _counts(spark, written)


#: Folder column of the published sales fact: the sale's year and month.
SALE_MONTH = "sale_month"


def write_by_month(sales: DataFrame, path: str) -> None:
    """Write sales in one folder for each sale month, ordered by sale time.

    Rows are dealt out by time, so a month takes as many tasks as it has data, and a query over some days
    reads the few row groups that hold them. Lines of one time are dealt out by their ids: all lines without a
    readable sale time have the latest one."""
    months = sales.withColumn(SALE_MONTH, F.date_format("transaction_date", "yyyy-MM"))
    order = [SALE_MONTH, "transaction_date"]
    write_table(months.repartitionByRange(*order, "transaction_id", "product_id").sortWithinPartitions(*order), path, partition_by=[SALE_MONTH])


def _switch_view(spark: SparkSession, name: str, version: str, select: str) -> None:
    """Let the view ``name`` show ``select`` from now on; a table of that name is kept under another one."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        # The new view is ready before the table makes way, which takes two quick changes of the catalog.
        spark.sql(f"CREATE VIEW {name}_{version} AS {select}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{version}")
        spark.sql(f"ALTER VIEW {name}_{version} RENAME TO {name}")
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select}")


def publish_query_tables(spark: SparkSession, raw_dir: str, warehouse_dir: str, database: str = "default") -> DataFrame:
    """Replace the query tables ``customers``, ``products``, ``inventory`` and ``transactions``.

    Each table is written to a new version folder, the sales fact partitioned by sale month. The catalog view of
    that name is then replaced in one metadata operation, so a reader sees the old or the new version, never a
    mix. Only where a plain table still has the name, it is first renamed to ``<name>_before_<version>``, and for that
    moment readers find neither. Earlier versions stay, as readers may still use them; remove them when none does.
    Keys are declared by the table schemas only; nothing enforces them.
    """
    d = RetailData(spark, raw_dir)
    version = uuid.uuid4().hex
    sources = {"customers": d.customers, "products": d.products, "inventory": d.inventory, "transactions": d.sales}
    paths = {name: os.path.join(warehouse_dir, name, f"v={version}") for name in sources}
    for name, df in sources.items():
        (write_by_month if name == "transactions" else write_table)(df, paths[name])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in sources.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        _switch_view(spark, f"{database}.{name}", version, f"SELECT {columns} FROM parquet.`{paths[name]}`")
    parts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in paths]
    return reduce(DataFrame.unionByName, parts)


def place_purchase_orders(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Write ``purchase_orders`` for the procurement system and ``held_products`` for review, and return both.

    A rerun replaces the orders, so none is placed twice."""
    d = RetailData(spark, raw_dir)
    rows = materialize(purchase_orders(d.raw("inventory"), d.products))
    write_table(rows.where("status = 'order'").select("product_id", "order_units", "order_value"), os.path.join(out_dir, "purchase_orders"))
    write_table(rows.where("status = 'held'").select("product_id", "reason"), os.path.join(out_dir, "held_products"))
    return rows


BUSINESS_QUERIES = [
    ("top_products_by_revenue", lambda d: A.top_products_by_revenue(d.stored_lines)),
    ("top_categories_by_revenue", lambda d: A.top_categories_by_revenue(d.stored_lines)),
    ("monthly_sales_trend", lambda d: A.monthly_sales_trend(d.stored_lines)),
    ("category_revenue_share", lambda d: A.category_revenue_share(d.stored_lines)),
    ("store_revenue", lambda d: A.store_revenue(d.stored_lines)),
    ("store_ranking", lambda d: A.store_ranking(d.stored_lines)),
    ("low_stock_alerts", lambda d: A.low_stock_alerts(d.inventory, d.products)),
    ("high_profit_products", lambda d: A.high_profit_products(d.stored_lines)),
    ("slow_moving_products", lambda d: A.slow_moving_products(d.stored_lines, d.inventory, d.products)),
    ("product_demand_ranking", lambda d: A.product_demand_ranking(d.stored_lines)),
    ("customer_rfm", lambda d: A.customer_rfm(d.stored_lines, d.customers)),
    ("category_turnover_sales", lambda d: A.category_turnover_sales(d.stored_lines, d.inventory, d.products)),
    ("sales_by_weekday", lambda d: A.sales_by_weekday(d.stored_lines)),
    ("category_scorecard", lambda d: A.category_scorecard(d.stored_lines)),
    ("year_over_year", lambda d: A.year_over_year(d.stored_lines)),
]

MANIFEST_SCHEMA = "query_number bigint, title string, row_count bigint, error string"


def export_query_results(spark: SparkSession, data: RetailData, out_dir: str) -> DataFrame:
    """Run the fifteen business queries, write each result to its own folder and a manifest
    (number, title, row count, error). A failing query is recorded and the others still run."""
    rows = []
    for i, (title, build) in enumerate(BUSINESS_QUERIES, start=1):
        path = os.path.join(out_dir, f"{i:02d}_{title}")
        try:
            write_table(build(data), path)
            n = spark.read.parquet(path).count()
            rows.append((i, title, n, None))
        except Exception as exc:  # recorded in the manifest; the remaining queries still run
            rows.append((i, title, None, str(exc) or type(exc).__name__))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    mpath = os.path.join(out_dir, "manifest")
    write_table(manifest.coalesce(1), mpath)
    return spark.read.parquet(mpath).orderBy("query_number")


def validate_raw_tables(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Check the raw tables against their expected columns and type families; save the report
    as a text file in ``report_dir`` and return it (one row per error)."""
    readers = {t: (lambda t=t: read_as_stored(spark, raw_dir, t)) for t in RAW_TABLES}
    report = QL.validate_tables(spark, readers)
    text = report.select(F.concat_ws(" | ", "table_name", "status", F.coalesce("error", F.lit("")),
                                     F.when(F.col("all_passed"), "ALL PASSED").otherwise("NOT ALL PASSED")
                                     ).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(os.path.join(report_dir, "schema_validation_report"))
    return report

