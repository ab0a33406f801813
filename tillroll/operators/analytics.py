"""The fifteen business queries over the sales fact and the stock tables.

Inputs are the enriched sales lines (``sales``), the cleaned catalogue
(``products``) and the cleaned stock snapshot (``inventory``). Groups with a
null key are kept, as SQL keeps them. Aggregations run as Spark's partial and
final aggregates, so a hot store, customer or product is collapsed map-side
before any shuffle; joins to the stock tables aggregate the sales side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import div_or_null, round2
from ..functions.ordering import materialize, rank_desc, small_rank_desc, with_position
from .cleaning import with_scalars

TOP_PRODUCTS = 10
TOP_CATEGORIES = 10
RECENT_MONTHS = 12
SLOW_WINDOW_DAYS = 30
SLOW_MIN_STOCK = 100
SLOW_MAX_SALES = 5


def top_products_by_revenue(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Product names with the most revenue (ids sharing a name merge), with line count and
    mean line margin. Ties at the cut go to the smaller name; the null name sorts last."""
    g = sales.groupBy("product_name").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    )
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()).limit(k)


def top_categories_by_revenue(sales: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Categories exactly as stored with the most revenue, distinct product names and mean line value."""
    g = sales.groupBy("category").agg(
        F.sum("sales_amount").alias("category_revenue"),
        F.countDistinct("product_name").cast("bigint").alias("product_count"),
        F.avg("sales_amount").alias("avg_order_value"),
    )
    return g.orderBy(F.col("category_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(k)


def monthly_sales_trend(sales: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Revenue, lines and mean line value of the latest ``months`` calendar months with sales."""
    g = sales.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.sum("sales_amount").alias("monthly_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.avg("sales_amount").alias("avg_transaction_value"),
    )
    return g.where(F.col("month").isNotNull()).orderBy(F.col("month").desc()).limit(months)


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Revenue and lines per category (null is a group) with its percentage of all revenue."""
    g = sales.groupBy("category").agg(F.sum("sales_amount").alias("revenue"),
                                      F.count(F.lit(1)).cast("bigint").alias("orders"))
    total = g.agg(F.sum("revenue").alias("_total"))
    out = with_scalars(g, total).withColumn("revenue_percentage",
                                            round2(div_or_null(F.col("revenue") * 100.0, F.col("_total"))))
    return out.select("category", "revenue", "revenue_percentage", "orders").orderBy(F.col("revenue").desc())


def store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, distinct customers and mean line value per store (null is a group)."""
    g = sales.groupBy("store_location").agg(
        F.sum("sales_amount").alias("store_revenue"),
        F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
        F.avg("sales_amount").alias("avg_transaction"),
    )
    return g.orderBy(F.col("store_revenue").desc())


def store_ranking(sales: DataFrame) -> DataFrame:
    """Store scorecard ranked by revenue; ties share a rank and leave gaps.

    The ranking window has no partition, which is fine here: it runs over one row per
    store, a domain that does not grow with the number of sales lines.
    """
    g = sales.groupBy("store_location").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    )
    return small_rank_desc(g, "total_revenue", "revenue_rank").orderBy("revenue_rank")


def _stock_with_catalogue(inventory: DataFrame, products: DataFrame) -> DataFrame:
    cat = products.select("product_id", "product_name", "category", F.col("cost_price").alias("catalogue_cost"))
    return inventory.join(cat, "product_id", "inner")


def low_stock_alerts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows at or below twice their reorder level with an urgency label (URGENT below the
    level, WARNING below 1.5 times it, else OK) and days of stock left (0 at zero stock,
    null without demand)."""
    s = _stock_with_catalogue(inventory, products)
    stock, level = F.col("current_stock"), F.col("reorder_level")
    s = s.where(stock <= 2 * level)
    status = F.when(stock < level, "URGENT").when(stock < 1.5 * level, "WARNING").otherwise("OK")
    days = F.when(stock == 0, F.lit(0.0)).otherwise(div_or_null(stock, F.col("avg_daily_sales")))
    return s.select("product_name", "category", "current_stock", "reorder_level",
                    status.alias("stock_status"), days.alias("days_to_stockout")).orderBy("current_stock")


def high_profit_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """(Name, category) groups whose mean line margin beats the mean over all lines; the ``k``
    with the highest total profit."""
    g = sales.groupBy("product_name", "category").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("profit_margin").alias("_margins"), F.count("profit_margin").alias("_n"),
    )
    overall = g.agg(F.try_divide(F.sum("_margins"), F.sum("_n")).alias("_overall"))
    kept = with_scalars(g, overall).where(F.col("avg_profit_margin") > F.col("_overall")).drop(
        "_overall", "_margins", "_n")
    return kept.orderBy(F.col("total_profit").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                        F.col("category").asc_nulls_last()).limit(k)


def latest_sale_day(sales: DataFrame) -> DataFrame:
    """One row ``_as_of``: the date of the latest sale."""
    return sales.agg(F.to_date(F.max("transaction_date")).alias("_as_of"))


def slow_moving_products(sales: DataFrame, inventory: DataFrame, products: DataFrame,
                         window_days: int = SLOW_WINDOW_DAYS) -> DataFrame:
    """Well-stocked products (over 100 units) with fewer than five sales in the last
    ``window_days`` days up to the latest sale day; days of supply by whole-number division
    and the stock value at risk. Recent lines are counted per product before the join."""
    as_of = latest_sale_day(sales)
    recent = with_scalars(sales.select("product_id", "transaction_date"), as_of).where(
        F.col("transaction_date") >= F.date_sub(F.col("_as_of"), window_days).cast("timestamp_ntz"))
    recent_counts = recent.groupBy("product_id").agg(F.count(F.lit(1)).alias("_recent"))
    s = _stock_with_catalogue(inventory, products).join(recent_counts, "product_id", "left")
    g = s.groupBy("product_name", "category", "current_stock", "cost_price").agg(
        F.coalesce(F.sum("_recent"), F.lit(0)).cast("bigint").alias("sales_count_last_30days"))
    g = g.where((F.col("sales_count_last_30days") < SLOW_MAX_SALES) & (F.col("current_stock") > SLOW_MIN_STOCK))
    supply = F.when(F.col("sales_count_last_30days") > 0,
                    F.expr("current_stock div sales_count_last_30days").cast("double"))
    return g.select("product_name", "category", "current_stock", "sales_count_last_30days",
                    supply.alias("days_supply"), "cost_price",
                    (F.col("current_stock") * F.col("cost_price")).alias("inventory_value_at_risk")
                    ).orderBy(F.col("days_supply").desc_nulls_last())


def product_demand_ranking(sales: DataFrame) -> DataFrame:
    """Every (name, category) group ranked by its number of lines (ties share a rank), with its
    revenue and its share of all lines. The rank is an ordered scan over the distinct line
    counts, not a single-task window."""
    g = sales.groupBy("product_name", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_frequency"),
        F.sum("sales_amount").alias("total_revenue"),
    )
    g = materialize(g)
    total = g.agg(F.sum("purchase_frequency").alias("_lines"))
    g = with_scalars(g, total).withColumn(
        "demand_percentage", round2(div_or_null(F.col("purchase_frequency") * 100.0, F.col("_lines"))))
    ranked = rank_desc(g, "purchase_frequency", "demand_rank")
    return ranked.select("demand_rank", "product_name", "category", "purchase_frequency", "total_revenue",
                         "demand_percentage").orderBy("demand_rank", "product_name", "category")


def ntile_of(position: str, total: str, tiles: int):
    """NTILE from a 1-based position and the row count: the first ``n mod tiles`` tiles hold one extra row."""
    p, n = F.col(position), F.col(total)
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(p <= big, F.ceil(p / (q + 1))).otherwise(r + F.ceil((p - big) / q)).cast("bigint")


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered buyers with last purchase, active days and revenue, segmented by revenue
    quartile: the top quartile is VIP, the bottom At-Risk.

    A customer id with k register rows under one name counts each line k times (the pairs of
    a line with each register row). Lines are first aggregated per customer, then multiplied
    by k, which gives the same totals without materialising the pairs.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.countDistinct(F.to_date("transaction_date")).cast("bigint").alias("purchase_frequency"),
        F.sum("sales_amount").alias("_revenue"),
    )
    names = customers.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("_k"))
    g = names.join(per_customer, "customer_id", "inner").withColumn(
        "customer_lifetime_value", F.col("_revenue") * F.col("_k"))
    pos = with_position(g, [F.col("customer_lifetime_value").asc_nulls_first(),
                            F.col("customer_id").asc_nulls_first(), F.col("customer_name").asc_nulls_first()],
                        "_pos", total="_n")
    tile = ntile_of("_pos", "_n", 4)
    seg = F.when(tile == 4, "VIP").when(tile == 1, "At-Risk").otherwise("Regular")
    return pos.select("customer_id", "customer_name", "last_purchase_date", "purchase_frequency",
                      "customer_lifetime_value", seg.alias("customer_segment")
                      ).orderBy(F.col("customer_lifetime_value").desc())


def category_turnover_sales(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Sales over stock value per catalogue category, where the stock value of a product is
    counted once per sales line of that product (a product without lines counts once).

    This repeats stock value per sale, so the ratio is far smaller than a true turnover;
    ``category_turnover_cogs`` is the sound figure. Lines are aggregated per product first,
    so the repeat is a multiplication rather than a join that fans out.
    """
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"),
                                                  F.sum("sales_amount").alias("_sales"))
    s = _stock_with_catalogue(inventory, products).join(per_product, "product_id", "left")
    weight = F.greatest(F.coalesce(F.col("_lines"), F.lit(0)), F.lit(1))
    g = s.groupBy("category").agg(
        F.sum(F.col("current_stock") * F.col("catalogue_cost") * weight).alias("avg_inventory_value"),
        F.sum("_sales").alias("annual_sales"),
    )
    ratio = round2(div_or_null(F.col("annual_sales"), F.col("avg_inventory_value")))
    g = g.withColumn("inventory_turnover_ratio", ratio)
    status = (F.when(F.col("inventory_turnover_ratio") > 4, "Fast Moving")
              .when(F.col("inventory_turnover_ratio") > 2, "Normal").otherwise("Slow Moving"))
    return g.withColumn("movement_status", status).orderBy(F.col("inventory_turnover_ratio").desc_nulls_last())


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Lines, revenue, mean and largest line value per weekday, Sunday first."""
    g = sales.groupBy(F.dayofweek("transaction_date").alias("_dow"),
                      F.date_format("transaction_date", "EEEE").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.sum("sales_amount").alias("daily_revenue"),
        F.avg("sales_amount").alias("avg_transaction_value"),
        F.max("sales_amount").alias("max_transaction"),
    )
    return g.where(F.col("_dow").isNotNull()).orderBy("_dow").drop("_dow")


def category_scorecard(sales: DataFrame) -> DataFrame:
    """Eight metrics per category: lines, customers, revenue, profit, mean margin (2 dp),
    distinct product names, smallest and largest line."""
    g = sales.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
        F.sum("sales_amount").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        round2(F.avg("profit_margin")).alias("avg_profit_margin"),
        F.countDistinct("product_name").cast("bigint").alias("product_count"),
        F.min("sales_amount").alias("min_transaction"),
        F.max("sales_amount").alias("max_transaction"),
    )
    return g.orderBy(F.col("total_revenue").desc())


def year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the same month in the latest earlier year with sales in it.

    The window is partitioned by calendar month (twelve partitions of one row per year).
    """
    ts = F.col("transaction_date")
    g = sales.groupBy(F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month")).agg(
        F.sum("sales_amount").alias("monthly_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    ).where(F.col("year").isNotNull())
    prev = F.lag("monthly_revenue").over(Window.partitionBy("month").orderBy("year"))
    g = g.withColumn("previous_year_revenue", prev)
    growth = round2(div_or_null((F.col("monthly_revenue") - F.col("previous_year_revenue")) * 100.0,
                                F.col("previous_year_revenue")))
    return g.select("month", "year", "monthly_revenue", "transaction_count", "previous_year_revenue",
                    growth.alias("yoy_growth_percentage")).orderBy(F.col("year").desc(), F.col("month"))
