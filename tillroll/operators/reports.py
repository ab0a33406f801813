"""Tables behind the report charts, cards and sheets.

Each function returns the data a chart or a sheet shows, not a drawing. Sets
that are small by nature (months, days, weekdays, categories, bins, grid
points) use plain windows; anything per product or per customer goes through
the distributed helpers in ``functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import div_or_null, pct, safe_div, sale_month
from ..functions.stats import box_stats, equal_width_histogram, exact_percentiles, kernel_density
from .cleaning import with_scalars

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def monthly_revenue_trendline(sales: DataFrame) -> DataFrame:
    """Revenue per month with sales and the least-squares line through it (months numbered 0..n-1)."""
    g = sales.groupBy(sale_month("transaction_date").alias("month_start")).agg(
        F.sum("sales_amount").alias("revenue")).where(F.col("month_start").isNotNull())
    g = g.withColumn("_x", (F.row_number().over(Window.orderBy("month_start")) - 1).cast("double"))
    fit = g.agg(F.regr_slope("revenue", "_x").alias("slope"), F.regr_intercept("revenue", "_x").alias("intercept"))
    out = with_scalars(g, fit)
    return out.select("month_start", "revenue", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * F.col("_x")).alias("trend")).orderBy("month_start")


def monthly_order_volume(sales: DataFrame) -> DataFrame:
    """Sales lines (non-null receipt id) per month."""
    return (sales.groupBy(sale_month("transaction_date").alias("month_start"))
            .agg(F.count("transaction_id").cast("bigint").alias("orders"))
            .where(F.col("month_start").isNotNull()).orderBy("month_start"))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.to_date("transaction_date").alias("sale_date"))
            .agg(F.sum("sales_amount").alias("revenue")).where(F.col("sale_date").isNotNull()))


def daily_moving_averages(sales: DataFrame) -> DataFrame:
    """Daily revenue with trailing means over the last 7 and 30 days that have sales (rows,
    not calendar days); null until the frame is full."""
    d = daily_revenue(sales)
    w = Window.orderBy("sale_date")
    w7, w30 = w.rowsBetween(-6, 0), w.rowsBetween(-29, 0)
    return d.select(
        "sale_date", "revenue",
        F.when(F.count(F.lit(1)).over(w7) == 7, F.avg("revenue").over(w7)).alias("ma_7"),
        F.when(F.count(F.lit(1)).over(w30) == 30, F.avg("revenue").over(w30)).alias("ma_30"),
    ).orderBy("sale_date")


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per weekday, always seven rows, Monday (1) to Sunday (7); null without lines."""
    spark = sales.sparkSession
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_number bigint, day_of_week string")
    iso_day = ((F.dayofweek("transaction_date") + 5) % 7 + 1).cast("bigint")
    g = sales.groupBy(iso_day.alias("day_number")).agg(F.sum("sales_amount").alias("revenue"))
    return F.broadcast(days).join(g, "day_number", "left").select("day_number", "day_of_week", "revenue") \
        .orderBy("day_number")


def top_products_by_contribution(product_features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product feature rows with the largest revenue contribution."""
    return product_features.orderBy(F.col("revenue_contribution").desc_nulls_last(),
                                    F.col("product_id").asc_nulls_last(),
                                    F.col("inventory_turnover").desc_nulls_last()).limit(k)


def _category_totals(sales: DataFrame, *values: Column) -> DataFrame:
    return sales.where(F.col("category").isNotNull()).groupBy("category").agg(*values)


def top_categories_with_other(sales: DataFrame, k: int = 8) -> DataFrame:
    """Revenue of the ``k`` largest categories plus an always-present 'Other' row for the rest."""
    g = _category_totals(sales, F.sum("sales_amount").alias("revenue"))
    g = g.withColumn("_r", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("category"))))
    top = g.where(F.col("_r") <= k).select("category", "revenue", "_r")
    rest = g.where(F.col("_r") > k).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")).select(
        F.lit("Other").alias("category"), "revenue", F.lit(k + 1).alias("_r"))
    both = top.unionByName(rest)
    total = g.agg(F.sum("revenue").alias("_total"))
    return with_scalars(both, total).select("category", "revenue", pct(F.col("revenue"), F.col("_total")).alias("pct"),
                                            "_r").orderBy("_r").drop("_r")


def bottom_categories(sales: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` categories with the lowest revenue."""
    g = _category_totals(sales, F.sum("sales_amount").alias("revenue"))
    return g.orderBy(F.col("revenue").asc(), F.col("category").asc()).limit(k)


def top_category_profit(sales: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most profitable categories and each one's share of their combined profit."""
    g = _category_totals(sales, F.sum(F.coalesce(F.col("profit"), F.lit(0.0))).alias("profit"))
    top = g.orderBy(F.col("profit").desc(), F.col("category").asc()).limit(k)
    total = top.agg(F.sum("profit").alias("_total"))
    return with_scalars(top, total).select("category", "profit", pct(F.col("profit"), F.col("_total")).alias("pct")) \
        .orderBy(F.col("profit").desc(), F.col("category").asc())


def revenue_profit_regression(sales: DataFrame) -> DataFrame:
    """Revenue, profit and units per (name, category) with the least-squares line of profit on
    revenue across groups."""
    g = (sales.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
         .groupBy("product_name", "category").agg(
             F.sum("sales_amount").alias("revenue"),
             F.sum(F.coalesce(F.col("profit"), F.lit(0.0))).alias("total_profit"),
             F.sum("quantity").cast("bigint").alias("quantity")))
    fit = g.agg(F.regr_slope("total_profit", "revenue").alias("_b"),
                F.regr_intercept("total_profit", "revenue").alias("_a"))
    return with_scalars(g, fit).select("product_name", "category", "revenue", "total_profit", "quantity",
                                       (F.col("_a") + F.col("_b") * F.col("revenue")).alias("fitted_profit"))


def portfolio_matrix(product_features: DataFrame) -> DataFrame:
    """Demand-by-margin matrix split at the medians: Stars, Cash Cows, Question Marks, Dogs."""
    pf = product_features.where(F.col("product_demand_score").isNotNull() & F.col("retail_price").isNotNull()
                                & F.col("cost_price").isNotNull())
    pf = pf.withColumn("avg_margin", div_or_null((F.col("retail_price") - F.col("cost_price")) * 100.0,
                                                 F.col("retail_price")))
    dm = exact_percentiles(pf, "product_demand_score", {"_dm": 0.5})
    mm = exact_percentiles(pf, "avg_margin", {"_mm": 0.5})
    pf = with_scalars(with_scalars(pf, dm), mm)
    hi_d = F.coalesce(F.col("product_demand_score") > F.col("_dm"), F.lit(False))
    hi_m = F.coalesce(F.col("avg_margin") > F.col("_mm"), F.lit(False))
    quad = (F.when(hi_d & hi_m, "Stars").when(hi_d, "Cash Cows").when(hi_m, "Question Marks").otherwise("Dogs"))
    return pf.select("product_id", "category", "product_demand_score", "avg_margin", quad.alias("quadrant"))


def margin_histogram(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty equal bins of line margin, with the overall mean and (interpolated) median."""
    vals = sales.select(F.col("profit_margin").alias("v")).where(F.col("v").isNotNull())
    h = equal_width_histogram(vals, "v", bins)
    mean = vals.agg(F.avg("v").alias("mean"))
    med = exact_percentiles(vals, "v", {"median": 0.5})
    return with_scalars(with_scalars(h, mean), med).orderBy("bin")


def margin_density(sales: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of line margin on ``points`` grid points from min to max, also scaled to
    the counts of a ``bins``-bin histogram."""
    curve = kernel_density(sales, "profit_margin", points)
    scaled = F.col("density") * F.col("n") * (F.col("high") - F.col("low")) / bins
    return curve.select("point", "x", "density", scaled.alias("scaled_count")).orderBy("point")


def stock_box_stats(inventory_features: DataFrame, products: DataFrame) -> DataFrame:
    """Box statistics of units in stock per catalogue category."""
    pairs = inventory_features.join(products.select("product_id", "category"), "product_id", "inner").where(
        F.col("category").isNotNull())
    return box_stats(pairs, "current_stock", ["category"], bounded=True)


def stockout_histogram(inventory_features: DataFrame, bins: int = 20) -> DataFrame:
    """Twenty equal bins of days to stock-out below 90 days."""
    vals = inventory_features.select(F.col("days_to_stockout").alias("v")).where(F.col("v") < 90)
    return equal_width_histogram(vals, "v", bins).orderBy("bin")


def _distribution(df: DataFrame, key: str) -> DataFrame:
    g = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = g.agg(F.sum("count").alias("_t"))
    return with_scalars(g, total).select(key, "count", pct(F.col("count"), F.col("_t")).alias("pct")) \
        .orderBy(F.col("count").desc(), key)


def segment_distribution(customer_features: DataFrame) -> DataFrame:
    return _distribution(customer_features, "customer_segment")


def stock_status_distribution(inventory_features: DataFrame) -> DataFrame:
    return _distribution(inventory_features, "stock_status")


def abc_distribution(product_features: DataFrame) -> DataFrame:
    return _distribution(product_features.where(F.col("abc_classification").isNotNull()), "abc_classification")


def turnover_band(ratio):
    return F.when(ratio.isNull(), F.lit(None)).when(ratio > 4, "Fast").when(ratio > 2, "Normal").otherwise("Slow")


def category_turnover_cogs(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Category cost of goods sold over stock value at catalogue cost, each stock row once."""
    s = _category_totals(sales, F.sum("sales_amount").alias("category_revenue"), F.sum("cogs").alias("category_cogs"))
    stock = (inventory.select("product_id", "current_stock")
             .join(products.select("product_id", "category", "cost_price"), "product_id", "inner")
             .where(F.col("category").isNotNull())
             .groupBy("category").agg(F.sum(F.col("current_stock") * F.col("cost_price")).alias("stock_value")))
    g = s.join(stock, "category", "inner")
    ratio = div_or_null(F.col("category_cogs"), F.col("stock_value"))
    g = g.withColumn("turnover_ratio", ratio)
    return g.withColumn("band", turnover_band(F.col("turnover_ratio"))).orderBy(
        F.col("turnover_ratio").desc_nulls_last())


def category_mean_turnover(product_features: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` categories with the highest unweighted mean product turnover."""
    g = (product_features.where(F.col("category").isNotNull()).groupBy("category")
         .agg(F.avg("inventory_turnover").alias("avg_turnover")).where(F.col("avg_turnover").isNotNull()))
    return g.orderBy(F.col("avg_turnover").desc(), F.col("category").asc()).limit(k)


def _stock_rows_named(inventory_features: DataFrame, products: DataFrame) -> DataFrame:
    return inventory_features.join(products.select("product_id", "product_name"), "product_id", "inner")


def critical_stock_list(inventory_features: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-stock products at or below their reorder level."""
    s = _stock_rows_named(inventory_features, products).where(F.col("current_stock") <= F.col("reorder_level"))
    days = F.when(F.col("avg_daily_sales") > 0, F.col("current_stock") / F.col("avg_daily_sales"))
    return s.select("product_id", "product_name", "current_stock", "reorder_level", days.alias("days_to_stockout")) \
        .orderBy(F.col("current_stock").asc(), F.col("product_id").asc_nulls_last(),
                 F.col("product_name").asc_nulls_last()).limit(k)


def inventory_health_list(inventory_features: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` lowest-stock products within 1.5 times their reorder level, flagged at or below it."""
    s = _stock_rows_named(inventory_features, products).where(
        F.col("current_stock") <= 1.5 * F.col("reorder_level"))
    crit = F.when(F.col("current_stock") <= F.col("reorder_level"), "Yes").otherwise("No")
    return s.select("product_id", "product_name", "current_stock", "reorder_level", "safety_stock",
                    "avg_daily_sales", "days_to_stockout", crit.alias("is_critical")) \
        .orderBy(F.col("current_stock").asc(), F.col("product_id").asc_nulls_last(),
                 F.col("product_name").asc_nulls_last()).limit(k)


def inventory_kpis(inventory_features: DataFrame, products: DataFrame) -> DataFrame:
    """Total stock value at inventory cost, catalogue size and units in stock."""
    inv = inventory_features.agg(F.sum(F.col("current_stock") * F.col("cost_price")).alias("inventory_value"),
                                 F.sum("current_stock").cast("bigint").alias("total_stock"))
    cat = products.agg(F.count(F.lit(1)).cast("bigint").alias("total_skus"))
    return inv.crossJoin(cat).select("inventory_value", "total_skus", "total_stock")


def executive_kpis(sales: DataFrame, customer_features: DataFrame) -> DataFrame:
    """Revenue, cost, profit, mean line margin, lines, revenue per line and registered customers."""
    s = sales.agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("total_revenue"),
        F.sum("cogs").alias("total_cogs"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_margin_pct"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    ).withColumn("aov", safe_div(F.col("total_revenue"), F.col("order_count")))
    c = customer_features.agg(F.countDistinct("customer_id").cast("bigint").alias("customers"))
    return s.crossJoin(c)
