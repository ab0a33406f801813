"""Statistics and business insights: line-revenue statistics, concentration, stock risk,
customer recency and value, discounts, growth and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import div_or_null, pct
from ..functions.ordering import rank_desc, with_running_sums
from ..functions.stats import box_stats, central_moments, correlations, exact_percentiles
from .analytics import latest_sale_day
from .cleaning import with_scalars

CORRELATED_MEASURES = ["quantity", "unit_price", "sales_amount", "cogs", "profit", "profit_margin", "week_number"]
PARETO_SHARE = 80.0
DEAD_STOCK_DAYS = 90
LAPSED_AFTER_DAYS = 120
TOP_CLV_PERCENTILE = 0.80
LOW_TURNOVER = 1.5
STOCKOUT_RISK_DAYS = 7


def sales_describe(sales: DataFrame) -> DataFrame:
    """Count, mean, sample SD, min, interpolated quartiles and max of line revenue."""
    basic = sales.agg(F.count("sales_amount").cast("bigint").alias("count"), F.avg("sales_amount").alias("mean"),
                      F.stddev_samp("sales_amount").alias("std"), F.min("sales_amount").alias("min"),
                      F.max("sales_amount").alias("max"))
    q = exact_percentiles(sales, "sales_amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return with_scalars(basic, q).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def sales_moments(sales: DataFrame) -> DataFrame:
    """Population skewness and excess kurtosis of line revenue."""
    return central_moments(sales, "sales_amount")


def correlation_matrix(sales: DataFrame, cols: list[str] = CORRELATED_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of line measures (49 rows for seven)."""
    return correlations(sales, cols)


def clv_box_stats(customer_features: DataFrame) -> DataFrame:
    """Box statistics of lifetime value per value segment."""
    return box_stats(customer_features, "customer_lifetime_value", ["customer_segment"])


def pareto_concentration(product_features: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Product rows whose running revenue share (highest first) stays within ``share`` percent,
    and their share of all product rows."""
    rows = product_features.where(F.col("revenue_contribution").isNotNull()).select("product_id",
                                                                                   "revenue_contribution")
    run = with_running_sums(rows, [F.col("revenue_contribution").desc(), F.col("product_id").asc_nulls_last()],
                            {"_running": "revenue_contribution"})
    inside = run.agg(F.count_if(F.col("_running") <= share).cast("bigint").alias("pareto_skus"))
    total = product_features.agg(F.count(F.lit(1)).cast("bigint").alias("total_skus"))
    return total.crossJoin(inside).select("total_skus", "pareto_skus",
                                          pct(F.col("pareto_skus"), F.col("total_skus")).alias("pareto_pct"))


def slow_moving_capital(product_features_wide: DataFrame) -> DataFrame:
    """Stock rows flagged slow-moving and the capital tied up in them at inventory cost."""
    slow = product_features_wide.where(F.col("slow_moving_product") == "Yes")
    return slow.agg(F.count(F.lit(1)).cast("bigint").alias("slow_skus"),
                    F.coalesce(F.sum(F.col("_stock") * F.col("_inv_cost")), F.lit(0.0)).alias("capital"))


def stockout_risk(inventory_features: DataFrame, products: DataFrame, days: float = STOCKOUT_RISK_DAYS) -> DataFrame:
    """All products with under ``days`` days of supply (the no-demand placeholder never qualifies)."""
    s = inventory_features.join(products.select("product_id", "product_name"), "product_id", "inner")
    return s.where(F.col("days_to_stockout") < days).select(
        "product_id", "product_name", "current_stock", "avg_daily_sales", "days_to_stockout")


def dead_stock(sales: DataFrame, inventory: DataFrame, days: int = DEAD_STOCK_DAYS) -> DataFrame:
    """Stocked rows whose product has no sale in the ``days`` days up to the latest sale day."""
    as_of = latest_sale_day(sales)
    recent = with_scalars(sales.select("product_id", "transaction_date"), as_of).where(
        F.col("transaction_date") >= F.date_sub(F.col("_as_of"), days).cast("timestamp_ntz")
    ).select("product_id").distinct()
    stocked = inventory.where(F.col("current_stock") > 0)
    return stocked.join(recent, "product_id", "left_anti").select(
        "product_id", "current_stock", (F.col("current_stock") * F.col("cost_price")).alias("stock_value"))


def customer_frequency_ranking(customer_features: DataFrame) -> DataFrame:
    """Customers ranked by distinct orders (ties share a rank; non-buyers rank with 0)."""
    per = customer_features.groupBy("customer_id").agg(F.max("total_orders").alias("total_orders"))
    return rank_desc(per, "total_orders", "frequency_rank").select("customer_id", "total_orders", "frequency_rank")


def top_clv_customers(customer_features: DataFrame, p: float = TOP_CLV_PERCENTILE) -> DataFrame:
    """Customers whose lifetime value is above the ``p`` percentile over all rows."""
    cut = exact_percentiles(customer_features, "customer_lifetime_value", {"_cut": p})
    hi = with_scalars(customer_features, cut).where(F.col("customer_lifetime_value") > F.col("_cut"))
    return hi.groupBy("customer_id").agg(F.max("customer_lifetime_value").alias("customer_lifetime_value"))


def store_revenue_share(sales: DataFrame) -> DataFrame:
    """Each store's revenue and percentage of the revenue of all known stores."""
    g = sales.where(F.col("store_location").isNotNull()).groupBy("store_location").agg(
        F.sum("sales_amount").alias("revenue"))
    total = g.agg(F.sum("revenue").alias("_t"))
    return with_scalars(g, total).select("store_location", "revenue", pct(F.col("revenue"), F.col("_t")).alias("pct")) \
        .orderBy(F.col("revenue").desc())


def daily_transaction_volume(sales: DataFrame) -> DataFrame:
    """Sales lines per calendar day with sales."""
    return (sales.groupBy(F.to_date("transaction_date").alias("sale_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"))
            .where(F.col("sale_date").isNotNull()).orderBy("sale_date"))


def lapsed_customers(sales: DataFrame, customer_features: DataFrame, days: int = LAPSED_AFTER_DAYS) -> DataFrame:
    """Buyers whose last purchase was more than ``days`` days before the latest sale day."""
    as_of = latest_sale_day(sales)
    cf = with_scalars(customer_features.where(F.col("last_purchase_date").isNotNull()), as_of)
    since = F.datediff(F.col("_as_of"), F.to_date("last_purchase_date")).cast("bigint")
    per = cf.groupBy("customer_id").agg(F.max(since).alias("days_since_purchase"))
    return per.where(F.col("days_since_purchase") > days)


def segment_profit_share(customer_features: DataFrame) -> DataFrame:
    """Each segment's total lifetime profit and its share of the whole (may be negative)."""
    g = customer_features.groupBy("customer_segment").agg(F.sum("customer_lifetime_value").alias("profit"))
    total = g.agg(F.sum("profit").alias("_t"))
    return with_scalars(g, total).select("customer_segment", "profit",
                                         pct(F.col("profit"), F.col("_t")).alias("pct"))


def abc_value_summary(product_features_wide: DataFrame, low_turnover: float = LOW_TURNOVER) -> DataFrame:
    """Per ABC class: revenue share (each product once) and stock value in low-turnover rows."""
    pf = product_features_wide.where(F.col("abc_classification").isNotNull())
    share = (pf.select("abc_classification", "product_id", "revenue_contribution").distinct()
             .groupBy("abc_classification").agg(F.sum("revenue_contribution").alias("revenue_pct")))
    low = pf.groupBy("abc_classification").agg(F.coalesce(
        F.sum(F.when(F.col("inventory_turnover") < low_turnover, F.col("_stock") * F.col("_inv_cost"))),
        F.lit(0.0)).alias("low_turnover_value"))
    return share.join(low, "abc_classification").orderBy("abc_classification")


def discount_erosion(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: revenue given away against list price, and margin points lost."""
    cat = products.select("product_id", "retail_price", F.col("cost_price").alias("_cat_cost"),
                          F.col("category").alias("_cat"))
    s = sales.select("product_id", "quantity", "sales_amount", "cogs").join(cat, "product_id", "inner").where(
        F.col("retail_price").isNotNull() & F.col("_cat_cost").isNotNull() & F.col("_cat").isNotNull())
    g = s.groupBy(F.col("_cat").alias("category")).agg(
        F.sum(F.col("quantity") * F.col("retail_price")).alias("_list"),
        F.sum("sales_amount").alias("_real"), F.sum("cogs").alias("_cost"))
    erosion = (div_or_null((F.col("_list") - F.col("_cost")) * 100.0, F.col("_list"))
               - div_or_null((F.col("_real") - F.col("_cost")) * 100.0, F.col("_real")))
    return g.select("category", (F.col("_list") - F.col("_real")).alias("discount_amount"),
                    erosion.alias("erosion_points"))


def category_margin_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and month: the margin earned, the margin at list price, and the points between them.

    Margins are ratios of sums. Lines without a list price, a cost or a category are left out."""
    listed = products.select("product_id", "retail_price", F.col("cost_price").alias("_cat_cost"),
                             F.col("category").alias("_cat")).dropna()
    s = sales.select("product_id", "transaction_date", "quantity", "sales_amount", "cogs").join(listed, "product_id")
    g = s.where(F.col("transaction_date").isNotNull()).groupBy(
        F.col("_cat").alias("category"), F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("retail_price")).alias("_list"),
        F.sum("sales_amount").alias("realised_revenue"), F.sum("cogs").alias("_cost"))

    def margin(revenue: str) -> Column:
        return div_or_null((F.col(revenue) - F.col("_cost")) * 100.0, F.col(revenue))

    return g.select("category", "month", "realised_revenue", margin("_list").alias("list_margin_pct"),
                    margin("realised_revenue").alias("realised_margin_pct"),
                    F.round(margin("_list") - margin("realised_revenue"), 6).alias("erosion_points"))


def quarterly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per calendar quarter and the change on the immediately preceding quarter."""
    g = (sales.groupBy(F.trunc(F.to_date("transaction_date"), "quarter").alias("quarter_start"))
         .agg(F.sum("sales_amount").alias("revenue")).where(F.col("quarter_start").isNotNull()))
    prev = g.select(F.add_months("quarter_start", 3).alias("quarter_start"), F.col("revenue").alias("_prev"))
    out = g.join(prev, "quarter_start", "left")
    growth = div_or_null((F.col("revenue") - F.col("_prev")) * 100.0, F.col("_prev"))
    return out.select("quarter_start", "revenue", growth.alias("growth_pct")).orderBy("quarter_start")


def seasonal_index(sales: DataFrame) -> DataFrame:
    """Per category and calendar month: mean daily revenue in that month over the category's
    overall mean daily revenue (days without lines are not counted)."""
    daily = (sales.where(F.col("category").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("category", F.to_date("transaction_date").alias("_d"))
             .agg(F.sum("sales_amount").alias("_rev")))
    overall = daily.groupBy("category").agg(F.avg("_rev").alias("_all"))
    monthly = daily.groupBy("category", F.month("_d").cast("bigint").alias("month_number")).agg(
        F.avg("_rev").alias("_m"))
    return monthly.join(overall, "category").select(
        "category", "month_number", div_or_null(F.col("_m"), F.col("_all")).alias("seasonal_index")
    ).orderBy("category", "month_number")



def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Receipts (``transaction_id``) by number of lines: how many baskets have 1, 2, ... lines,
    their share of all baskets and their mean basket value. Lines are first summed per receipt
    (one shuffle by receipt id), then the receipts are counted per size (a small domain)."""
    baskets = (sales.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
               .agg(F.count(F.lit(1)).cast("bigint").alias("basket_lines"), F.sum("sales_amount").alias("_value")))
    g = baskets.groupBy("basket_lines").agg(F.count(F.lit(1)).cast("bigint").alias("baskets"),
                                            F.avg("_value").alias("avg_basket_value"))
    total = g.agg(F.sum("baskets").alias("_t"))
    return with_scalars(g, total).select("basket_lines", "baskets", pct(F.col("baskets"), F.col("_t")).alias("pct"),
                                         "avg_basket_value").orderBy("basket_lines")


HOLIDAY_FLAGS = ["Yes", "Y"]


def holiday_uplift(sales: DataFrame) -> DataFrame:
    """Per category: mean line revenue on public-holiday lines against other lines, and the
    uplift in percent (null without lines of either kind or a zero base). A line counts as a
    holiday line when its cleaned flag is 'Yes' or 'Y'."""
    hol = F.col("is_holiday").isin(HOLIDAY_FLAGS)
    g = sales.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.avg(F.when(hol, F.col("sales_amount"))).alias("holiday_avg_line"),
        F.avg(F.when(~hol, F.col("sales_amount"))).alias("normal_avg_line"),
        F.count_if(hol).cast("bigint").alias("holiday_lines"))
    uplift = div_or_null((F.col("holiday_avg_line") - F.col("normal_avg_line")) * 100.0, F.col("normal_avg_line"))
    return g.select("category", "holiday_lines", "holiday_avg_line", "normal_avg_line",
                    uplift.alias("uplift_pct")).orderBy("category")
