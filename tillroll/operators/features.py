"""Feature tables derived from the cleaned data.

* ``sales_lines``       -- each cleaned line with product fields, line financials and calendar fields.
* ``customer_features`` -- lifetime value (profit), orders, revenue, last purchase, order value, segment.
* ``enriched_sales``    -- ``sales_lines`` plus the buyer's segment (the published sales fact).
* ``product_features``  -- turnover, movement flags, demand score, revenue share and ABC class.
* ``inventory_features``-- days to stock-out, reorder point and stock status band.

The product branch never depends on the customer branch: it reads
``sales_lines`` (no segment), so a failure or a slow customer aggregation does
not hold it up, and queries that do not need the segment skip that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import div_or_null, pct, safe_div
from ..functions.joins import look_up
from ..functions.ordering import materialize, with_position, with_running_sums
from ..functions.stats import exact_percentiles
from .cleaning import with_scalars

SALES_LINE_COLUMNS = [
    "transaction_id", "transaction_date", "customer_id", "product_id", "quantity", "unit_price",
    "store_location", "is_holiday", "normalized_unit_price", "product_name", "category", "cost_price",
    "sales_amount", "cogs", "profit", "profit_margin", "day_of_week", "month", "quarter", "week_number",
]

# Customer value segments: above the 90th percentile of lifetime value is VIP, below the 10th At-Risk.
VIP_PERCENTILE = 0.90
AT_RISK_PERCENTILE = 0.10

# Stock status bands in units on hand.
CRITICAL_BELOW = 10
LOW_UP_TO = 50
NO_DEMAND_DAYS = 999.0


def attach_products(clean_tx: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Add catalogue name, category and cost to each line; unknown products keep the line with nulls.

    The catalogue join is left to adaptive execution: a catalogue below the broadcast
    threshold is broadcast at run time, a larger one is sort-merge joined with skew
    splitting for the best-selling products.
    """
    catalogue = clean_products.select("product_id", "product_name", "category", "cost_price")
    return clean_tx.join(catalogue, "product_id", "left")


def line_financials(lines: DataFrame) -> DataFrame:
    """Sales = quantity x price; COGS = quantity x cost; profit; margin in percent of sales
    (0 without positive sales, null when the profit is unknown)."""
    lines = lines.withColumn("sales_amount", F.col("quantity") * F.col("unit_price"))
    lines = lines.withColumn("cogs", F.col("quantity") * F.col("cost_price"))
    lines = lines.withColumn("profit", F.col("sales_amount") - F.col("cogs"))
    margin = (F.when(F.col("sales_amount") > 0, F.col("profit") / F.col("sales_amount") * 100.0)
              .otherwise(F.lit(0.0)))
    return lines.withColumn("profit_margin", margin)


def time_features(lines: DataFrame) -> DataFrame:
    """Full English day and month names, quarter 'Q1'-'Q4', ISO week; a missing holiday flag is 'No'."""
    ts = F.col("transaction_date")
    return lines.withColumns({
        "day_of_week": F.date_format(ts, "EEEE"),
        "month": F.date_format(ts, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(ts).cast("string")),
        "week_number": F.weekofyear(ts).cast("bigint"),
        "is_holiday": F.coalesce(F.col("is_holiday"), F.lit("No")),
    })


def sales_lines(clean_tx: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each cleaned line with catalogue fields, line financials and calendar fields (one row per line)."""
    return line_features(attach_products(clean_tx, clean_products))


def line_features(lines_with_products: DataFrame) -> DataFrame:
    """Line financials and calendar fields of lines that have their catalogue fields."""
    return time_features(line_financials(lines_with_products)).select(*SALES_LINE_COLUMNS)


def _segment(value: str, low: str, high: str):
    v = F.col(value)
    return F.when(v > F.col(high), "VIP").when(v < F.col(low), "At-Risk").otherwise("Regular")


def customer_metrics(clean_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per cleaned customer row: lifetime value (sum of profit), distinct orders, revenue, last
    purchase and revenue per order; non-buyers get zeros and a null date.

    Lines are aggregated per customer before the join, so the walk-in account (a tenth of
    all lines) is collapsed by map-side partial aggregation instead of skewing a join.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.sum("profit").alias("_clv"),
        F.countDistinct("transaction_id").alias("_orders"),
        F.sum("sales_amount").alias("_revenue"),
        F.max("transaction_date").alias("last_purchase_date"),
    )
    cf = clean_customers.join(per_customer, "customer_id", "left").select(
        *clean_customers.columns,
        F.coalesce(F.col("_clv"), F.lit(0.0)).alias("customer_lifetime_value"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("total_revenue"),
        "last_purchase_date",
    )
    return cf.withColumn("average_order_value", safe_div(F.col("total_revenue"), F.col("total_orders")))


def customer_segments(metrics: DataFrame) -> DataFrame:
    """Segment by lifetime value: above the 90th percentile VIP, below the 10th At-Risk, else
    Regular; percentiles over all rows, non-buyers included."""
    cuts = exact_percentiles(metrics, "customer_lifetime_value", {"_p10": AT_RISK_PERCENTILE, "_p90": VIP_PERCENTILE})
    return with_scalars(metrics, cuts).withColumn(
        "customer_segment", _segment("customer_lifetime_value", "_p10", "_p90")).drop("_p10", "_p90")


def customer_features(clean_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer metrics and value segment for every cleaned customer row.

    The customer grain is far smaller than the line feed and is read twice (percentiles and
    output); it is materialised once so the feed is cleaned and aggregated once.
    """
    return customer_segments(materialize(customer_metrics(clean_customers, lines)))


def segment_per_customer(cust_f: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_segment); all rows of one id agree."""
    return cust_f.groupBy("customer_id").agg(F.max("customer_segment").alias("customer_segment"))


def enriched_sales(lines: DataFrame, cust_f: DataFrame) -> DataFrame:
    """The published sales fact: every line with its buyer's segment (null for unknown buyers)."""
    return look_up(lines, segment_per_customer(cust_f), "customer_id", apart="transaction_id").select(
        *SALES_LINE_COLUMNS, "customer_segment")


def sales_period_days(lines: DataFrame) -> DataFrame:
    """Whole days from the first to the last sale, at least 1 (one row, ``_period``)."""
    return lines.agg(F.greatest(
        F.coalesce(F.expr("timestampdiff(DAY, min(transaction_date), max(transaction_date))"), F.lit(0)),
        F.lit(1)).cast("bigint").alias("_period"))


def product_metrics(lines: DataFrame) -> DataFrame:
    """Per sold product id (catalogue or not): revenue, cost of goods sold, line count and the
    first and last sale time (from which the whole sales period follows without another pass)."""
    return lines.groupBy("product_id").agg(
        F.sum("sales_amount").alias("product_revenue"),
        F.sum("cogs").alias("product_cogs"),
        F.count(F.lit(1)).cast("bigint").alias("sales_frequency"),
        F.min("transaction_date").alias("_first_sale"),
        F.max("transaction_date").alias("_last_sale"),
    )


def period_of_metrics(pm: DataFrame) -> DataFrame:
    """``sales_period_days`` computed from the per-product first and last sale times."""
    return pm.agg(F.greatest(
        F.coalesce(F.expr("timestampdiff(DAY, min(_first_sale), max(_last_sale))"), F.lit(0)),
        F.lit(1)).cast("bigint").alias("_period"))


def abc_classification(position: str, total: str):
    """Class by position in revenue order among n sold products: p/n <= 20% A, <= 50% B, else C."""
    share = F.col(position) / F.col(total)
    return F.when(share <= 0.2, "A").when(share <= 0.5, "B").otherwise("C")


def demand_score(frequency: str, period: str):
    """Lines per day of the whole sales period, times 100."""
    return F.col(frequency) / F.col(period) * 100.0


def revenue_contribution(revenue: str, total: str):
    """A product's share of all revenue, in percent."""
    return pct(F.col(revenue), F.col(total))


def product_scores(lines: DataFrame) -> DataFrame:
    """Demand score, revenue share and ABC class per sold product id.

    The ABC position is a global order over products (revenue descending, id ascending),
    computed by the ordered-scan helper rather than a single-task window.
    """
    pm = product_metrics(lines)
    pos = with_position(pm, [F.col("product_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
                        "_abc_pos", total="_n_sold")
    period = period_of_metrics(pos)
    total = pos.agg(F.sum("product_revenue").alias("_total_revenue"))
    scored = with_scalars(with_scalars(pos, period), total)
    return scored.select(
        "product_id", "product_revenue", "product_cogs", "sales_frequency", "_period", "_first_sale", "_last_sale",
        demand_score("sales_frequency", "_period").alias("product_demand_score"),
        revenue_contribution("product_revenue", "_total_revenue").alias("revenue_contribution"),
        abc_classification("_abc_pos", "_n_sold").alias("abc_classification"),
    )


def product_turnover(clean_inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Per cleaned inventory row: stock value at inventory cost, annualised cost of goods sold and
    turnover (annual COGS over value, or annual COGS itself without a positive value), carrying the
    product's demand score, revenue share and ABC class."""
    scores = product_scores(lines)
    inv = clean_inventory.join(scores.drop("_period", "_first_sale", "_last_sale"), "product_id", "left")
    inv = with_scalars(inv, period_of_metrics(scores))
    value = F.col("current_stock") * F.col("cost_price")
    annual = F.coalesce(F.col("product_cogs"), F.lit(0.0)) * (365.0 / F.col("_period"))
    inv = inv.withColumn("inventory_value", value).withColumn("annual_cogs", annual)
    return inv.withColumn("inventory_turnover", F.when(F.col("inventory_value") > 0,
                                                       F.col("annual_cogs") / F.col("inventory_value"))
                          .otherwise(F.col("annual_cogs"))).drop("_period")


def movement_flags(turnover: DataFrame) -> DataFrame:
    """Fast-moving above the 75th and slow-moving below the 25th percentile of turnover over all
    inventory rows ('Yes' or 'No')."""
    cuts = exact_percentiles(turnover, "inventory_turnover", {"_p25": 0.25, "_p75": 0.75})
    inv = with_scalars(turnover, cuts)
    return inv.withColumns({
        "fast_moving_product": F.when(F.col("inventory_turnover") > F.col("_p75"), "Yes").otherwise("No"),
        "slow_moving_product": F.when(F.col("inventory_turnover") < F.col("_p25"), "Yes").otherwise("No"),
    }).drop("_p25", "_p75")


def inventory_turnover(clean_inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Turnover and movement flags per inventory row."""
    return movement_flags(product_turnover(clean_inventory, lines))


PRODUCT_FEATURE_COLUMNS = ["product_id", "product_name", "category", "cost_price", "retail_price",
                           "inventory_turnover", "fast_moving_product", "slow_moving_product",
                           "product_demand_score", "revenue_contribution", "abc_classification"]


def product_features(clean_products: DataFrame, clean_inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Each catalogue row once per matching inventory row, with that row's turnover and flags
    and the product's demand score, revenue share and ABC class (null if unsold); a product
    without inventory rows appears once with all six metrics null."""
    inv = inventory_turnover(clean_inventory, lines).select(
        "product_id", "inventory_turnover", "fast_moving_product", "slow_moving_product",
        "product_demand_score", "revenue_contribution", "abc_classification",
        F.col("current_stock").alias("_stock"), F.col("cost_price").alias("_inv_cost"))
    return clean_products.join(inv, "product_id", "left").select(*PRODUCT_FEATURE_COLUMNS, "_stock", "_inv_cost")


def public_product_features(pf: DataFrame) -> DataFrame:
    return pf.select(*PRODUCT_FEATURE_COLUMNS)


def days_to_stockout(stock: str = "current_stock", daily: str = "avg_daily_sales"):
    """Stock over daily sales; 999 without positive daily sales."""
    return F.when(F.col(daily) > 0, F.col(stock) / F.col(daily)).otherwise(F.lit(NO_DEMAND_DAYS))


def reorder_point(daily: str = "avg_daily_sales", lead: str = "lead_time_days", safety: str = "safety_stock"):
    """Daily sales x lead time + safety stock, unrounded."""
    return F.col(daily) * F.col(lead) + F.col(safety)


def stock_status(stock: str = "current_stock"):
    """Critical under 10 units, Low up to 50, else Optimal."""
    s = F.col(stock)
    return F.when(s < CRITICAL_BELOW, "Critical").when(s <= LOW_UP_TO, "Low").otherwise("Optimal")


def inventory_features(clean_inventory: DataFrame) -> DataFrame:
    """Days until stock-out (999 without demand), reorder point and stock status band."""
    return clean_inventory.withColumns({"days_to_stockout": days_to_stockout(), "reorder_point": reorder_point(),
                                        "stock_status": stock_status()})


def repeat_purchase_rate(cust_f: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (more than one order) and the repeat share in percent."""
    agg = cust_f.agg(F.count_if(F.col("total_orders") >= 1).cast("bigint").alias("buyers"),
                     F.count_if(F.col("total_orders") > 1).cast("bigint").alias("repeat_buyers"))
    return agg.withColumn("repeat_purchase_rate",
                          safe_div(F.col("repeat_buyers") * 100.0, F.col("buyers")))


def cumulative_revenue(lines: DataFrame) -> DataFrame:
    """Running share of revenue over sold products, highest revenue first (ties by id)."""
    pm = materialize(product_metrics(lines).select("product_id", "product_revenue"))
    total = pm.agg(F.sum("product_revenue").alias("_total"))
    run = with_running_sums(pm, [F.col("product_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
                            {"_cum": "product_revenue"}, position="position")
    run = with_scalars(run, total)
    return run.select("product_id", "product_revenue", "position",
                      div_or_null(F.col("_cum") * 100.0, F.col("_total")).alias("cumulative_revenue_pct"))
