"""Prices charged against list prices: what discounts bring, and prices typed with a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import POS_LINE_COLUMNS


def discount_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines, mean units and mean profit a line at list price and at a discount.

    ``lines`` have ``sent_price``, the price as the till sent it: a capped price would make costly goods seem
    discounted. Lines are counted per product and price before they meet the catalogue, so repeated catalogue rows
    multiply nothing and a product sold everywhere is a few rows."""
    prices = products.groupBy("product_id").agg(F.max("retail_price").alias("_list"), F.max("cost_price").alias("_cost"))
    sold = lines.groupBy("product_id", F.col("sent_price").alias("_price")).agg(
        F.count("*").alias("_lines"), F.sum("quantity").alias("_units"))
    kind = (F.when(F.col("_price") == F.col("_list"), "list")
            .when((F.col("_price") > 0) & (F.col("_price") < F.col("_list")), "discount"))
    rows = sold.join(prices.dropna(), "product_id").withColumn("_kind", kind).where("_kind IS NOT NULL")

    def over(name: str, what):
        return F.sum(F.when(F.col("_kind") == name, what))

    profit = F.col("_units") * (F.col("_price") - F.col("_cost"))
    kinds = ("list", "discount")
    return rows.groupBy("product_id").agg(
        *[F.coalesce(over(k, F.col("_lines")), F.lit(0)).cast("bigint").alias(f"{k}_lines") for k in kinds],
        *[(over(k, F.col("_units")) / over(k, F.col("_lines"))).alias(f"{k}_units") for k in kinds],
        *[(over(k, profit) / over(k, F.col("_lines"))).alias(f"{k}_profit") for k in kinds])


def misplaced_decimal_prices(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose price is nearer to ten, a hundred... times the list price than to the list price itself.

    Values are as the till sent them, and lines sent again count once. The corrected price keeps a discount given on
    the line. Repeats are looked for only among the lines found, which are few."""
    prices = products.groupBy("product_id").agg(F.max("retail_price").alias("list_price")).where("list_price > 0")
    judged = feed.select(*POS_LINE_COLUMNS).where((F.col("unit_price") > 0) & (F.col("unit_price") < float("inf")))
    places = F.round(F.log10(F.col("unit_price") / F.col("list_price"))).cast("bigint")
    found = judged.join(prices, "product_id").withColumn("places", places).where("places >= 1").distinct()
    corrected = F.col("unit_price") / F.pow(F.lit(10.0), F.col("places"))
    return found.select("transaction_id", "transaction_date", "customer_id", "product_id", "store_location", "quantity",
                        "unit_price", "list_price", "places", corrected.alias("corrected_price"),
                        ((F.col("unit_price") - corrected) * F.col("quantity")).alias("overstated_revenue"))
